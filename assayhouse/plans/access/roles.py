"""Resolve effective access through nested roles and reconcile it with the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import is_true, null_to_zero
from assayhouse.functions.times import timestamp_literal, is_unexpired
from assayhouse.operators.graph import shortest_hops
from assayhouse.operators.joins import salted_join, skew_join
from assayhouse.operators.ordering import asof_join
from assayhouse.plans.access.grants import (
    is_account,
    is_exception,
    is_active,
    get_last_access_times,
)
from assayhouse.plans.audit.requests import (
    allowed,
    filter_dataset_accesses,
    deduplicate_requests,
)
from assayhouse.storage.scratch import materialize


def resolve_role_memberships(principals: DataFrame) -> DataFrame:
    """Return every direct or inherited ``role_id`` for each ``principal_id``, with the minimum ``hops`` to it.

    Only role-to-role edges are traversed iteratively. Accounts are far more numerous, so they are attached to
    the result with a single join.
    """
    roles = _select_roles(principals)
    exploded = principals.select(
        "principal_id", "kind", F.explode(F.array_distinct("member_of")).alias("role")
    )
    edges = salted_join(exploded, roles, ["role"], spread_by=["principal_id"])
    role_paths = shortest_hops(
        edges.filter(~is_account())
        .select("principal_id", "role_id")
        .toDF("origin", "node")
    )
    self_paths = roles.select(
        F.col("role_id").alias("origin"),
        F.col("role_id").alias("node"),
        F.lit(0).alias("hops"),
    )
    memberships = edges.select("principal_id", F.col("role_id").alias("origin"))
    return (
        salted_join(
            memberships,
            role_paths.unionByName(self_paths),
            ["origin"],
            spread_by=["principal_id"],
        )
        .groupBy("principal_id", F.col("node").alias("role_id"))
        .agg((F.min("hops") + 1).alias("hops"))
    )


def resolve_effective_access(
    principals: DataFrame, grants: DataFrame, now: datetime
) -> DataFrame:
    """Count active direct and inherited grants per enabled account and dataset, and flag privileged access."""
    accounts = principals.filter(
        is_account() & is_unexpired(F.col("disabled_at"), now)
    ).select("principal_id")
    grant_summary = (
        grants.filter(is_active(now))
        .groupBy("principal_id", "dataset")
        .agg(
            F.count("*").alias("grants"),
            F.some(is_true(F.col("privileged"))).alias("privileged"),
        )
    )

    def get_grants_for(grantees: DataFrame) -> DataFrame:
        return salted_join(
            grant_summary,
            grantees,
            ["principal_id"],
            "left_semi",
            spread_by=["dataset"],
            salts=1,
        )

    role_grants = get_grants_for(principals.filter(~is_account())).withColumnRenamed(
        "principal_id", "role_id"
    )
    memberships = resolve_role_memberships(principals).join(
        accounts, "principal_id", "left_semi"
    )
    return (
        salted_join(memberships, role_grants, ["role_id"], spread_by=["principal_id"])
        .drop("role_id")
        .unionByName(get_grants_for(accounts).withColumn("hops", F.lit(0)))
        .groupBy("principal_id", "dataset")
        .agg(
            F.sum("grants").alias("grants"),
            F.some("privileged").alias("privileged"),
            F.min("hops").alias("hops"),
        )
    )


def find_ungranted_requests(
    log: DataFrame, grants: DataFrame, principals: DataFrame
) -> DataFrame:
    """Summarize the requests allowed without an active direct or inherited grant, per user and dataset.

    Most (user, dataset) pairs are pruned early because a grant predates their first request and was never
    revoked. Only the rest are checked per request, with an as-of join against each grantee's grant history.
    Role grants are never fanned out to all of the role's members.
    """
    access_key = ["principal_id", "dataset"]
    grant_key = ["grantee", "dataset"]
    accesses = filter_dataset_accesses(log).withColumnRenamed("user_id", "principal_id")
    first_accesses = materialize(
        accesses.groupBy(*access_key).agg(F.min("ts").alias("first_at"))
    )
    grant_history = grants.withColumnRenamed("principal_id", "grantee")
    open_since = F.min(F.when(F.col("revoked_at").isNull(), F.col("granted_at")))
    grant_summary = grant_history.groupBy(*grant_key).agg(
        open_since.alias("open_since")
    )

    candidates = _expand_to_grantees(
        first_accesses, resolve_role_memberships(principals)
    )
    matched = materialize(
        salted_join(
            candidates, grant_summary, grant_key, spread_by=["principal_id"], salts=1
        )
    )
    unverified = first_accesses.join(
        matched.filter(F.col("open_since") <= F.col("first_at")),
        access_key,
        "left_anti",
    )
    requests = skew_join(
        deduplicate_requests(accesses, *access_key, "ts"),
        unverified,
        access_key,
        "left_semi",
        spread_by=["request_id"],
    )
    grantees = matched.select(*access_key, "grantee")
    grantee_requests = salted_join(
        requests, grantees, access_key, "left", spread_by=["request_id"], salts=1
    )

    ends_at = F.coalesce("revoked_at", timestamp_literal(datetime.max))
    return (
        asof_join(
            grantee_requests,
            grant_history,
            grant_key,
            at="ts",
            since="granted_at",
            value=ends_at,
            name="covered_until",
        )
        .groupBy("request_id", *access_key, "ts")
        .agg(F.max("covered_until").alias("covered_until"))
        .filter(~is_true(F.col("covered_until") > F.col("ts")))
        .groupBy(F.col("principal_id").alias("user_id"), "dataset")
        .agg(
            F.count("*").alias("requests"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def find_unprivileged_admin_requests(
    log: DataFrame, grants: DataFrame, principals: DataFrame
) -> DataFrame:
    """Summarize the admin and DDL requests allowed without an active privileged grant, per user and dataset."""
    admin_requests = log.filter(F.col("action").isin(*policy.PRIVILEGED_ACTIONS))
    return find_ungranted_requests(
        admin_requests, grants.filter("privileged"), principals
    )


def find_role_mismatches(principals: DataFrame, log: DataFrame) -> DataFrame:
    """Find roles used in allowed requests but not held by the user, and accounts' unused direct memberships."""
    join_keys = ["user_id", "role"]
    role_usage = (
        deduplicate_requests(
            log.filter(allowed()).dropna(subset=join_keys), *join_keys, "ts"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("uses"), F.max("ts").alias("last_used_at"))
    )
    memberships = (
        salted_join(
            resolve_role_memberships(principals),
            _select_roles(principals),
            ["role_id"],
            spread_by=["principal_id"],
        )
        .join(principals.select("principal_id", "kind"), "principal_id")
        .groupBy(F.col("principal_id").alias("user_id"), "role")
        .agg(F.some(is_account() & (F.col("hops") == 1)).alias("member"))
    )
    is_member = F.col("member")
    finding = F.when(is_member.isNull(), "used_not_held").when(
        is_member & F.col("uses").isNull(), "held_not_used"
    )
    return (
        role_usage.join(memberships, join_keys, "full")
        .select(
            *join_keys,
            finding.alias("finding"),
            null_to_zero("uses").alias("uses"),
            "last_used_at"
        )
        .filter(F.col("finding").isNotNull())
    )


def find_unused_grants(
    grants: DataFrame,
    principals: DataFrame,
    log: DataFrame,
    now: datetime,
    idle_months: int = 3,
) -> DataFrame:
    """Find active grants older than ``idle_months`` that no entitled principal has used in that period."""
    cutoff = timestamp_literal(now) - F.make_ym_interval(months=F.lit(idle_months))
    memberships = materialize(resolve_role_memberships(principals).drop("hops"))
    member_counts = (
        memberships.filter(F.col("principal_id") != F.col("role_id"))
        .groupBy(F.col("role_id").alias("principal_id"))
        .agg(F.count("*").alias("holders"))
    )
    last_accesses = (
        _expand_to_grantees(get_last_access_times(log, now), memberships)
        .groupBy(F.col("grantee").alias("principal_id"), "dataset")
        .agg(F.max("last_used_at").alias("last_used_at"))
    )
    old_grants = grants.filter(is_active(now) & (F.col("granted_at") < cutoff))
    unused_grants = salted_join(
        old_grants,
        last_accesses,
        ["principal_id", "dataset"],
        "left",
        spread_by=["grant_id"],
        salts=1,
    ).filter(~is_true(F.col("last_used_at") >= cutoff))
    return salted_join(
        unused_grants, member_counts, ["principal_id"], "left", spread_by=["grant_id"]
    ).select(
        "grant_id",
        "principal_id",
        "dataset",
        (null_to_zero("holders") + 1).alias("beneficiaries"),
        "last_used_at",
    )


def find_redundant_grants(
    grants: DataFrame, principals: DataFrame, now: datetime
) -> DataFrame:
    """Find active account grants that could all be revoked without changing anyone's effective access.

    ``covered_by`` is the account's highest-priority active grant on the dataset: privileged before unprivileged,
    then inherited before direct, then the lowest ID. Exceptions expire, so they never count as covering grants.
    """
    access_key = ["principal_id", "dataset"]
    accounts = principals.filter(is_account())
    active_grants = grants.filter(is_active(now)).withColumn(
        "ordinary", ~is_true(F.col("privileged"))
    )
    account_grants = salted_join(
        active_grants, accounts, ["principal_id"], "left_semi", spread_by=["grant_id"]
    )
    permanent_grants = (
        active_grants.filter(~is_exception())
        .groupBy(F.col("principal_id").alias("grantee"), "dataset")
        .agg(F.min(F.struct("ordinary", "grant_id")).alias("offer"))
    )
    candidates = _expand_to_grantees(
        account_grants.select(*access_key).distinct(),
        resolve_role_memberships(principals),
    )
    is_direct = (F.col("grantee") == F.col("principal_id")).alias("direct")
    best_grants = (
        salted_join(
            candidates,
            permanent_grants,
            ["grantee", "dataset"],
            spread_by=["principal_id"],
            salts=1,
        )
        .groupBy(*access_key)
        .agg(
            F.min(F.struct("offer.ordinary", is_direct, "offer.grant_id")).alias("best")
        )
    )
    return (
        salted_join(
            account_grants, best_grants, access_key, spread_by=["grant_id"], salts=1
        )
        .filter(
            (F.col("grant_id") != F.col("best.grant_id"))
            & (F.col("ordinary") | ~F.col("best.ordinary"))
        )
        .select(
            "grant_id",
            *access_key,
            F.col("best.grant_id").alias("covered_by"),
            (~F.col("best.direct")).alias("by_role")
        )
    )


def _select_roles(principals: DataFrame) -> DataFrame:
    return principals.filter(~is_account()).select(
        F.col("login").alias("role"), F.col("principal_id").alias("role_id")
    )


def _expand_to_grantees(accesses: DataFrame, memberships: DataFrame) -> DataFrame:
    """Expand each access to one row per ``grantee`` that could have authorized it: the principal and its roles."""
    roles = memberships.select("principal_id", F.col("role_id").alias("grantee"))
    role_accesses = salted_join(
        accesses, roles, ["principal_id"], spread_by=["dataset"], salts=1
    )
    return accesses.withColumn("grantee", F.col("principal_id")).unionByName(
        role_accesses
    )
