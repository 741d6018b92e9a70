"""Peer group analysis: cluster accounts by dataset usage to propose roles and flag unusual grants."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.times import day_of
from assayhouse.operators.dedup import first_per_key
from assayhouse.operators.joins import salted_join
from assayhouse.plans.access.grants import is_account, is_active
from assayhouse.plans.audit.requests import filter_dataset_accesses
from assayhouse.storage.scratch import materialize

MIN_PEERS = 2


def cluster_peer_groups(usage: DataFrame) -> DataFrame:
    """Assign a ``peer_group`` to each account in ``usage`` (principal_id, dataset, days).

    Runs label propagation on the bipartite graph of accounts and datasets. An account's initial label is its
    highest-weight dataset. Each iteration assigns every dataset to the group that uses it most, then moves every
    account to the group whose other members share most of its datasets. The number of groups scales with the
    organization, and no pairwise account comparison is needed.

    Iteration stops when an assignment repeats. If the algorithm oscillates between several assignments, the one
    with the lowest checksum is returned.
    """
    edges = materialize(_build_weighted_edges(usage))
    weight = F.col("weight")
    groups = _select_top_peer_group(
        edges.withColumn("peer_group", F.col("dataset")),
        "principal_id",
        "peer_group",
        weight,
    )
    groups_by_checksum: dict[int, DataFrame] = {}
    while True:
        labelled_edges = salted_join(
            edges,
            groups.drop("votes"),
            ["principal_id"],
            spread_by=["dataset"],
            salts=1,
        )
        dataset_labels = _select_top_peer_group(
            labelled_edges, "dataset", "peer_group", weight
        ).withColumnRenamed("peer_group", "leader")
        candidates = salted_join(
            labelled_edges, dataset_labels, ["dataset"], spread_by=["principal_id"]
        )
        peer_votes = F.col("votes") - F.when(
            F.col("leader") == F.col("peer_group"), weight
        ).otherwise(0)
        affinity = F.ceil(weight / F.sqrt("audience") * peer_votes)
        groups = materialize(
            _select_top_peer_group(candidates, "principal_id", "leader", affinity)
        )
        checksum = (
            groups.agg(F.bit_xor(F.xxhash64("principal_id", "peer_group"))).first()[0]
            or 0
        )
        if checksum in groups_by_checksum:
            cycle = list(groups_by_checksum)[list(groups_by_checksum).index(checksum) :]
            return groups_by_checksum[min(cycle)].drop("votes")
        groups_by_checksum[checksum] = groups


def compare_with_peers(
    audit_log: DataFrame, grants: DataFrame, principals: DataFrame, now: datetime
) -> DataFrame:
    """Compare each account with its peers, with one row per dataset it uses or has an active direct grant on.

    ``proposed_for_role`` flags datasets that at least half the group uses. ``unusual_grant`` flags grants on
    datasets that no peer uses or has a grant on. An account with no usage has no group, and neither flag is set
    for accounts with fewer than ``MIN_PEERS`` peers.
    """
    access_keys = ["principal_id", "dataset"]
    accounts = principals.filter(is_account()).select("principal_id")

    def filter_to_accounts(df: DataFrame) -> DataFrame:
        return salted_join(
            df, accounts, ["principal_id"], "left_semi", spread_by=["dataset"], salts=1
        )

    access_events = filter_dataset_accesses(audit_log).withColumnRenamed(
        "user_id", "principal_id"
    )
    usage = materialize(
        filter_to_accounts(
            access_events.groupBy(*access_keys).agg(
                F.count_distinct(day_of(F.col("ts"))).alias("days")
            )
        )
    )
    active_grants = filter_to_accounts(
        grants.filter(is_active(now))
        .select(*access_keys, F.lit(True).alias("granted"))
        .distinct()
    )
    access = (
        usage.select(*access_keys, F.lit(True).alias("used"))
        .join(active_grants, access_keys, "full")
        .fillna(False)
    )

    groups = cluster_peer_groups(usage)
    access_with_group = salted_join(
        access, groups, ["principal_id"], "left", spread_by=["dataset"], salts=1
    )
    access_counts = access_with_group.groupBy("peer_group", "dataset").agg(
        F.count_if("used").alias("using"), F.count_if("granted").alias("holding")
    )
    group_sizes = groups.groupBy("peer_group").agg(F.count("*").alias("group_size"))
    group_profiles = salted_join(
        access_counts, group_sizes, ["peer_group"], spread_by=["dataset"]
    )

    peers_using = F.coalesce(F.col("using") - F.col("used").cast("int"), F.lit(0))
    peers_granted = F.coalesce(
        F.col("holding") - F.col("granted").cast("int"), F.lit(0)
    )
    has_enough_peers = F.col("group_size") > MIN_PEERS
    return (
        salted_join(
            access_with_group,
            group_profiles,
            ["peer_group", "dataset"],
            "left",
            spread_by=["principal_id"],
            salts=1,
        )
        .fillna({"group_size": 1})
        .select(
            *access_keys,
            "peer_group",
            "group_size",
            "used",
            "granted",
            peers_using.alias("peers_using"),
            peers_granted.alias("peers_granted"),
            (has_enough_peers & (2 * F.col("using") >= F.col("group_size"))).alias(
                "proposed_for_role"
            ),
            (
                has_enough_peers & F.col("granted") & (peers_using + peers_granted == 0)
            ).alias("unusual_grant"),
        )
    )


def _build_weighted_edges(usage: DataFrame) -> DataFrame:
    """Build degree-normalized edges, so that popular datasets and services that use everything do not merge groups."""
    dataset_degrees = usage.groupBy("dataset").agg(F.count("*").alias("audience"))
    account_degrees = usage.groupBy("principal_id").agg(F.count("*").alias("breadth"))
    edges = salted_join(usage, dataset_degrees, ["dataset"], spread_by=["principal_id"])
    edges = salted_join(edges, account_degrees, ["principal_id"], spread_by=["dataset"])
    # A dataset used by only one account carries no peer signal. Integer weights keep the vote sums deterministic.
    raw_weight = (
        F.log1p("days")
        * (1 - 1 / F.col("audience"))
        / F.sqrt("audience")
        / F.sqrt("breadth")
    )
    return edges.select(
        "principal_id",
        "dataset",
        "audience",
        F.ceil(100_000 * raw_weight).alias("weight"),
    )


def _select_top_peer_group(
    edges: DataFrame, node_column: str, group_column: str, weight: Column
) -> DataFrame:
    """Return the ``peer_group`` with the most weighted ``votes`` for each node."""
    votes = edges.groupBy(node_column, F.col(group_column).alias("peer_group")).agg(
        F.sum(weight).alias("votes")
    )
    return first_per_key(votes, [node_column], [-F.col("votes"), "peer_group"])
