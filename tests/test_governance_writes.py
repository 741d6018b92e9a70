"""Tests for governance jobs that write to tables, including crash recovery and reruns."""

from datetime import datetime, timedelta

from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.plans.access.reviews import (
    apply_revocations,
    publish_due_reviews,
    build_review_schedule,
)
from assayhouse.plans.access.roles import (
    resolve_effective_access,
    find_redundant_grants,
)
from assayhouse.plans.catalog.stewardship import sync_failed_tags
from assayhouse.plans.quality.gate import get_customer_rules, run_gate
from assayhouse.sources.inputs import read_inputs
from tests.support import (
    bag,
    make_df,
    reopen_warehouse,
    collect_rows,
    crash_before_commit,
)

EARLIER = NOW - timedelta(days=10)


def make_df_with_ids(spark, records):
    return make_df(
        spark,
        "day int, name string, email string, id int",
        [(*record, row_id) for row_id, record in enumerate(records)],
    )


def test_gate_publishes_at_exact_threshold_and_is_idempotent(spark, warehouse):
    valid, invalid = ("A", "a@x.io"), (None, "a@x.io")
    records = [(1, *invalid), *[(1, *valid)] * 199, (2, *invalid), *[(2, *valid)] * 198]
    df = make_df_with_ids(spark, records)
    table_names = ("governance.status", "published.customers")
    status, published = map(warehouse.table, table_names)
    with crash_before_commit(published):
        run_gate(df, "day", "id", get_customer_rules(), status, published)
    assert status.read().count() == 2

    for _ in range(2):
        status, published = map(reopen_warehouse(warehouse).table, table_names)
        report = run_gate(df, "day", "id", get_customer_rules(), status, published)
        results = sorted(collect_rows(report, "day", "status", "published_rows"))
        assert results == [(1, "published", 199), (2, "DQ-failed", 0)]
    assert bag(collect_rows(published.read().drop("id"))) == {(1, *valid): 199}


def test_late_records_are_published_once_and_can_flip_gate_status(spark, warehouse):
    valid, invalid = ("A", "a@x.io"), (None, "a@x.io")
    initial = [*[(1, *valid)] * 10, (2, *valid), (3, *invalid)]
    late = [*[(1, *valid)] * 5, (2, *invalid), *[(3, *valid)] * 199]
    for records in (initial, initial + late, initial + late):
        status, published = map(
            reopen_warehouse(warehouse).table,
            ("governance.status", "published.customers"),
        )
        report = run_gate(
            make_df_with_ids(spark, records),
            "day",
            "id",
            get_customer_rules(),
            status,
            published,
        )
    results = sorted(collect_rows(report, "day", "records", "status", "published_rows"))
    assert results == [
        (1, 15, "published", 15),
        (2, 2, "DQ-failed", 0),
        (3, 200, "published", 199),
    ]


def test_tag_sync_preserves_other_columns_and_notifies_once(spark, warehouse):
    records = [
        {
            "dataset": "failing",
            "layer": "gold",
            "owner_id": 7,
            "stewards": ["ann"],
            "tags": ["z", None, "a"],
        },
        {"dataset": "mended", "layer": "gold", "tags": ["DQ-failed", "b", "DQ-failed"]},
    ]
    history = [
        (1, "failing", NOW, NOW, "succeeded", 100, 1),
        (2, "mended", NOW, NOW, "succeeded", 200, 1),
    ]
    runs = make_df(spark, "dataset_runs", history)
    catalog = warehouse.table("governance.catalog")
    notifications = warehouse.table("governance.notifications")
    before = catalog.replace(make_df(spark, "dataset_catalog", records))
    with crash_before_commit(catalog):
        sync_failed_tags(catalog, runs, notifications)

    changes = [
        dict(
            collect_rows(
                sync_failed_tags(catalog, runs, notifications), "dataset", "change"
            )
        )
        for _ in range(2)
    ]
    assert changes == [
        {"failing": "tagged", "mended": "cleared"},
        {"failing": "none", "mended": "none"},
    ]
    tags = dict(collect_rows(catalog.read(), "dataset", "tags"))
    assert tags == {"failing": ["z", None, "a", "DQ-failed"], "mended": ["b"]}
    assert sorted(collect_rows(catalog.read().drop("tags"))) == sorted(
        collect_rows(before.drop("tags"))
    )
    assert collect_rows(notifications.read()) == [("failing", 1, 7, ["ann"])]


def test_revocations_are_applied_and_logged_once(spark, warehouse):
    records = [
        {
            "grant_id": grant_id,
            "principal_id": 5,
            "dataset": "d",
            "reviews": [(EARLIER, EARLIER, decision)],
        }
        for grant_id, decision in enumerate(["revoke", "reauthorize"])
    ]
    grants = warehouse.table("governance.grants")
    revocation_log = warehouse.table("audit.revocations")
    grants.replace(make_df(spark, "access_grants", records))
    with crash_before_commit(grants):
        apply_revocations(grants, revocation_log, NOW)
    assert [
        collect_rows(apply_revocations(grants, revocation_log, NOW), "grant_id")
        for _ in range(2)
    ] == [[(0,)], []]
    assert dict(collect_rows(grants.read(), "grant_id", "revoked_at")) == {
        0: NOW,
        1: None,
    }
    assert collect_rows(revocation_log.read()) == [(0, 5, "d", "revoke", EARLIER, NOW)]


def test_review_report_lists_due_and_overdue_grants_with_owner(spark, warehouse):
    grant_times = [datetime(2024, 11, 30), datetime(2025, 1, 8), datetime(2025, 1, 9)]
    grants = make_df(
        spark,
        "access_grants",
        [
            (grant_id, 5, "d", True, granted_at)
            for grant_id, granted_at in enumerate(grant_times)
        ],
    )
    catalog = make_df(spark, "dataset_catalog", [{"dataset": "d", "owner_id": 7}])
    schedule = build_review_schedule(
        grants, make_df(spark, "audit_log", []), catalog, NOW
    )
    report = publish_due_reviews(schedule, warehouse.table("governance.due"))
    assert sorted(
        collect_rows(report.selectExpr("reviewer_id", "string(due_on)", "state"))
    ) == [
        (7, "2025-02-28", "overdue"),
        (7, "2025-04-08", "due"),
    ]


def test_revoking_all_redundant_grants_preserves_effective_access(
    spark, awkward_inputs
):
    principals, grants = read_inputs(
        spark, awkward_inputs, "iam_principals", "access_grants"
    )
    redundant_ids = [
        grant_id
        for (grant_id,) in collect_rows(
            find_redundant_grants(grants, principals, NOW), "grant_id"
        )
    ]
    before, after = (
        bag(
            collect_rows(
                resolve_effective_access(principals, current_grants, NOW),
                "principal_id",
                "dataset",
                "privileged",
            )
        )
        for current_grants in (
            grants,
            grants.filter(~grants.grant_id.isin(redundant_ids)),
        )
    )
    assert redundant_ids and before == after
