"""Tests for the bronze and silver loads, covering edge cases, reruns and crash recovery."""

from datetime import datetime

import pytest

from assayhouse.operators.constraints import NullViolation
from assayhouse.plans import expected_sql
from assayhouse.plans.layers import queries
from assayhouse.plans.layers.bronze import (
    BRONZE_TABLE,
    SEED_CUSTOMERS,
    load_bronze,
    refresh_per_export,
)
from assayhouse.plans.layers.end_to_end import load_files, load_governed, replay_exports
from assayhouse.plans.layers.profiles import PROFILE_TABLE, merge_profiles
from assayhouse.plans.layers.silver import (
    FEED_QUARANTINE_TABLE,
    QUARANTINE_TABLE,
    SILVER_TABLE,
    load_silver,
    load_validated,
    merge_latest,
)
from assayhouse.plans.quality.gate import STATUS_TABLE
from assayhouse.sources.inputs import get_input_path, read_input
from assayhouse.storage.tables import TableNotFoundError
from tests.support import (
    bag,
    make_df,
    reopen_warehouse,
    collect_rows,
    run_sql,
    crash_before_commit,
    write_files,
)

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


@pytest.fixture
def bronze(warehouse):
    return warehouse.table(BRONZE_TABLE)


@pytest.fixture
def silver(warehouse):
    return warehouse.table(SILVER_TABLE)


@pytest.fixture
def export(tmp_path_factory):
    """Return a function that writes records to a CSV file with a name,email header and returns its path."""
    return (
        lambda text: write_files(
            tmp_path_factory.mktemp("export"), {"c.csv": f"name,email\n{text}"}
        )
        + "/c.csv"
    )


def customers(silver):
    return sorted(
        collect_rows(silver.read(), "customer_id", "customer_name", "customer_email")
    )


def make_feed_df(spark, records):
    """Build a customer feed DataFrame from (load_id, name, email) tuples."""
    rows = [
        (record_id, load_id, MONDAY, "web", name, email)
        for record_id, (load_id, name, email) in enumerate(records, 1)
    ]
    return make_df(spark, "customer_feed", rows)


@pytest.mark.parametrize(
    "text, bronze_ids, expected",
    [
        (
            "A,a@x.io\nB,a@x.io\nC,c@x.io",
            [1, 3],
            [(1, "a", "a@x.io"), (3, "c", "c@x.io")],
        ),
        ("A,A@x.io\nB,a@x.io", [1, 2], [(1, "a", "a@x.io")]),
        ("A,\nB,", [1], [(1, "a", "")]),
        (
            "A, a@x.io\nB,a@x.io\nÉ,nope",
            [1, 2, 3],
            [(1, "a", " a@x.io"), (2, "b", "a@x.io"), (3, "é", "nope")],
        ),
        (
            "",
            [1, 2],
            [
                (1, "alice example", "alice@example.com"),
                (2, "bob example", "bob@example.com"),
            ],
        ),
    ],
    ids=[
        "repeat",
        "case variant",
        "empty emails",
        "neither trimmed nor validated",
        "no records",
    ],
)
def test_loads_bronze_then_silver(bronze, silver, export, text, bronze_ids, expected):
    assert load_bronze(export(text), bronze, MONDAY, SEED_CUSTOMERS) == len(bronze_ids)
    assert sorted(collect_rows(bronze.read(), "id", "ingestion_timestamp")) == [
        (row_id, MONDAY) for row_id in bronze_ids
    ]
    assert load_silver(bronze, silver, MONDAY) == len(expected)
    assert customers(silver) == expected


def test_missing_source_falls_back_to_seed_only_if_provided(bronze, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_bronze(str(tmp_path / "absent"), bronze, MONDAY)
    for first_id in (1, 3):
        assert (
            load_bronze(str(tmp_path / "absent"), bronze, MONDAY, SEED_CUSTOMERS) == 2
        )
        assert min(collect_rows(bronze.read(), "id", "name", "email")) == (
            first_id,
            *SEED_CUSTOMERS[0],
        )


def test_dropped_record_ids_are_not_reused_and_silver_is_insert_only(
    warehouse, bronze, silver, export
):
    load_bronze(export("A,a@x.io\nDropped,a@x.io"), bronze, MONDAY)
    load_silver(bronze, silver, MONDAY)
    bronze = reopen_warehouse(warehouse).table(BRONZE_TABLE)
    load_bronze(export("Z,a@x.io\nB,b@x.io"), bronze, TUESDAY)
    assert sorted(collect_rows(bronze.read(), "id", "name")) == [(3, "Z"), (4, "B")]
    assert [load_silver(bronze, silver, TUESDAY) for _ in range(2)] == [1, 0]
    assert sorted(collect_rows(silver.read())) == [
        (1, 1, "a", "a@x.io", MONDAY),
        (2, 4, "b", "b@x.io", TUESDAY),
    ]


def test_crashed_bronze_load_preserves_existing_data(warehouse, bronze, export):
    load_bronze(export("A,a@x.io"), bronze, MONDAY)
    with crash_before_commit(bronze):
        load_bronze(export("B,b@x.io"), bronze, TUESDAY)
    assert collect_rows(
        reopen_warehouse(warehouse).table(BRONZE_TABLE).read(), "name"
    ) == [("A",)]


def test_silver_load_requires_bronze_table(bronze, silver):
    with pytest.raises(TableNotFoundError):
        load_silver(bronze, silver, MONDAY)
    assert not silver.exists()


def test_null_rejects_batch_even_for_existing_email_unless_quarantined(
    spark, warehouse, bronze, silver
):
    silver.replace(make_df(spark, "customers_clean", [(7, 1, "a", "a@x.io", MONDAY)]))
    bronze.replace(
        make_df(
            spark,
            "customers_raw",
            [(2, None, "a@x.io", TUESDAY), (3, "B", "b@x.io", TUESDAY)],
        )
    )
    with pytest.raises(NullViolation):
        load_silver(bronze, silver, TUESDAY)
    assert customers(silver) == [(1, "a", "a@x.io")]

    quarantine = warehouse.table(QUARANTINE_TABLE)
    assert [load_silver(bronze, silver, TUESDAY, quarantine) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_rows(quarantine.read(), "id", "reason") == [(2, "null_field")]


def test_restart_between_stages_does_not_reload_bronze(warehouse, silver, export):
    with crash_before_commit(silver):
        load_files(export("A,a@x.io\nShort\nShort\nB,b@x.io"), warehouse, MONDAY)
    restarted = reopen_warehouse(warehouse)
    assert load_files(export("Never,read@x.io"), restarted, MONDAY) == (0, 2)
    assert customers(restarted.table(SILVER_TABLE)) == [
        (1, "a", "a@x.io"),
        (4, "b", "b@x.io"),
    ]
    assert sorted(collect_rows(restarted.table(QUARANTINE_TABLE).read(), "id")) == [
        (2,),
        (3,),
    ]
    assert load_files(export("B,b@x.io\nC,c@x.io"), restarted, TUESDAY) == (2, 1)


def test_rerun_of_completed_load_ingests_new_files(warehouse, silver, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"c_1.csv": "name,email\nA,a@x.io"})
    assert load_files(landing_dir, warehouse, MONDAY) == (1, 1)
    write_files(landing_dir, {"c_2.csv": "name,email\nB,b@x.io"})
    assert load_files(landing_dir, warehouse, MONDAY) == (2, 1)
    assert customers(silver) == [(1, "a", "a@x.io"), (3, "b", "b@x.io")]


def test_large_exports_are_published_sequentially_and_cleaned_up(spark, bronze):
    feed = make_feed_df(
        spark,
        [(1, "A", "a"), (2, "B", "b"), (1, "A", "a"), (3, "C", "c"), (3, "D", None)],
    )
    assert refresh_per_export(feed, bronze, records_per_pass=3) == {1: 1, 2: 1, 3: 2}
    assert sorted(collect_rows(bronze.read_all_written(), "id", "name")) == [
        (4, "C"),
        (5, "D"),
    ]


def test_profile_merge_resumes_with_late_records_and_new_customers(
    spark, warehouse, awkward_inputs
):
    feed, silver = (
        read_input(spark, awkward_inputs, name)
        for name in ("customer_feed", "customers_clean")
    )
    with crash_before_commit(warehouse.table(PROFILE_TABLE), after=3):
        initial_feed = feed.filter("load_id != 4 OR record_id % 2 = 0")
        merge_profiles(
            silver.filter("customer_key % 2 = 0"),
            initial_feed,
            warehouse.table(PROFILE_TABLE),
        )
    merge_profiles(
        silver, feed, gold := reopen_warehouse(warehouse).table(PROFILE_TABLE)
    )
    columns, expected = run_sql(
        awkward_inputs, expected_sql(queries.gold_customer_profile)
    )
    assert bag(collect_rows(gold.read(), *columns)) == bag(expected)


def test_refresh_resumes_from_first_uncommitted_export(spark, warehouse, bronze):
    feed = make_feed_df(
        spark,
        [(1, "A", "a"), (1, "A", "a"), (2, "B", "b"), (3, "C", None), (3, "D", None)],
    )
    with crash_before_commit(bronze, after=2):
        refresh_per_export(feed, bronze)
    bronze = reopen_warehouse(warehouse).table(BRONZE_TABLE)
    assert collect_rows(bronze.read(), "id", "name") == [(1, "A")]
    assert [refresh_per_export(feed, bronze) for _ in range(2)] == [{2: 1, 3: 2}, {}]
    assert sorted(collect_rows(bronze.read(), "id", "name")) == [(4, "C"), (5, "D")]


def test_replay_reports_rejected_loads_and_resumes_after_crash(
    spark, warehouse, bronze, silver, awkward_inputs
):
    feed = read_input(spark, awkward_inputs, "customer_feed")
    silver.adopt(get_input_path(awkward_inputs, "customers_clean"))
    with crash_before_commit(silver, after=3):
        replay_exports(feed, bronze, silver)
    bronze, silver = map(
        reopen_warehouse(warehouse).table, (BRONZE_TABLE, SILVER_TABLE)
    )
    outcomes = replay_exports(feed, bronze, silver)
    assert outcomes.pop(8) > 0 and outcomes == {4: None, 7: None, 20: None}
    assert bag(collect_rows(silver.read())) == bag(
        run_sql(awkward_inputs, expected_sql(queries.silver_load_replay))[1]
    )


def test_validated_load_is_idempotent(warehouse, bronze, silver, awkward_inputs):
    bronze.adopt(get_input_path(awkward_inputs, "customers_raw"))
    quarantine = warehouse.table(QUARANTINE_TABLE)
    first_run, second_run = (
        collect_rows(
            load_validated(bronze, silver, quarantine, MONDAY), "id", "outcome"
        )
        for _ in range(2)
    )
    assert bag(collect_rows(silver.read(), "customer_id")) == bag(
        (row_id,) for row_id, outcome in first_run if outcome == "inserted"
    )
    assert bag(collect_rows(quarantine.read(), "id", "reason")) == bag(
        row for row in first_run if row[1] in ("null_field", "invalid_email")
    )
    assert bag(second_run) == bag(
        (row_id, outcome.replace("inserted", "known")) for row_id, outcome in first_run
    )


def test_merge_latest_is_atomic_and_idempotent(spark, warehouse, silver):
    silver.replace(make_df(spark, "customers_clean", [(7, 1, "old", "a@x.io", MONDAY)]))
    feed = make_feed_df(spark, [(1, "New", "A@x.io"), (1, "B", "b@x.io")])
    with crash_before_commit(silver):
        merge_latest(feed, silver, TUESDAY)
    silver = reopen_warehouse(warehouse).table(SILVER_TABLE)
    assert customers(silver) == [(1, "old", "a@x.io")]
    assert sorted(collect_rows(merge_latest(feed, silver, TUESDAY))) == [
        (7, "updated"),
        (8, "inserted"),
    ]
    assert collect_rows(merge_latest(feed, silver, TUESDAY)) == []
    assert sorted(collect_rows(silver.read())) == [
        (7, 1, "new", "a@x.io", MONDAY),
        (8, 2, "b", "b@x.io", TUESDAY),
    ]


def test_governed_load_commits_gate_status_first_and_keeps_suppressing_erased_subjects(
    spark, warehouse, silver
):
    records = [
        (1, "", "nameless@x.io"),
        (1, "Gone", "gone@x.io"),
        *[(1, "A", "a@x.io")] * 198,
        (2, "B", "malformed"),
    ]
    requests = make_df(
        spark, "subject_requests", [(1, " GONE@x.io", "erase", MONDAY, TUESDAY)]
    )
    with crash_before_commit(silver):
        load_governed(make_feed_df(spark, records), requests, warehouse)
    restarted = reopen_warehouse(warehouse)
    assert dict(
        collect_rows(restarted.table(STATUS_TABLE).read(), "load_id", "status")
    ) == {1: "published", 2: "DQ-failed"}

    updated_feed = make_feed_df(
        spark, [*records, (3, "Back", "Gone@x.io"), (3, "C", "c@x.io")]
    )
    assert [
        load_governed(updated_feed, requests.limit(0), restarted) for _ in range(2)
    ] == [2, 0]
    assert sorted(
        collect_rows(restarted.table(SILVER_TABLE).read(), "customer_name", "load_id")
    ) == [("a", 1), ("c", 3)]
    assert collect_rows(
        restarted.table(FEED_QUARANTINE_TABLE).read(), "record_id", "reason"
    ) == [(1, "invalid_name")]
    assert restarted.table(STATUS_TABLE).read().count() == 3


def test_governed_load_reevaluates_gate_before_loading_late_records(
    spark, warehouse, silver
):
    initial = [(1, "A", "a@x.io"), (2, "B", "b@x.io")]
    requests = make_df(spark, "subject_requests", [])
    late = [(1, "C", "c@x.io"), (2, "D", "d@x.io"), (2, "E", "malformed")]
    assert [
        load_governed(make_feed_df(spark, records), requests, warehouse)
        for records in (initial, initial + late)
    ] == [2, 1]
    assert [name for _, name, _ in customers(silver)] == ["a", "b", "c"]
