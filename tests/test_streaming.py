"""Streams split into micro-batches and restarted after crashes must produce the same tables as an uninterrupted run."""

import bz2
import os
import random
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayhouse import Table
from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.plans import expected_sql
from assayhouse.plans.layers.silver import FEED_QUARANTINE_TABLE, SILVER_TABLE
from assayhouse.sources import landing
from assayhouse.sources.inputs import get_input_path, stream_input
from assayhouse.streaming import layers, quality, queries, security
from assayhouse.streaming.batches import StreamSettings
from tests.support import (
    make_arrow_table,
    bag,
    make_df,
    read_input_rows,
    reopen_warehouse,
    collect_rows,
    run_sql,
    spark_settings,
    crash_after_commit,
    crash_before_commit,
    write_files,
)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "progress"), compact_every=3)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a file to an input table and returns the table as a stream, one file per batch."""

    def add_file(table, rows):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        file_index = len(list(folder.iterdir()))
        pq.write_table(make_arrow_table(table, rows), folder / f"{file_index}.parquet")
        os.utime(folder / f"{file_index}.parquet", (file_index + 1, file_index + 1))
        return stream_input(spark, str(tmp_path), table, files_per_batch=1)

    return add_file


@pytest.fixture
def in_three_batches(deliver, awkward_inputs):
    def split_into_batches(table, order_by=None):
        rows = read_input_rows(awkward_inputs, table)
        rows = (
            sorted(rows, key=lambda row: row[order_by])
            if order_by
            else random.Random(1).sample(rows, len(rows))
        )
        return [
            deliver(table, rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3])
            for i in range(3)
        ][-1]

    return split_into_batches


@pytest.fixture
def assert_survives_stops(awkward_inputs):
    """Provide a check that crashes a stream after one commit and before another, resumes it and verifies its table."""

    def assert_recovers(start_stream, table, query):
        with crash_after_commit(table, after=0 if table.exists() else 1):
            start_stream().awaitTermination()
        with crash_before_commit(table, after=1):
            start_stream().awaitTermination()
        start_stream().awaitTermination()
        columns, expected = run_sql(awkward_inputs, expected_sql(query))
        assert bag(collect_rows(table.read(), *columns)) == bag(expected)

    return assert_recovers


def test_silver_insert_keeps_lowest_record_id_regardless_of_file_age(
    spark, warehouse, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_BATCH_BYTES", 1)
    pq.write_table(
        make_arrow_table("customers_clean", []),
        get_input_path(tmp_path, "customers_clean"),
    )
    # These customers are synthetic test data.
    for file_rows in (
        [(5, "Late", "A@x.io"), (2, "Bo", "b@x.io")],
        [(4, "Late", "b@x.io"), (0, None, "c@x.io"), (6, "Late", "c@x.io")],
        [(3, "Cy", "c@x.io"), (1, "Al", "a@x.io")],
    ):
        deliver(
            "customer_feed",
            [
                (record_id, 1, NOW + timedelta(record_id), "web", name, email)
                for record_id, name, email in file_rows
            ],
        )
    expected = [
        (i, i, name, f"{name[0]}@x.io", NOW + timedelta(i))
        for i, name in enumerate(["al", "bo", "cy"], 1)
    ]

    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, small_partitions_conf):
        with crash_before_commit(warehouse.table(FEED_QUARANTINE_TABLE), after=1):
            queries.stream_silver_insert(spark, str(tmp_path), warehouse)
        rows_after_crash = set(
            collect_rows(reopen_warehouse(warehouse).table(SILVER_TABLE).read())
        )
        assert (
            sorted(
                collect_rows(
                    queries.stream_silver_insert(
                        spark, str(tmp_path), reopen_warehouse(warehouse)
                    )
                )
            )
            == expected
        )
    assert set() < rows_after_crash < set(expected)
    assert collect_rows(
        reopen_warehouse(warehouse).table(FEED_QUARANTINE_TABLE).read(), "record_id"
    ) == [(0,)]


def test_null_alerts(warehouse, settings, in_three_batches, assert_survives_stops):
    feed_df = in_three_batches("customer_feed")
    alerts = warehouse.table("alerts.nulls", dated_by="hour_start")
    start_stream = partial(
        quality.alert_on_nulls, feed_df, ["name", "email", "phone"], alerts, settings
    )
    assert_survives_stops(start_stream, alerts, queries.stream_null_alerts)


def test_dataset_status(warehouse, settings, in_three_batches, assert_survives_stops):
    runs_df = in_three_batches("dataset_runs")
    status = warehouse.table("governance.status")
    start_stream = partial(quality.track_dataset_status, runs_df, status, settings)
    assert_survives_stops(start_stream, status, queries.stream_dataset_status)


def test_audit_archive(warehouse, settings, in_three_batches, assert_survives_stops):
    log_df = in_three_batches("audit_log")
    archive = warehouse.table("audit.archive", dated_by="ts")
    start_stream = partial(security.archive_requests, log_df, archive, settings)
    assert_survives_stops(start_stream, archive, queries.stream_audit_archive)


def test_denial_alerts(warehouse, settings, in_three_batches, assert_survives_stops):
    log_df = in_three_batches("audit_log")
    state_table = warehouse.table("audit.seen", dated_by="ts")
    alerts = warehouse.table("alerts.denials", dated_by="window_start")
    start_stream = partial(
        security.alert_on_denials, log_df, state_table, alerts, settings
    )
    assert_survives_stops(start_stream, alerts, queries.stream_denial_alerts)


def test_admin_then_export(
    warehouse, settings, in_three_batches, assert_survives_stops
):
    log_df = in_three_batches("audit_log")
    state_table = warehouse.table("audit.seen", dated_by="ts")
    alerts = warehouse.table("alerts.exports", dated_by="admin_at")
    start_stream = partial(
        security.alert_on_admin_then_export, log_df, state_table, alerts, settings
    )
    assert_survives_stops(start_stream, alerts, queries.stream_admin_then_export)


def test_running_monitor_retracts_alert_when_late_records_lower_null_rate(
    warehouse, deliver, tmp_path
):
    alerts = warehouse.table("alerts.nulls", dated_by="hour_start")
    feed_df = deliver("customer_feed", [(0, 1, NOW, "web", None)])
    interval_settings = StreamSettings(
        str(tmp_path / "progress"), timedelta(seconds=0.2)
    )
    monitor = quality.alert_on_nulls(feed_df, ["name"], alerts, interval_settings)
    try:
        monitor.processAllAvailable()
        assert collect_rows(alerts.read()) == [(NOW, "web", "name", 1, 1, 1.0)]
        deliver(
            "customer_feed",
            [(record_id, 1, NOW, "web", "A") for record_id in range(1, 20)],
        )
        monitor.processAllAvailable()
        assert collect_rows(alerts.read()) == []
    finally:
        monitor.stop()


def test_landed_files_are_ingested_once_across_restarts_regardless_of_age(
    warehouse, settings, tmp_path
):
    bronze = warehouse.table("bronze.landed")
    folder = tmp_path / "landing"
    write_files(folder, {"web_9.csv": 'name,email\n"A\nA",a@x.io\nShort\nEmpty,\n'})
    with crash_after_commit(bronze, after=1):
        layers.ingest_landed_files(str(folder), bronze, settings).awaitTermination()
    write_files(
        folder,
        {"app/app_1.csv": "email,name\na@x.io,Late\n,Empty again\nA@x.io,Variant\n"},
    )
    write_files(folder, {"app_2.csv": "name\nShort"})
    os.utime(folder / "app_2.csv", (1, 1))
    layers.ingest_landed_files(
        str(folder), bronze, settings, files_per_batch=1
    ).awaitTermination()
    assert sorted(
        collect_rows(bronze.read(), "file_id", "position", "name", "email")
    ) == [
        (1, 3, "Variant", "A@x.io"),
        (2, 1, "Short", None),
        (9, 1, "A\nA", "a@x.io"),
        (9, 2, "Short", None),
        (9, 3, "Empty", ""),
    ]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_deduplication_prefers_earliest_landed_file_regardless_of_discovery_order(
    warehouse, settings, tmp_path, files_per_batch
):
    names = [
        "c_20250331T120000.000000_1.csv",
        "c_20250331T110000.000000_3.csv",
        "c_20250331T110000.000000_2.csv",
    ]
    folder = write_files(
        tmp_path / "landing",
        {name: f"name,email\nN,shared\nN,{name}" for name in names},
    )
    for mtime, name in enumerate(names, start=1):
        os.utime(f"{folder}/{name}", (mtime, mtime))
    bronze = warehouse.table("bronze.landed")
    layers.ingest_landed_files(
        folder, bronze, settings, files_per_batch
    ).awaitTermination()
    assert sorted(collect_rows(bronze.read(), "file_id", "position")) == [
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 2),
    ]


def test_small_file_backlog_uses_far_fewer_tasks_than_files(
    spark, warehouse, settings, tmp_path
):
    file_count = 50 * spark.sparkContext.defaultParallelism
    folder = write_files(
        tmp_path / "landing", {f"c_{i}.csv": f"email\n{i}" for i in range(file_count)}
    )
    bronze = warehouse.table("bronze.landed")
    conf_before = spark.conf.getAll
    query = layers.ingest_landed_files(folder, bronze, settings)
    assert query.id in [active.id for active in spark.streams.active]
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < file_count / 2
    )
    assert bronze.read().count() == file_count and spark.conf.getAll == conf_before


def test_ingests_files_when_session_is_reused_with_different_startup_config(
    spark, warehouse, settings, tmp_path
):
    folder = write_files(tmp_path / "landing", {"c_1.csv": "email\nfirst\nsecond"})
    bronze = warehouse.table("bronze.landed")
    conf_key = "spark.driver.memory"
    original_value = spark.conf.get(conf_key)
    spark.builder.config(conf_key, "1234m").getOrCreate()
    try:
        layers.ingest_landed_files(folder, bronze, settings).awaitTermination()
    finally:
        spark.builder.config(conf_key, original_value).getOrCreate()
    assert sorted(collect_rows(bronze.read(), "file_id", "position")) == [
        (1, 1),
        (1, 2),
    ]


def test_backlog_over_path_limit_is_ingested_in_one_batch(
    warehouse, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_MAX_LISTED_PATHS", 2)
    files = {
        f"c_20250331T12000{9 - i}.000000_{i}.csv": f"email\nshared\n{i}"
        for i in range(5)
    }
    bronze = warehouse.table("bronze.landed")
    query = layers.ingest_landed_files(
        write_files(tmp_path / "landing", files), bronze, settings
    )
    query.awaitTermination()
    assert sorted(collect_rows(bronze.read(), "file_id", "position")) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 1),
        (4, 2),
    ]
    assert query.lastProgress["batchId"] == 0


def test_batch_over_path_limit_returns_only_its_own_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_MAX_LISTED_PATHS", 1)
    # The two corrupt files are synthetic test data.
    files = {
        "older.csv": b"\xff",
        "é +%.csv": b"name\nFirst",
        "between.csv": b"name\nOther",
        "last.csv.bz2": bz2.compress(b"name\nLast"),
        "newer.csv": b"\xff",
    }
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    paths_df = make_df(spark, "path string", zip(["é +%.csv", "last.csv.bz2"]))
    assert sorted(
        collect_rows(landing.read_csv_batch(paths_df, str(tmp_path), ["name"]), "name")
    ) == [("First",), ("Last",)]


@pytest.mark.parametrize("stream", ["bronze", "silver", "status"])
def test_small_batch_reads_and_rewrites_small_fraction_of_large_table(
    spark, warehouse, deliver, tmp_path, stream
):
    table = warehouse.table("large.table")
    settings = StreamSettings(str(tmp_path / "progress"), bucket_bytes=20_000)
    key_expr = "'k' || id"
    ts_expr = "timestamp_ntz'2999-01-01'"
    column_exprs = {
        "bronze": f"'p' path; id file_id; id position; 'n' name; {key_expr} email; {ts_expr} ingestion_timestamp",
        "silver": f"id customer_key; id customer_id; 'n' customer_name; {key_expr} customer_email; {ts_expr} created_at",
        "status": f"{key_expr} dataset; id last_run_id; {ts_expr} last_finished_at; 's' status; {ts_expr} last_good_at;"
        "id checked_runs; id failing_runs",
    }
    table.replace(spark.range(40_000).selectExpr(*column_exprs[stream].split(";")))

    def run_batch(*keys):
        if stream == "bronze":
            folder = write_files(
                tmp_path / "landing", {f"{keys[0]}.csv": "\n".join(["email", *keys])}
            )
            return layers.ingest_landed_files(folder, table, settings)
        if stream == "silver":
            feed_df = deliver(
                "customer_feed",
                [
                    (record_id, 1, NOW, "web", "N", key)
                    for record_id, key in enumerate(keys)
                ],
            )
            return layers.insert_customers(
                feed_df, table, warehouse.table("quarantine.feed"), settings
            )
        runs_df = deliver(
            "dataset_runs", [(1, key, NOW, NOW, "succeeded", 1, 0) for key in keys]
        )
        return quality.track_dataset_status(runs_df, table, settings)

    run_batch("first").awaitTermination()
    files_before = set(table.read().inputFiles())
    with patch.object(
        Table, "read_parts", autospec=True, side_effect=Table.read_parts
    ) as read_parts_spy:
        run_batch("k7", "second").awaitTermination()
    scanned_parts = {
        part
        for call in read_parts_spy.call_args_list
        if call.args[0] is table
        for part in call.args[1]
    }
    assert (
        len(files_before) > 16
        and len(scanned_parts) <= 6
        and len(files_before - set(table.read().inputFiles())) <= 1
    )
    assert table.read().count() == 40_002


def test_corrupt_file_fails_bronze_stream_until_repaired(warehouse, tmp_path, settings):
    bronze = warehouse.table("bronze.landed")
    folder = write_files(tmp_path / "landing", {"a.csv": "name\nPlain"})
    (tmp_path / "landing" / "b.csv.zst").write_bytes(
        pa.compress(b"name\nPacked", "zstd", asbytes=True)
    )
    # The corrupt file is synthetic test data.
    (tmp_path / "landing" / "c.csv.bz2").write_bytes(b"name\nMended")
    with pytest.raises(Exception, match="cannot read .*c.csv.bz2"):
        layers.ingest_landed_files(folder, bronze, settings).awaitTermination()
    assert collect_rows(bronze.read()) == []

    (tmp_path / "landing" / "c.csv.bz2").write_bytes(bz2.compress(b"name\nMended"))
    layers.ingest_landed_files(folder, bronze, settings).awaitTermination()
    assert sorted(collect_rows(bronze.read(), "name")) == [
        ("Mended",),
        ("Packed",),
        ("Plain",),
    ]
