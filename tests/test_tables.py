"""Tests for warehouse tables and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from assayhouse.operators.merge import append_missing_rows, upsert
from assayhouse.storage import scratch
from assayhouse.storage.tables import ConcurrentModificationError, TableNotFoundError
from tests.support import make_df, local_files, reopen_warehouse, collect_rows

JANUARY = datetime(2024, 1, 31, 23, 59, 59, 999999)
FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 10, 2, 30)


def ids(table):
    return sorted(row_id for (row_id,) in collect_rows(table.read(), "id"))


def make_timestamped_df(spark, *rows):
    return make_df(spark, "id int, ts timestamp_ntz, text string", rows)


def test_read_missing_table_raises(warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.table("bronze.numbers").read()


@pytest.mark.parametrize("change", ["replace", "append"])
def test_failed_write_leaves_rows_and_metadata_unchanged(spark, warehouse, change):
    table = warehouse.table("bronze.numbers")
    table.replace(spark.range(3), step=1)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('boom')) AS id"
    )
    with pytest.raises(Exception, match="boom"):
        getattr(table, change)(failing_df, step=2)
    reopened_table = reopen_warehouse(warehouse).table("bronze.numbers")
    assert (ids(reopened_table), reopened_table.notes) == ([0, 1, 2], {"step": 1})


def test_replace_from_same_table_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("bronze.numbers")
    snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert (ids(table), snapshot_df.count()) == ([1, 2], 3)


def test_concurrent_write_is_rejected_until_refresh(spark, warehouse):
    first_writer = warehouse.table("bronze.numbers")
    second_writer = reopen_warehouse(warehouse).table("bronze.numbers")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentModificationError):
        second_writer.append(spark.range(5, 6))
    second_writer.refresh()
    second_writer.append(spark.range(5, 6))
    assert ids(second_writer) == [0, 5]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("bronze.numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("text", F.lit("new")))
    with pytest.raises(TypeError):
        table.append(spark.range(1).select(F.col("id").cast("string")))
    assert sorted(collect_rows(table.read())) == [(0, None), (1, "new")]


def test_partitioned_table_reads_and_rewrites_only_affected_months(spark, warehouse):
    warehouse.table("audit.events", dated_by="ts").replace(
        make_timestamped_df(spark, (1, JANUARY), (2, FEBRUARY), (3, MARCH))
    )
    table = reopen_warehouse(warehouse).table("audit.events")
    january_df = table.read_days([date(2024, 1, 31), date(2024, 1, 2)])
    assert (
        collect_rows(january_df, "id") == [(1,)] and len(january_df.inputFiles()) == 1
    )

    upsert(
        table,
        make_timestamped_df(spark, (3, MARCH, "changed"), (4, MARCH, "added")),
        ["id"],
    )
    assert (
        append_missing_rows(
            table,
            make_timestamped_df(spark, (1, JANUARY, "repeated"), (5, FEBRUARY)),
            ["id"],
        ).count()
        == 1
    )
    assert set(january_df.inputFiles()) < set(table.read().inputFiles())
    assert dict(collect_rows(table.read(), "id", "text")) == {
        1: None,
        2: None,
        3: "changed",
        4: "added",
        5: None,
    }


def test_discard_superseded_deletes_only_current_run_directories(
    spark, warehouse, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "original"))
    external_df = (
        warehouse.table("bronze.numbers").adopt(str(tmp_path / "original")).read()
    )
    previous_run_df = warehouse.table("bronze.numbers").replace(spark.range(4))
    table = reopen_warehouse(warehouse).table("bronze.numbers")
    current_run_df = table.replace(spark.range(3))
    table.replace(spark.range(2))

    retained_dirs = {
        Path(directory.removeprefix("file:"))
        for directory in table.discard_superseded()
    }
    assert retained_dirs == {
        file.parent for file in local_files(external_df) + local_files(previous_run_df)
    }
    assert (external_df.count(), previous_run_df.count(), ids(table)) == (5, 4, [0, 1])
    assert not any(file.exists() for file in local_files(current_run_df))


def test_compaction_merges_only_small_directories(spark, warehouse):
    table = warehouse.table("bronze.numbers")
    large_df = table.append(spark.range(3, 50_000), step=1)
    for row_id in range(3):
        table.append(spark.range(row_id, row_id + 1))
    table.compact(small_bytes=50_000)
    assert (ids(table), table.notes) == (list(range(50_000)), {"step": 1})
    assert len(set(table.read().inputFiles()) - set(large_df.inputFiles())) == 1


def test_warehouse_lists_only_tables_and_sql_reads_latest_snapshots(spark, warehouse):
    warehouse.table("bronze.numbers").replace(spark.range(3))
    warehouse.table("silver.numbers").create("id bigint")
    spark.range(1).write.json(warehouse.new_folder("exports.numbers"))
    assert warehouse.table_names() == ["bronze.numbers", "silver.numbers"]
    reopen_warehouse(warehouse).table("silver.numbers").append(spark.range(2))
    assert collect_rows(
        warehouse.sql(
            "SELECT id FROM bronze_numbers EXCEPT SELECT id FROM silver_numbers"
        )
    ) == [(2,)]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_files = local_files(scratch.materialize(spark.range(3)))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not file.exists()
        for file in scoped_files
    )
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
