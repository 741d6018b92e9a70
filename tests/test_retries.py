"""Tests for tasks that fail partway through and are retried, as happens when an executor is lost."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from assayhouse.operators.csv_records import parse_data_records
from assayhouse.operators.ordering import number_rows, running
from assayhouse.sources import landing
from tests.support import collect_rows, spark_settings, write_files

ROW_COUNT = 200


@pytest.fixture(autouse=True)
def small_batches(spark):
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted some batches."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def numbers(spark):
    return fail_first_attempt(spark.range(0, ROW_COUNT, 1, 2))


def test_append_writes_each_row_exactly_once(warehouse, numbers):
    assert sorted(
        collect_rows(warehouse.table("bronze.numbers").append(numbers))
    ) == list(zip(range(ROW_COUNT)))


def test_keys_and_running_totals_have_no_gaps_or_duplicates(numbers):
    assert dict(collect_rows(number_rows(numbers, ["id"], "key"))) == {
        i: i + 1 for i in range(ROW_COUNT)
    }
    counts_df = running(
        numbers.withColumn("odd", F.col("id") % 2),
        ["odd"],
        ["id"],
        F.sum,
        F.lit(1),
        "count",
    )
    assert dict(collect_rows(counts_df, "id", "count")) == {
        i: i // 2 + 1 for i in range(ROW_COUNT)
    }


def test_written_files_are_complete(numbers, tmp_path):
    landing.write_files(
        numbers.selectExpr("(id div 20) || '.csv' AS path", "id || ',' AS text"),
        str(tmp_path),
    )
    assert {
        int(file.stem): file.read_text() for file in tmp_path.glob("[0-9]*.csv")
    } == {
        file_index: "".join(f"{20 * file_index + offset}," for offset in range(20))
        for file_index in range(ROW_COUNT // 20)
    }


def test_records_read_in_blocks_keep_their_positions(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": "name\n" + "".join(f'"N\n{i}"\n' for i in range(1, ROW_COUNT))},
    )
    file_expr = "named_struct('uri', _metadata.file_path, 'modified', _metadata.file_modification_time) AS file"
    lines_df = spark.read.text(folder).selectExpr(
        file_expr, "_metadata.file_block_start AS block_start", "value AS line"
    )
    records_df = parse_data_records(
        landing.parse_records_from_lines(
            fail_first_attempt(lines_df), folder, ["name"]
        ),
        ["name"],
    )
    assert sorted(collect_rows(records_df, "position", "name")) == [
        (i, f"N\n{i}") for i in range(1, ROW_COUNT)
    ]
