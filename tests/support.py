"""Helpers for building inputs, comparing results and simulating failures."""

import csv
import io
import json
from collections import Counter
from contextlib import contextmanager
from itertools import count, zip_longest
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayhouse import Warehouse
from assayhouse.sources.inputs import SCHEMAS, get_input_path
from assayhouse.storage import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_inputs(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), get_input_path(folder, name)
        )
    return str(folder)


def read_input_rows(folder, table):
    return pq.read_table(get_input_path(folder, table)).to_pylist()


def write_files(folder, contents):
    for name, content in contents.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(folder)


def collect_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def bag(rows):
    """Return rows as a multiset for order-independent comparison, rounding floats to 8 decimal places."""
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(folder, sql):
    """Run a DuckDB query over an input folder and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{get_input_path(folder, name)}')"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def parse_csv(content):
    """Parse text with Python's ``csv`` module and return the non-empty records, including the header."""
    return [
        record
        for record in csv.reader(
            io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def parse_customers(content):
    """Return ``(name, email)`` for each CSV record."""
    header, *records = parse_csv(content) or [[]]
    rows = (dict(zip_longest(header, record)) for record in records)
    return [(row.get("name"), row.get("email")) for row in rows]


def reopen_warehouse(warehouse):
    """Return a new Warehouse on the same root to simulate a job restart."""
    return Warehouse(warehouse.spark, warehouse.root)


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def crash_before_commit(table, after=0):
    """Allow ``after`` commits to ``table``, then crash just before the next one and assert that the block raises."""
    return _simulate_crash(table, after, published=False)


def crash_after_commit(table, after=0):
    """Allow ``after`` commits to ``table``, then crash just after the next one and assert that the block raises."""
    return _simulate_crash(table, after, published=True)


@contextmanager
def _simulate_crash(table, after, published):
    original_write = filesystem.write_new_text
    commit_counter = count()

    def write_or_crash(spark, path, text):
        should_crash = (
            path.startswith(f"{table.path}/") and next(commit_counter) >= after
        )
        if published or not should_crash:
            original_write(spark, path, text)
        if should_crash:
            raise SimulatedCrash("killed by the test")

    with patch.object(filesystem, "write_new_text", write_or_crash), pytest.raises(
        Exception, match="killed by the"
    ):
        yield


def local_files(df):
    """Return a DataFrame's input files as local paths."""
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


@contextmanager
def measured(spark, folder):
    """Yield a Counter of ``rows_read`` and ``rows_shuffled`` for the block's jobs, filled from the event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    settings = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), settings
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            totals["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            totals["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def get_physical_plan(df):
    """Return the formatted physical plan. Once ``df`` has been collected, this is the final executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
