"""Tests for pseudonymization, anonymization, subject exports and erasure. All personal data is synthetic."""

import bz2
import gzip
import hmac
import json
import os
import zlib
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayhouse import Warehouse
from assayhouse.operators import joins
from assayhouse.operators.merge import last_key
from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.plans.layers.silver import load_silver
from assayhouse.plans.privacy import casework, erasure, minimization, queries, subjects
from assayhouse.plans.privacy.personal_tables import BRONZE, PERSONAL_TABLES, SILVER
from tests.support import (
    bag,
    make_df,
    read_input_rows,
    local_files,
    measured,
    reopen_warehouse,
    collect_rows,
    crash_before_commit,
    write_files,
)


def make_subject_requests(spark, kind, *emails):
    return make_df(
        spark,
        "subject_requests",
        [(case_id, email, kind, NOW) for case_id, email in enumerate(emails, 1)],
    )


def subject(email):
    return (email or "").strip(" ").lower()


def test_pseudonymize(spark, inputs):
    def tokenize(value):
        key = os.environ[queries.SECRET_ENV_VAR].encode()
        return (
            None
            if value is None
            else hmac.new(key, value.lower().encode(), "sha256").hexdigest()
        )

    assert bag(collect_rows(queries.pseudonymize(spark, inputs))) == bag(
        (
            source.table,
            row[source.key],
            tokenize(row[source.name]),
            tokenize(row[source.email]),
            row[source.loaded_at],
        )
        for source in (BRONZE, SILVER)
        for row in read_input_rows(inputs, source.table)
    )


def test_pseudonymize_requires_secret(spark, awkward_inputs, monkeypatch):
    monkeypatch.delenv(queries.SECRET_ENV_VAR)
    with pytest.raises(ValueError, match="secret"):
        queries.pseudonymize(spark, awkward_inputs)


def test_k_anonymize_counts_suppressed_rows_and_treats_null_as_value(spark):
    people_df = make_df(
        spark, "id int, area string", enumerate([None] * 5 + ["10"] * 4)
    )
    release = minimization.k_anonymize(people_df, "id", {"area": F.col("area")}, [])
    assert (collect_rows(release.rows), release.suppressed) == ([(None, 5)] * 5, 4)


def test_subject_export(spark, inputs):
    requests = read_input_rows(inputs, "subject_requests")
    cases = [
        case for case in requests if case["kind"] == "export" and not case["closed_at"]
    ]
    expected = {
        (
            case["case_id"],
            source.table,
            row[source.key],
            row[source.name],
            row[source.email],
        ): {
            name: (
                value.isoformat(timespec="microseconds")
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }
        for source in PERSONAL_TABLES
        for row in read_input_rows(inputs, source.table)
        for case in cases
        if subject(row[source.email]) == subject(case["email"]) != ""
    }
    actual = collect_rows(queries.subject_export(spark, inputs))
    assert len(actual) == len(expected) > 0
    assert {row[:-1]: json.loads(row[-1]) for row in actual} == expected


def test_export_partitions_by_case_and_lists_cases_without_records(spark, tmp_path):
    customers_df = make_df(
        spark, "customers_raw", [(1, "A", "a@x.io"), (2, "B", "b@x.io"), (3, "C", "")]
    )
    subjects.export_records(
        make_subject_requests(spark, "export", " A@x.io", "b@x.io", "", None),
        {BRONZE: customers_df},
        str(tmp_path),
    )

    def read_values(folder, field):
        lines = (
            line
            for file in (tmp_path / folder).glob("*.json")
            for line in file.read_text().splitlines()
        )
        return sorted(json.loads(line)[field] for line in lines)

    assert [read_values(f"cases/case_id={case_id}", "name") for case_id in (1, 2)] == [
        ["A"],
        ["B"],
    ]
    assert read_values("nothing_found", "case_id") == [3, 4]


class ErasureTables:
    """Test helper that holds the tables affected by an erasure."""

    def __init__(self, warehouse):
        self.spark = warehouse.spark
        self.root = Path(warehouse.root)
        self.bronze = warehouse.table("bronze.raw")
        self.silver = warehouse.table("silver.clean")
        self.suppression = warehouse.suppression
        self.report = warehouse.table("governance.report")

    def fill(self):
        raw_rows = [(1, "A", "a@x.io"), (2, "G", "Gone@x.io "), (3, "G", "gone@x.io")]
        self.bronze.replace(make_df(self.spark, "customers_raw", raw_rows).coalesce(1))
        clean_rows = [(1, 1, "a", "a@x.io"), (2, 2, "g", "gone@x.io")]
        self.silver.replace(
            make_df(self.spark, "customers_clean", clean_rows).coalesce(1)
        )
        return self

    def erase(self):
        requests_df = make_subject_requests(
            self.spark, "erase", "GONE@x.io", "unknown@x.io"
        )
        tables = {BRONZE: self.bronze, SILVER: self.silver}
        return erasure.erase_subjects(
            requests_df, tables, self.suppression, self.report
        )

    def folders_that_mention(self, text):
        files = self.root.rglob("*.parquet")
        return {
            file.parent
            for file in files
            if text in str(pq.read_table(file).to_pylist()).lower()
        }


EXPECTED_DELETE_COUNTS = [
    (1, "customers_clean", 1),
    (1, "customers_raw", 2),
    (2, "customers_clean", 0),
    (2, "customers_raw", 0),
]


def test_erasure_removes_all_copies_and_prevents_reingestion_and_key_reuse(
    spark, warehouse
):
    tables = ErasureTables(warehouse).fill()
    assert [tables.erase(), tables.erase()] == [[], []]
    assert tables.folders_that_mention("gone@") == set()
    assert sorted(collect_rows(tables.report.read())) == [
        (*entry, "complete") for entry in EXPECTED_DELETE_COUNTS
    ]

    tables.bronze.replace(
        make_df(spark, "customers_raw", [(4, "G", "gone@x.io"), (5, "N", "new@x.io")])
    )
    load_silver(tables.bronze, tables.silver, NOW)
    assert dict(
        collect_rows(tables.silver.read(), "customer_key", "customer_email")
    ) == {1: "a@x.io", 3: "new@x.io"}


def test_restarted_erasure_finishes_and_reports_copies_it_cannot_delete(warehouse):
    tables = ErasureTables(warehouse).fill()
    with crash_before_commit(tables.silver):
        tables.erase()
    restarted = ErasureTables(reopen_warehouse(warehouse))
    remaining_dirs = {
        Path(folder.removeprefix("file:")) for folder in restarted.erase()
    }
    assert collect_rows(restarted.bronze.read(), "email") == [("a@x.io",)]
    assert collect_rows(restarted.silver.read(), "customer_email") == [("a@x.io",)]
    assert (
        sorted(collect_rows(restarted.report.read().drop("state")))
        == EXPECTED_DELETE_COUNTS
    )
    states = set(collect_rows(restarted.report.read(), "source_table", "state"))
    assert states == {("customers_raw", "complete"), ("customers_clean", "incomplete")}
    [erased_rows_dir] = restarted.folders_that_mention("gone@")
    [uncommitted_dir] = remaining_dirs - {erased_rows_dir}
    assert erased_rows_dir in remaining_dirs
    assert uncommitted_dir not in {
        file.parent for file in local_files(restarted.silver.read())
    }


def test_erasure_rewrites_only_matching_files_and_preserves_adopted_files(
    spark, warehouse, tmp_path
):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "id", "'N' AS name", "if(id = 15, 'gone', id || '') || '@x.io' AS email"
    )
    df.withColumn(
        "ingestion_timestamp", F.lit(None).cast("timestamp_ntz")
    ).write.parquet(str(tmp_path / "an input"))
    tables = ErasureTables(warehouse)
    files_before = set(
        local_files(tables.bronze.adopt(str(tmp_path / "an input")).read())
    )
    tables.silver.replace(make_df(spark, "customers_clean", []))
    [reported_path] = tables.erase()
    assert files_before - set(local_files(tables.bronze.read())) == {
        Path(reported_path.removeprefix("file:"))
    }
    assert tables.bronze.read().count() == 39 and all(
        file.exists() for file in files_before
    )


def test_export_survives_crash_and_is_empty_after_erasure(spark, warehouse):
    for name in ("bronze.customers_raw", "quarantine.customers_raw"):
        warehouse.table(name).replace(
            make_df(
                spark, "customers_raw", [(1, "G", "gone@x.io"), (2, "K", "kept@x.io")]
            )
        )
    cases = [(1, "gone@x.io", "export", NOW), (2, "Gone@x.io", "erase", NOW)]
    with crash_before_commit(warehouse.table("quarantine.customers_raw")):
        casework.process_open_requests(
            make_df(spark, "subject_requests", cases), reopen_warehouse(warehouse)
        )
    outcomes_df = casework.process_open_requests(
        make_df(spark, "subject_requests", cases), reopen_warehouse(warehouse)
    )
    assert bag(collect_rows(outcomes_df.drop("source_table"))) == {
        (1, "export", 1, 1, 0): 2,
        (2, "erase", 1, 0, 0): 2,
    }

    later_requests_df = make_df(
        spark, "subject_requests", [(3, "gone@x.io", "export", NOW)]
    )
    assert collect_rows(
        casework.export_open_requests(later_requests_df, reopen_warehouse(warehouse)),
        "rows_exported",
    ) == [(0,), (0,)]


@pytest.mark.parametrize("overfull", [False, True])
def test_prefilter_reduces_join_input_and_loses_no_rows_when_saturated(
    spark, warehouse, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(joins, "_MAX_SCREEN_WORDS", 1)
    join_spy = Mock(wraps=joins.skew_join)
    for module in (subjects, erasure):
        monkeypatch.setattr(module, "skew_join", join_spy)
    customers = [
        (-2, "N", None),
        (-1, "N", ""),
        *((key, "N", f" P{key}@x.io") for key in range(4000)),
    ]
    warehouse.table("bronze.customers_raw").replace(
        make_df(spark, "customers_raw", customers)
    )
    kind_by_key = {
        key: "erase" if key % 200 else "export" for key in range(0, 4000, 100)
    }
    cases = [
        (-1, None, "erase", NOW),
        *((key, f"p{key}@x.io", kind, NOW) for key, kind in kind_by_key.items()),
    ]

    outcomes_df = casework.process_open_requests(
        make_df(spark, "subject_requests", cases), reopen_warehouse(warehouse)
    )
    counts = bag(collect_rows(outcomes_df.drop("case_id", "source_table")))
    assert counts == {
        ("export", 1, 1, 1): 20,
        ("erase", 1, 0, 0): 20,
        ("erase", 0, 0, 0): 1,
    }
    remaining_rows = collect_rows(
        reopen_warehouse(warehouse).table("bronze.customers_raw").read(),
        "id",
        "name",
        "email",
    )
    assert bag(remaining_rows) == bag(
        row for row in customers if kind_by_key.get(row[0]) != "erase"
    )
    assert (
        max(call.args[0].count() for call in join_spy.call_args_list) > 200
    ) == overfull


def test_process_requests_scans_table_once_each_for_search_rewrite_and_count(
    spark, warehouse, tmp_path
):
    customers = [
        {"record_id": key, "name": "N", "email": f"p{key}@x.io"} for key in range(5000)
    ]
    warehouse.table("bronze.customer_feed").replace(
        make_df(spark, "customer_feed", customers).coalesce(1)
    )
    requests_df = make_df(
        spark,
        "subject_requests",
        [(1, "p1@x.io", "export", NOW), (2, "p2@x.io", "erase", NOW)],
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with measured(spark, tmp_path) as metrics:
        outcomes = collect_rows(
            casework.process_open_requests(requests_df, warehouse).drop("source_table")
        )
    assert sorted(outcomes) == [(1, "export", 1, 1, 1), (2, "erase", 1, 0, 0)]
    assert metrics["rows_read"] // len(customers) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("other_kind", ["export", None])
def test_process_requests_preserves_duplicates_nulls_and_unmatched_files(
    spark, tmp_path, other_kind
):
    warehouse = Warehouse(spark, str(tmp_path / "a ware+house"))
    bronze = warehouse.table("bronze.customers_raw")
    untouched_rows = [(key, "N", f"p{key}@x.io") for key in range(1000, 3000)]
    mixed_rows = [
        (None, None, None),
        (1, "", " "),
        *((key + 3000, None, f"P{key}@x.io ") for key in range(1000)),
    ] * 2
    [untouched_file] = local_files(
        bronze.replace(make_df(spark, "customers_raw", untouched_rows).coalesce(1))
    )
    bronze.append(make_df(spark, "customers_raw", mixed_rows))
    cases = [
        (1, "p1000@x.io", other_kind, NOW),
        (2, None, "erase", NOW),
        (3, "", "erase", NOW),
    ]
    cases += [(key, f"p{key}@x.io", "erase", NOW) for key in range(800, 1000)]

    outcomes_df = casework.process_open_requests(
        make_df(spark, "subject_requests", cases), warehouse
    )
    expected = {("erase", 2, 0, 0): 200, ("erase", 0, 0, 0): 2} | (
        {("export", 1, 1, 1): 1} if other_kind else {}
    )
    assert bag(collect_rows(outcomes_df.drop("case_id", "source_table"))) == expected
    remaining_rows = untouched_rows + [
        row for row in mixed_rows if (row[0] or 0) < 3800
    ]
    assert bag(collect_rows(bronze.read(), "id", "name", "email")) == bag(
        remaining_rows
    )
    assert (
        untouched_file in local_files(bronze.read()) and last_key(bronze, "id") == 3999
    )


@pytest.mark.parametrize(
    "name, codec", [("a.csv.gz", gzip), ("a.csv.bz2", bz2), ("a.csv.deflate", zlib)]
)
def test_erase_from_files_preserves_compression(spark, tmp_path, name, codec):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / name).write_bytes(
        codec.compress(b"email\ngone@x.io\nk@x.io\n")
    )
    requests_df = make_subject_requests(spark, "erase", "gone@x.io")
    erasure.erase_from_files(
        requests_df, str(tmp_path / "landing"), str(tmp_path / "cleaned")
    )
    assert (
        codec.decompress((tmp_path / "cleaned" / name).read_bytes())
        == b"email\r\nk@x.io\r\n"
    )


def test_erase_from_files_copies_unmatched_files_unchanged(spark, tmp_path):
    files = {
        "é +%/a.csv": 'email,name\ngone@x.io,G\n"k@x.io","K\nK",surplus',
        "b.csv": "\ufeffname,email\n\nB,b@x.io",
        "empty.csv": "",
    }
    source_dir = write_files(tmp_path / "landing", files)
    erasure.erase_from_files(
        make_subject_requests(spark, "erase", "Gone@x.io", "email"),
        source_dir,
        str(tmp_path / "cleaned"),
    )

    def read_contents(folder):
        return {
            str(file.relative_to(folder)): file.read_bytes().decode()
            for file in folder.rglob("*.csv")
        }

    assert read_contents(tmp_path / "landing") == files
    assert read_contents(tmp_path / "cleaned") == files | {
        "é +%/a.csv": 'email,name\r\n"k@x.io","K\nK",surplus\r\n'
    }
