"""Tests for audit log parsing, integrity, search, sampling and retention."""

import hashlib
import json
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from assayhouse.functions.times import EPOCH
from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.plans.audit import (
    exports,
    integrity,
    migrations,
    parsing,
    queries,
    reports,
    retention,
    search,
)
from assayhouse.sources.inputs import read_input
from tests.support import (
    bag,
    make_df,
    read_input_rows,
    local_files,
    collect_rows,
    run_sql,
    crash_before_commit,
    write_inputs,
)


def reference_parse_line(source, line):
    """Parse a log line into a timestamp and six string fields, or return None if it is invalid."""
    try:
        if source == "iam":
            entry = json.loads(line)
            actor = entry.get("actor") or {}
            values = [
                actor.get("user"),
                actor.get("role"),
                *map(entry.get, ["resource", "event", "ip", "request_id"]),
            ]
            ts = datetime.fromisoformat(entry["time"])
            ts = ts.tzinfo and ts.astimezone(timezone.utc).replace(tzinfo=None)
        elif source == "database":
            raw_ts, *values = line.split("|")
            ts = (
                len(values) == 6
                and len(raw_ts) == 19
                and datetime.strptime(raw_ts, "%Y-%m-%d %H:%M:%S")
            )
        else:
            pairs = dict(
                token.split("=", 1) for token in line.split(" ") if "=" in token
            )
            values = list(
                map(pairs.get, ["user", "role", "dataset", "action", "ip", "req"])
            )
            is_valid = source == "gateway" and re.fullmatch(r"[0-9]{13}", pairs["ts"])
            ts = is_valid and EPOCH + timedelta(milliseconds=int(pairs["ts"]))
        values[3] = values[3].lower()
    except (AttributeError, LookupError, TypeError, ValueError):
        return None
    has_valid_types = all(isinstance(value, str | None) for value in values)
    return (
        (ts, *(value or None for value in values))
        if ts and values[3] and has_valid_types
        else None
    )


def assert_centralized_matches_reference(spark, folder):
    parsed = {
        row["line_id"]: reference_parse_line(row["source"], row["line"])
        for row in read_input_rows(folder, "log_lines")
    }
    expected = [
        (line_id, bool(fields), *(fields or [None] * 7))
        for line_id, fields in parsed.items()
    ]
    assert bag(collect_rows(queries.audit_centralize(spark, folder))) == bag(expected)


def test_audit_centralize(spark, inputs):
    assert_centralized_matches_reference(spark, inputs)


def test_malformed_lines_are_flagged_without_failing_job(spark, tmp_path):
    # Synthetic log lines, both valid and malformed.
    iam_template = '{"time": "2024-03-10T02:30:00.5-05:00", "event": "Login"%s}'
    extra_fields = [
        '"actor": null',
        '"actor": "ann"',
        '"actor": {"role": "\\u00e9"}',
        '"ip": 7',
        '"ip": ""',
        "",
    ]
    extra_fields += [
        '"ip": "7"',
        '"ip": true',
        '"event": "read"',
        '"other": {"a": [1]}',
    ]
    replacements = [("-05:00", ""), (":00.5", ""), ("03-10", "02-30"), ('"', "'")]
    timestamps = ["2024-03-10 02:30:00", "2024-3-1 2:30:00", "2024-01-01 24:00:00"]
    lines_by_source = {
        "iam": [
            *(iam_template % f", {field}" for field in extra_fields),
            *(
                fmt % (iam_template % "")
                for fmt in ("%s", "%s junk", "[%s]", " %s\n", "%s}", "%.40s")
            ),
            *(
                (iam_template % "") + suffix
                for suffix in (',"x":1', f',"entry":{iam_template % ""}', ",0]")
            ),
            *(
                (iam_template % "").replace(*replacement)
                for replacement in replacements
            ),
            "null",
        ],
        "database": [
            f"{ts}|a|||READ|ip|r{suffix}" for ts in timestamps for suffix in ("", "|")
        ],
        "gateway": [
            "ts=1710037800123 action=Read req=a=b junk  xuser=no user=a user=",
            "action=read ts=1710037800123 ts=17100378001",
            "ts=1710037800123\n action=read",
            f"ts={'9' * 18} action=read",
        ],
    }
    rows = [
        (source, NOW, line)
        for source, lines in lines_by_source.items()
        for line in [*lines, None, ""]
    ]
    assert_centralized_matches_reference(
        spark,
        write_inputs(tmp_path, log_lines=[(i, *row) for i, row in enumerate(rows)]),
    )


def test_centralize_is_idempotent_after_crash(spark, warehouse, awkward_inputs):
    lines_df = read_input(spark, awkward_inputs, "log_lines")
    central_table = warehouse.table("audit.central", dated_by="ts")
    quarantine_table = warehouse.table("quarantine.lines")
    with crash_before_commit(quarantine_table):
        parsing.centralize(
            lines_df.filter("line_id < 50"), central_table, quarantine_table
        )
    for _ in range(2):
        parsing.centralize(lines_df, central_table, quarantine_table)
    stored_ids = collect_rows(central_table.read(), "line_id") + collect_rows(
        quarantine_table.read(), "line_id"
    )
    assert bag(stored_ids) == bag(collect_rows(lines_df, "line_id"))
    assert set(collect_rows(quarantine_table.read())) < set(collect_rows(lines_df))


def test_modified_line_changes_chain_digests_from_that_day_onward(spark):
    def get_chain_digests(middle_line):
        lines = [
            (day, "iam", datetime(2024, 1, day), middle_line if day == 2 else "x")
            for day in (1, 2, 3)
        ]
        return sorted(
            collect_rows(
                integrity.build_seal_chain(make_df(spark, "log_lines", lines)),
                "log_date",
                "chain_digest",
            )
        )

    assert [
        left == right
        for left, right in zip(get_chain_digests(""), get_chain_digests(None))
    ] == [True, False, False]


def test_extend_seals_accepts_new_lines_and_rejects_tampered_log(spark, warehouse):
    lines = [
        (i, "iam", datetime(2024, 1, 1) + timedelta(hours=10 * i), "x")
        for i in range(8)
    ]
    seals_table = warehouse.table("seals.daily")
    integrity.extend_seals(make_df(spark, "log_lines", lines[:4]), seals_table)
    full_chain = collect_rows(
        integrity.build_seal_chain(make_df(spark, "log_lines", lines))
    )
    assert (
        sorted(
            collect_rows(
                integrity.extend_seals(make_df(spark, "log_lines", lines), seals_table)
            )
        )
        == full_chain
    )

    with pytest.raises(integrity.SealMismatchError) as exc_info:
        integrity.extend_seals(
            make_df(spark, "log_lines", [(*lines[0][:3], "edited"), *lines[1:-1]]),
            seals_table,
        )
    assert [day.day for day in exc_info.value.days] == [1, 3]
    assert sorted(collect_rows(seals_table.read())) == full_chain


def test_seal_chain_handles_minute_spanning_multiple_arrow_batches(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    lines_df = make_df(
        spark,
        "log_lines",
        [(line_id, "iam", NOW, "x") for line_id in reversed(range(25_000))],
    )
    day_digest = sha256_hex(
        sha256_hex("".join(sha256_hex(f"{line_id}:x") for line_id in range(25_000)))
    )
    assert collect_rows(integrity.build_seal_chain(lines_df)) == [
        (NOW.date(), 25_000, day_digest, sha256_hex(day_digest))
    ]


@pytest.mark.parametrize(
    "criteria, condition",
    [
        ({}, "true"),
        (
            {"user_ids": [1, 3], "source_ips": ["10.0.0.1"]},
            "user_id IN (1, 3) AND source_ip = '10.0.0.1'",
        ),
        ({"roles": ["gone"], "until": NOW}, "role = 'gone' AND ts < '2025-04-01'"),
        ({"actions": []}, "false"),
    ],
)
def test_search_applies_all_filters(spark, awkward_inputs, criteria, condition):
    hits_df = search.search(
        read_input(spark, awkward_inputs, "audit_log"), search.AuditFilter(**criteria)
    )
    _, expected = run_sql(
        awkward_inputs, f"SELECT DISTINCT request_id FROM audit_log WHERE {condition}"
    )
    assert bag(collect_rows(hits_df, "request_id")) == bag(expected)


def test_export_is_verifiable_without_spark_and_tampering_is_detected(
    spark, awkward_inputs, tmp_path
):
    hits_df = search.search(
        read_input(spark, awkward_inputs, "audit_log"), search.AuditFilter(user_ids=[1])
    )
    original_dir = tmp_path / "original"
    tampered_dir = tmp_path / "tampered"
    exports.export_hits(hits_df, str(original_dir))
    manifest = [
        json.loads(line)
        for file in original_dir.glob("manifest/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sum(entry["rows"] for entry in manifest) == hits_df.count()
    assert {entry["file"]: entry["sha256"] for entry in manifest} == {
        file.name: hashlib.sha256(file.read_bytes()).hexdigest()
        for file in original_dir.glob("hits/*.json")
    }
    assert collect_rows(exports.verify_export(spark, str(original_dir))) == []

    for file in original_dir.glob("*/*.json"):
        tampered_file = tampered_dir / file.relative_to(original_dir)
        tampered_file.parent.mkdir(parents=True, exist_ok=True)
        tampered_file.write_text(file.read_text().replace("denied", "allowed", 1))
    assert set(collect_rows(exports.verify_export(spark, str(tampered_dir)))) == {
        (entry["file"],) for entry in manifest
    }


def test_audit_review_sample(spark, inputs):
    _, requests = run_sql(
        inputs,
        "SELECT DISTINCT date_trunc('quarter', ts)::DATE, action, request_id FROM audit_log",
    )
    stratum_sizes = Counter(request[:2] for request in requests)
    sample = collect_rows(queries.audit_review_sample(spark, inputs))
    assert bag(row[:4] for row in sample) == bag(
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 25))
    )
    assert len(
        {(quarter, action, request_id) for quarter, action, _, _, request_id in sample}
        & set(requests)
    ) == len(sample)


def test_review_sample_is_uniform_and_deterministic_per_seed(spark):
    log_rows = [{"request_id": i, "ts": NOW, "action": "read"} for i in range(4000)]

    def sample_request_ids(rows, seed):
        sample_df = reports.sample_requests_for_review(
            make_df(spark, "audit_log", rows), 400, seed
        )
        return sorted(
            request_id for (request_id,) in collect_rows(sample_df, "request_id")
        )

    sample = sample_request_ids(log_rows, seed=1)
    assert (
        sample
        == sample_request_ids(log_rows[::-1] + log_rows[:1000] * 3, seed=1)
        != sample_request_ids(log_rows, seed=2)
    )
    assert all(
        70 <= count <= 130
        for count in Counter(request_id // 1000 for request_id in sample).values()
    )


def test_purge_is_atomic_and_preserves_unaffected_partitions(spark, warehouse):
    year_ago = NOW - timedelta(days=365)
    timestamps = [
        year_ago - timedelta(microseconds=1),
        year_ago - timedelta(days=5),
        year_ago,
    ]
    datasets = ["short", "long", None]
    log_rows = [
        (i, ts, ts, 7, "role", datasets[i], "read") for i, ts in enumerate(timestamps)
    ]
    catalog_df = make_df(
        spark, "dataset string, retention_days int", [("short", 30), ("long", 370)]
    )
    table = warehouse.table("audit.requests", dated_by="ts")
    original_rows = collect_rows(table.replace(make_df(spark, "audit_log", log_rows)))
    purged_files, unaffected_files = (
        local_files(table.read_months([ts.date()])) for ts in timestamps[1:]
    )
    with crash_before_commit(table):
        retention.purge_expired(table, catalog_df, NOW)
    assert bag(collect_rows(table.read())) == bag(original_rows)

    expired_counts = [
        retention.purge_expired(table, catalog_df, NOW)
        .agg({"expired": "sum"})
        .first()[0]
        for _ in range(2)
    ]
    assert (
        expired_counts == [1, 0]
        and sorted(collect_rows(table.read())) == sorted(original_rows)[1:]
    )
    assert set(unaffected_files) < set(local_files(table.read())) and not any(
        file.exists() for file in purged_files
    )


def test_logged_migration_requires_allowed_request_in_preceding_week(spark):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    schemas = [
        [("a", "int")],
        [("a", "string"), ("b", "int")],
        [("b", "int")],
        [("b", "int")],
    ]
    runs = [
        (i, "d", NOW, NOW + (i - 1) * microsecond, "succeeded", 1, 0, fields)
        for i, fields in enumerate(schemas)
    ]
    requests = [
        (NOW - week, "allowed"),
        (NOW - microsecond, "denied"),
        (NOW + week, "allowed"),
    ]
    log_rows = [
        (i, ts, ts, 7, None, "d", "ddl", outcome)
        for i, (ts, outcome) in enumerate(requests)
    ]
    migrations_df = migrations.trace_migrations(
        make_df(spark, "dataset_runs", runs), make_df(spark, "audit_log", log_rows * 2)
    )
    actual = collect_rows(
        migrations_df, "run_id", "changed_columns", "ddl_request_id", "logged"
    )
    assert sorted(actual) == [(1, 2, 0, True), (2, 1, 0, False)]


def test_audit_central_search(spark, warehouse, inputs):
    logins = {
        row["principal_id"]: row["login"]
        for row in read_input_rows(inputs, "iam_principals")
    }
    detail_columns = ("role", "dataset", "action", "outcome", "source_ip")
    combined_rows = {
        (
            "audit_log",
            row["request_id"],
            row["ts"],
            logins.get(row["user_id"]),
            *map(row.get, detail_columns),
        )
        + (str(row["request_id"]),)
        for row in read_input_rows(inputs, "audit_log")
    }
    for row in read_input_rows(inputs, "log_lines"):
        if fields := reference_parse_line(row["source"], row["line"]):
            combined_rows.add(
                (row["source"], row["line_id"], *fields[:5], None, *fields[5:])
            )
    audit_filter = queries.CUSTOMER_DIMENSION_CASE
    expected = [
        row
        for row in combined_rows
        if audit_filter.since <= row[2] < audit_filter.until
        and row[5] in audit_filter.datasets
    ]
    assert expected and bag(
        collect_rows(queries.audit_central_search(spark, inputs, warehouse=warehouse))
    ) == bag(expected)

    table = warehouse.table("audit.combined_log")
    october_df = search.search_stored(
        table, search.AuditFilter(datetime(2024, 10, 1), datetime(2024, 10, 20))
    )
    assert table.read().count() == len(combined_rows) and all(
        "=2024-10-01/" in file for file in october_df.inputFiles()
    )


def test_verify_monthly_exports_reports_status_per_month(spark, tmp_path):
    timestamps = [datetime(2024, month, 1) for month in (1, 1, 2, 2, 3, 4, 5)]
    log_df = make_df(
        spark,
        "audit_log",
        [(i, ts, ts, 1, "", None, "read") for i, ts in enumerate(timestamps)] * 2,
    )
    export_dir = tmp_path / "files"
    proofs_dir = tmp_path / "proofs"
    exports.export_by_month(log_df, str(export_dir), str(proofs_dir))
    # Simulate a different kind of corruption in each of the first four months.
    corruptions = [
        lambda data: data.partition(b"\n")[2],
        lambda data: data.replace(b'""', b"\xff"),
        lambda data: data * 2,
    ]
    for month, corrupt in enumerate([*corruptions, lambda data: b""], start=1):
        [file] = export_dir.glob(f"month=2024-0{month}-01/*.json")
        file.write_bytes(corrupt(file.read_bytes()))
    assert [
        row[1:]
        for row in sorted(
            collect_rows(
                exports.verify_monthly_exports(spark, str(export_dir), str(proofs_dir))
            )
        )
    ] == [
        (2, 1, "rows_missing"),
        (2, 2, "changed"),
        (1, 2, "rows_added"),
        (1, 0, "rows_missing"),
        (1, 1, "intact"),
    ]
