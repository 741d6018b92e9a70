"""Boundary tests for reports, with hand-computed expected rows. All personal data is synthetic."""

import hashlib
from datetime import date, datetime, timedelta
from math import log

import pytest

from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.queries import discover_queries
from tests.support import bag, collect_rows, write_inputs

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
START = datetime(2025, 3, 1, 23, 45)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its rows, optionally filtered by ``where``."""

    def assert_query_result(query_name, expected, where="true", **tables):
        assert bag(
            collect_rows(
                discover_queries()[query_name](
                    spark, write_inputs(tmp_path, **tables)
                ).filter(where)
            )
        ) == bag(expected)

    return assert_query_result


def feed(columns, *records):
    """Build customer feed rows from tuples of ``load_id`` and the named columns, with IDs starting at 1."""
    rows = (dict(zip(["load_id", *columns.split()], record)) for record in records)
    return [
        {"record_id": record_id, "received_at": NOW, "source": "web"} | row
        for record_id, row in enumerate(rows, 1)
    ]


def runs(*records):
    """Build successful 1,000-row runs from (dataset, end time, failed rows) tuples, with IDs starting at 1."""
    return [
        (run_id, dataset, end, end, "succeeded", 1000, failed_rows)
        for run_id, (dataset, end, failed_rows) in enumerate(records, 1)
    ]


def requests(*records):
    """Build audit log rows for user 1 from (timestamp, action, outcome) tuples, with IDs starting at 1."""
    return [
        (request_id, ts, ts, 1, None, "d", *rest, "10.0.0.1", 7)
        for request_id, (ts, *rest) in enumerate(records, 1)
    ]


def test_null_in_dropped_duplicate_does_not_reject_load(expect):
    records = feed(
        "name email",
        (1, "", "a"),
        (1, None, "a"),
        (2, "A", "a"),
        (2, None, "A"),
        (2, None, None),
    )
    expect(
        "enforce_not_null",
        [(1, 1, 0, 0, None, True), (2, 3, 2, 1, 4, False)],
        customer_feed=records,
    )


def test_null_rate_of_exactly_five_percent_is_not_an_incident(expect):
    records = feed("phone", (1, None), *[(1, "")] * 19, (2, None), *[(2, "NULL")] * 18)
    expected = [(1, "phone", 20, 1, 0.05, False), (2, "phone", 19, 1, 1 / 19, True)]
    expect("dq_completeness", expected, "column_name = 'phone'", customer_feed=records)


def test_duplicates_match_per_load_on_lowercased_untrimmed_non_null_email(expect):
    duplicates = [
        (1, "A", "É@x"),
        (1, None, "é@x"),
        (1, "a", "é@x"),
        (1, "B", ""),
        (1, "B", ""),
    ]
    non_duplicates = [(1, "A", " é@x"), (2, "A", "é@x"), (1, "C", None), (1, "C", None)]
    expected = [(1, "é@x", 3, 2, 2, 2, 1), (1, "", 2, 1, 1, 1, 4)]
    expect(
        "dq_uniqueness",
        expected,
        customer_feed=feed("name email", *duplicates, *non_duplicates),
    )


def test_orphan_counts_include_duplicates_and_exclude_nulls(expect):
    expect(
        "dq_referential",
        [
            ("audit_log.user_id", "1", 2),
            ("audit_log.dataset", "d", 2),
            ("customers_clean.customer_id", "-5", 1),
        ],
        audit_log=requests((NOW, "read", None)) * 2,
        iam_principals=[{"principal_id": 2, "disabled_at": NOW}],
        dataset_catalog=[{"dataset": "D", "owner_id": 2}, {"dataset": "e"}],
        customers_raw=[(1,)],
        customers_clean=[(1, 1), (2, -5), (3, None)],
    )


def test_age_equal_to_freshness_limit_is_stale(expect):
    layers = {"at": "bronze", "below": "silver", "future": "gold", "other": "Gold"}
    end_times = {
        "at": NOW - 15 * MINUTE,
        "below": NOW - HOUR + TICK,
        "future": NOW + TICK,
        "other": NOW,
        "unlisted": NOW,
    }
    expect(
        "dq_freshness",
        [
            ("at", "bronze", end_times["at"], 900, 900, "stale"),
            ("below", "silver", end_times["below"], 3599, 3600, "fresh"),
            ("future", "gold", None, None, 86400, "never_loaded"),
            ("other", "Gold", NOW, 0, None, "no_limit"),
        ],
        dataset_catalog=list(layers.items()),
        dataset_runs=runs(*((dataset, end, 0) for dataset, end in end_times.items())),
    )


def test_period_is_start_inclusive_and_end_exclusive(expect):
    expect(
        "dq_frequency",
        [("d", NOW - 5 * HOUR, NOW - 2 * HOUR, 3), ("d", NOW - HOUR, NOW, 1)],
        dataset_catalog=[
            {"dataset": name, "period_minutes": 60} for name in ("d", "never")
        ],
        dataset_runs=runs(
            ("d", NOW - 5 * HOUR - TICK, 0), ("d", NOW - 2 * HOUR, 0), ("d", NOW, 0)
        ),
    )


def test_drift_bin_includes_lower_bound(expect):
    records = feed("annual_spend", (1, "0"), (2, "99.99"), (2, "1e3"), (3, "100"))
    # One value moves between two bins, swapping their proportions of 1.5 / 7 and 0.5 / 7.
    expect(
        "dq_drift",
        [(2, 1, 0.0, False), (3, 1, 2 / 7 * log(3), True)],
        customer_feed=records,
    )


def test_integrity_check_detects_trailing_space(expect):
    expect(
        "audit_integrity",
        [
            (2, "changed", "iam", NOW),
            (3, "changed", "iam", NOW),
            (4, "added", "iam", None),
            (5, "missing", None, NOW),
        ],
        log_lines=[
            (line_id, "iam", NOW, line)
            for line_id, line in enumerate(["é", "é ", None, "é"], 1)
        ],
        log_manifest=[
            (line_id, NOW, hashlib.sha256("é".encode()).hexdigest())
            for line_id in (1, 2, 3, 5)
        ],
    )


def test_incident_resolved_in_exactly_72_hours_meets_deadline(expect):
    end = START + 72 * HOUR
    run_history = runs(
        ("a", START, 6),
        ("a", START + HOUR, 6),
        ("a", end, 5),
        ("b", START, 6),
        ("b", end + TICK, 0),
    )
    expected = [(1, "a", START, end, 2, False), (4, "b", START, end + TICK, 1, True)]
    expect("dq_incidents", expected, dataset_runs=run_history)


def test_month_exactly_at_quality_target_meets_sla(expect):
    expect(
        "dq_sla_report",
        [
            ("a", date(2025, 3, 1), 9, 2, 1, 2000, 10, 0.995, True),
            ("a", date(2025, 4, 1), 9, 1, 1, 1000, 6, 0.994, False),
        ],
        dataset_catalog=[
            {"dataset": "a", "critical": True, "owner_id": 9},
            {"dataset": "b"},
        ],
        dataset_runs=runs(
            ("a", START, 10), ("a", NOW - TICK, 0), ("a", NOW, 6), ("b", NOW, 999)
        ),
    )


def test_access_exception_of_exactly_90_days_is_allowed(expect):
    def make_grant(grant_id, end, approvers):
        period = {
            "exception_start": date(2025, 1, 1) - timedelta(days=2 * grant_id - 2),
            "exception_end": end,
        }
        return {
            "grant_id": grant_id,
            "principal_id": 1,
            "dataset": "d",
            "exception_approvers": approvers,
        } | period

    expect(
        "access_exceptions",
        [(1, 90, True, True, False, 0), (2, 91, False, False, True, 1)],
        access_grants=[
            make_grant(1, date(2025, 4, 1), ["compliance", "owner"]),
            make_grant(2, date(2025, 3, 31), ["owner"]),
        ],
        audit_log=requests(
            (NOW - TICK, "read", "allowed"),
            (NOW, "read", "allowed"),
            (NOW, "read", "denied"),
        ),
    )


LINEAGE = [
    {
        "dataset": name,
        "classification": "pii" if name in "pq" else None,
        "upstream": list(upstream),
    }
    for name, upstream in {
        "p": "",
        "q": "z",
        "a": "pqc",
        "b": "aa",
        "c": "b",
        "d": "pcd",
        "e": "",
    }.items()
]


def test_pii_propagates_through_cycle_without_double_counting(expect):
    expected = [
        ("a", None, 2, 1, "p"),
        ("b", None, 2, 2, "p"),
        ("c", None, 2, 3, "p"),
        ("d", None, 2, 1, "p"),
    ]
    expect("lineage_pii_spread", expected, dataset_catalog=LINEAGE)


def test_datasets_in_cycle_are_rebuilt_together(expect):
    singletons = [
        (name, None, name, 1, wave)
        for name, wave in {"p": 0, "q": 0, "e": 0, "d": 2}.items()
    ]
    expect(
        "lineage_rebuild_order",
        singletons + [(name, None, "a", 3, 1) for name in "abc"],
        dataset_catalog=LINEAGE,
    )
