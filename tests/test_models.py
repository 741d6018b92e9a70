"""Tests for the baseline models, covering held-out accuracy, data leakage and determinism."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from assayhouse.functions.times import timestamp_literal
from assayhouse.plans import REPORT_TIME as NOW
from assayhouse.plans.models import behaviour, peers, queries, volumes
from assayhouse.plans.models.queries import LAST_QUARTER
from assayhouse.sources.inputs import read_input
from assayhouse.storage.scratch import materialize
from tests.support import bag, make_df, collect_rows, run_sql

HELD_OUT_RUNS_SQL = """
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY finished_at DESC, run_id DESC) AS recency
        FROM dataset_runs WHERE status = 'succeeded' AND finished_at IS NOT NULL AND rows_written >= 0
    )
    SELECT run_id, dataset, rows_written, median(rows_written) FILTER (recency > 3) OVER (PARTITION BY dataset)
    FROM ranked QUALIFY recency <= 3 AND count(*) OVER (PARTITION BY dataset) >= 13"""
USER_DAYS_SQL = """
    SELECT user_id, ts::DATE, count(DISTINCT request_id), min(verdict)
    FROM audit_log WHERE user_id IS NOT NULL GROUP BY ALL"""
NEW_REQUESTS_SQL = "SELECT DISTINCT request_id, user_id, ts, verdict FROM audit_log WHERE ts >= '2025-01-01'"


def area_under_curve(scored, labelled):
    """Compute ROC AUC from two lists whose rows match except for the last field: a score or a label, respectively."""
    scores = {row[:-1]: row[-1] for row in scored}
    abusive = [scores[row[:-1]] for row in labelled if row[-1] == "abuse"]
    benign = sorted(scores[row[:-1]] for row in labelled if row[-1] == "benign")
    u_statistic = (
        sum(
            bisect_left(benign, score) + bisect_right(benign, score)
            for score in abusive
        )
        / 2
    )
    return u_statistic / (len(abusive) * len(benign))


@pytest.mark.parametrize(
    "query, sql, highest",
    [
        (queries.learned_abuse_score, NEW_REQUESTS_SQL, 1),
        (queries.learned_access_outliers, USER_DAYS_SQL, 1e6),
        (queries.learned_volume_forecast, HELD_OUT_RUNS_SQL, 1e6),
    ],
    ids=["abuse", "outliers", "volumes"],
)
def test_every_row_gets_finite_score_despite_nulls(
    spark, awkward_inputs, query, sql, highest
):
    scored = collect_rows(query(spark, awkward_inputs))
    assert bag(row[:-1] for row in scored) == bag(
        row[:-1] for row in run_sql(awkward_inputs, sql)[1]
    )
    assert all(0 <= row[-1] <= highest for row in scored)


def test_abuse_scores_rank_held_out_quarter_without_label_leakage(spark, sample_inputs):
    scored = collect_rows(queries.learned_abuse_score(spark, sample_inputs))
    assert area_under_curve(scored, run_sql(sample_inputs, NEW_REQUESTS_SQL)[1]) >= 0.8
    corrupted_label = F.when(
        F.col("ts") < timestamp_literal(LAST_QUARTER), F.col("verdict")
    ).otherwise("abuse")
    audit_log = (
        read_input(spark, sample_inputs, "audit_log")
        .withColumn("verdict", corrupted_label)
        .repartition(5)
    )
    assert sorted(
        collect_rows(behaviour.predict_abuse_scores(audit_log, LAST_QUARTER))
    ) == sorted(scored)


@pytest.mark.parametrize("verdicts", [[], ["benign"], ["abuse"], ["benign", "abuse"]])
def test_abuse_scoring_handles_little_or_no_training_data(spark, verdicts):
    training_rows = [
        {
            "request_id": request_id,
            "ts": LAST_QUARTER - timedelta(days=1),
            "action": "read",
            "verdict": verdict,
        }
        for request_id, verdict in enumerate(verdicts)
    ]
    audit_log = make_df(
        spark,
        "audit_log",
        [*training_rows, {"request_id": 9, "ts": NOW, "action": "read"}],
    )
    [(score,)] = collect_rows(
        behaviour.predict_abuse_scores(audit_log, LAST_QUARTER), "score"
    )
    assert 0 < score < 1


def test_outlier_scores_rank_abusive_days_without_labels(spark, sample_inputs):
    scored = collect_rows(queries.learned_access_outliers(spark, sample_inputs))
    assert area_under_curve(scored, run_sql(sample_inputs, USER_DAYS_SQL)[1]) >= 0.75
    unlabelled = (
        read_input(spark, sample_inputs, "audit_log").drop("verdict").repartition(5)
    )
    assert sorted(collect_rows(behaviour.score_daily_anomalies(unlabelled))) == sorted(
        scored
    )


def test_forecasts_beat_median_baseline_without_target_leakage(spark, sample_inputs):
    _, held_out = run_sql(sample_inputs, HELD_OUT_RUNS_SQL)
    forecasts = dict(
        collect_rows(
            queries.learned_volume_forecast(spark, sample_inputs),
            "run_id",
            "expected_rows",
        )
    )

    def median_abs_log_error(predictions):
        return median(
            abs(math.log1p(predictions[run_id]) - math.log1p(rows_written))
            for run_id, _, rows_written, _ in held_out
        )

    assert median_abs_log_error(forecasts) < median_abs_log_error(
        {run_id: median_rows for run_id, _, _, median_rows in held_out}
    )
    corrupted_target = F.when(F.col("run_id").isin(list(forecasts)), 10**9).otherwise(
        F.col("rows_written")
    )
    runs = (
        read_input(spark, sample_inputs, "dataset_runs")
        .withColumn("rows_written", corrupted_target)
        .repartition(5)
    )
    assert (
        dict(
            collect_rows(volumes.forecast_newest_runs(runs), "run_id", "expected_rows")
        )
        == forecasts
    )


def test_peer_groups_recover_teams_and_flag_unusual_grant(spark):
    rng = random.Random(9)
    teams = {account: account // 10 for account in range(60)}
    accesses = [
        (account, dataset)
        for account, team in teams.items()
        for dataset in [
            "everyone",
            f"team{team}.core",
            *(f"team{team}.{n}" for n in rng.sample(range(8), 4)),
        ]
    ]
    requests = [
        (n, NOW, NOW, user, None, dataset, "read", "allowed")
        for n, (user, dataset) in enumerate(accesses)
    ]
    grant_rows = [
        (1, 0, "team5.core", False, NOW),
        (2, 0, "team0.core", False, NOW),
        (3, 99, "everyone", False, NOW),
    ]
    audit_log = make_df(spark, "audit_log", requests)
    grants = make_df(spark, "access_grants", grant_rows)
    principals = make_df(
        spark,
        "iam_principals",
        [(account, f"user{account}", "person") for account in [*teams, 99]],
    )
    comparison = peers.compare_with_peers(audit_log, grants, principals, NOW).collect()

    team_groups = {
        (teams[row.principal_id], row.peer_group) for row in comparison if row.used
    }
    assert len(team_groups) == len({group for _, group in team_groups}) == 6
    assert [
        (row.principal_id, row.dataset) for row in comparison if row.unusual_grant
    ] == [(0, "team5.core")]
    assert all(
        row.proposed_for_role
        for row in comparison
        if row.used and row.dataset.endswith("core")
    )
    assert [row.peer_group for row in comparison if row.principal_id == 99] == [None]


def test_service_account_using_all_datasets_does_not_merge_peer_groups(spark):
    rng = random.Random(9)
    member_usage = [
        (account, f"{account // 8}.{n}", 2)
        for account in range(240)
        for n in rng.sample(range(6), 3)
    ]
    service_usage = [
        (-1, dataset, 300) for dataset in {dataset for _, dataset, _ in member_usage}
    ]
    groups = collect_rows(
        peers.cluster_peer_groups(
            make_df(
                spark,
                "principal_id int, dataset string, days int",
                member_usage + service_usage,
            )
        )
    )
    assert all(
        group.startswith(f"{account // 8}.")
        for account, group in groups
        if account >= 0
    )


def test_learned_peer_groups_cover_every_used_or_granted_dataset(spark, inputs):
    _, expected = run_sql(
        inputs,
        """SELECT principal_id, dataset, bool_or(used), bool_or(NOT used) FROM (
               SELECT user_id AS principal_id, dataset, true AS used FROM audit_log WHERE outcome = 'allowed'
               UNION SELECT principal_id, dataset, false FROM access_grants
               WHERE granted_at <= '2025-04-01' AND (revoked_at IS NULL OR revoked_at > '2025-04-01')
           ) JOIN iam_principals USING (principal_id) WHERE kind <> 'role' AND dataset IS NOT NULL GROUP BY ALL""",
    )
    actual = queries.learned_peer_groups(spark, inputs)
    assert bag(
        collect_rows(actual, "principal_id", "dataset", "used", "granted")
    ) == bag(expected)


def test_peer_clustering_iterates_until_convergence(spark):
    # Each account in this chain favours the next account's group, so the last label propagates one hop at a time.
    # It reaches account 2 in the fifth iteration. Account 0 shares a dataset only with account 1 and stays grouped with it.
    usage = [
        (account, f"d{account + step}", 9 ** (9 - account - 2 * step))
        for account in range(8)
        for step in (0, 1)
    ]
    with patch.object(peers, "materialize", side_effect=materialize) as materialize_spy:
        groups = collect_rows(
            peers.cluster_peer_groups(
                make_df(spark, "principal_id int, dataset string, days bigint", usage)
            )
        )
    assert [group for _, group in sorted(groups)] == ["d1"] * 2 + [
        "d7"
    ] * 6 and materialize_spy.call_count > 1 + 4
