"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from assayhouse.plans.sketches import estimates, queries
from tests.support import bag, collect_rows, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_feed_cardinality(spark, inputs):
    _, exact = run_sql(
        inputs,
        """SELECT load_id, count(email), count(DISTINCT lower(email)),
                  (SELECT count(DISTINCT lower(email)) FROM customer_feed e WHERE e.load_id <= f.load_id)
           FROM customer_feed f GROUP BY load_id ORDER BY load_id""",
    )
    actual = sorted(collect_rows(queries.approx_feed_cardinality(spark, inputs)))
    assert actual == [
        (load_id, emails, approx_count(distinct), approx_count(cumulative))
        for load_id, emails, distinct, cumulative in exact
    ]


def test_cardinality_of_large_null_and_blank_loads(spark):
    large_df = spark.range(600_000).selectExpr(
        "2 + id div 300000 AS load_id", "string(id % 400000) AS email"
    )
    feed_df = large_df.union(spark.sql("VALUES (0, NULL), (1, '')"))
    assert sorted(collect_rows(estimates.estimate_feed_cardinality(feed_df))) == [
        (0, 0, 0, 0),
        (1, 1, 1, 1),
        (2, 300_000, approx_count(300_000), approx_count(300_001)),
        (3, 300_000, approx_count(300_000), approx_count(400_001)),
    ]


def test_approx_dataset_audience(spark, inputs):
    _, exact = run_sql(
        inputs,
        """SELECT dataset, grain, date_trunc(grain, ts)::DATE,
                  count(DISTINCT user_id), count(DISTINCT source_ip), max(ts)
           FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM audit_log)
           WHERE outcome = 'allowed' AND dataset IS NOT NULL GROUP BY ALL""",
    )
    actual = sorted(collect_rows(queries.approx_dataset_audience(spark, inputs)))
    assert actual == [
        (*key, approx_count(users), approx_count(ips), last_ts)
        for *key, users, ips, last_ts in sorted(exact)
    ]


def test_approx_log_delay(spark, inputs):
    _, monthly_delays = run_sql(
        inputs,
        """SELECT date_trunc('month', ts)::DATE, list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1e6))
           FROM (SELECT DISTINCT * FROM audit_log) GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(collect_rows(queries.approx_log_delay(spark, inputs)))
    assert [row[:3] for row in actual] == [
        (month, len(delays), delays[-1]) for month, delays in monthly_delays
    ]
    for row, (_, delays) in zip(actual, monthly_delays):
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            lower_rank = bisect_left(delays, estimate) / len(delays)
            upper_rank = bisect_right(delays, estimate) / len(delays)
            assert (
                lower_rank < upper_rank
                and lower_rank <= quantile + 0.002
                and upper_rank >= quantile - 0.002
            )


def test_approx_heavy_hitters(spark, inputs):
    _, exact = run_sql(
        inputs,
        """SELECT dimension, item, count(*) AS held_by, (SELECT count(*) FROM audit_log) AS total
           FROM (UNPIVOT (SELECT user_id::VARCHAR AS user_id, role, dataset, source_ip FROM audit_log)
                 ON user_id, role, dataset, source_ip INTO NAME dimension VALUE item)
           GROUP BY dimension, item HAVING 100 * held_by >= total""",
    )
    assert bag(collect_rows(queries.approx_heavy_hitters(spark, inputs))) == bag(exact)


def test_finds_heavy_hitter_at_threshold_among_many_rare_values(spark):
    ids_df = spark.range(0, 50_000, 1, 7)
    df = ids_df.selectExpr(
        "if(id < 500, -1, id) AS early", "if(id % 100 = 0, -1, id) AS spread"
    )
    heavy_hitters_df = estimates.find_heavy_hitters(df, ["early", "spread"])
    assert sorted(collect_rows(heavy_hitters_df)) == [
        ("early", "-1", 500, 50_000),
        ("spread", "-1", 500, 50_000),
    ]
