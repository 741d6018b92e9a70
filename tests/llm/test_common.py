import operator
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayhouse.llm.common import joins
from assayhouse.llm.common.arrays import rank_rows
from assayhouse.llm.common.columns import running
from assayhouse.llm.common.ranges import Ranges
from assayhouse.llm.common.words import ALPHANUMERIC, NON_SPACE, split_words
from assayhouse.llm.common.workers import rebatch_by_group
from tests.llm.support import lower_ascii
from tests.support import make_df, collect_rows, spark_settings


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é.\n\x00_9😀", max_size=12), min_size=1, max_size=6))
def test_split_words_matches_reference_regex(texts):
    for alphabet, pattern in (
        (NON_SPACE, r"[^\x20\x09-\x0d]+"),
        (ALPHANUMERIC, r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"),
    ):
        words = split_words(pa.array(["skipped", *texts])[1:], alphabet)
        flat_words = words.distinct.take(words.codes).to_pylist()
        words_by_text = [
            flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert words_by_text == [
            re.findall(pattern, lower_ascii(text)) for text in texts
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**20, 2**40])] * 4),
        min_size=1,
        max_size=30,
    )
)
def test_rank_rows_orders_lexicographically_with_large_values(rows):
    unique_indices, ranks = rank_rows(np.array(rows).T)
    assert [rows[i] for i in unique_indices] == sorted(set(rows))
    assert [rows[i] for i in unique_indices[ranks]] == rows


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1, 1, 1, 1, 2], [3, 3], [4]]


def test_running_totals_of_arrays(spark):
    arrays = [list(range(size)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    totals_df = make_df(spark, "a array<int>", [(array,) for array in arrays]).select(
        running(F.col("a"), operator.add)
    )
    assert collect_rows(totals_df) == [(list(accumulate(array)),) for array in arrays]


def test_ranges_are_ordered_and_roughly_balanced(spark):
    df = spark.range(5000).selectExpr("id * id AS key")
    grouped = df.groupBy(Ranges.even(df, "key").number(F.col("key")).alias("range"))
    range_stats = sorted(
        collect_rows(grouped.agg(F.min("key"), F.max("key"), F.count("*")))
    )
    assert all(left[2] < right[1] for left, right in zip(range_stats, range_stats[1:]))
    assert len(range_stats) == 8 and max(row[3] for row in range_stats) < 1000


def test_salts_hot_key_when_table_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    counts_df = skewed_df.filter("key != 1").groupBy("key").count()
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = joins.join_group_results(
            skewed_df,
            counts_df,
            "key",
            group_rows="count",
            row_bytes=16,
            spread_by="id",
        )
        partition_counts = collect_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.count("count")
            )
        )
    assert (
        sum(row[1] for row in partition_counts) == 60_000
        and sum(row[2] for row in partition_counts) == 60_000 - 60
    )
    assert max(row[1] for row in partition_counts) < 15_000
