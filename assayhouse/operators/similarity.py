"""Find strings at edit distance 1 without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.joins import salted_join
from assayhouse.storage.scratch import materialize

_STRETCH = 8


def find_one_edit_pairs(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return all string pairs ``a < b`` within a group that differ by one insertion, deletion or substitution.

    Each string is expanded into patterns with one wildcard substituted or inserted. Two distinct strings are one
    edit apart exactly when they share a pattern, so a self-join on the patterns yields only true matches regardless
    of group size. Only pattern hashes are shuffled, and a final Levenshtein check removes hash collisions.

    A blocking step prunes most patterns: a whole segment of the string is masked first, and wildcards are generated
    in that segment only if another string in the group matches outside it.
    """
    distinct_texts = df.select(group_col, text_col).dropna().distinct()
    entries = materialize(
        distinct_texts.withColumn("entry", F.monotonically_increasing_id())
    )
    num_literals = F.col("kept")
    segment_start = F.col("first")
    segment_end = F.least(segment_start + _STRETCH - 1, num_literals)

    def hash_pattern(start: Column, end: Column) -> Column:
        """Hash the group, literal count, prefix and suffix shared by patterns with a wildcard in ``[start, end]``."""
        return F.xxhash64(
            group_col,
            num_literals,
            F.left(text_col, start),
            F.right(text_col, num_literals - end),
        )

    segments = (
        entries.withColumn(
            "kept",
            F.explode(
                F.sequence(
                    F.greatest(F.length(text_col) - 1, F.lit(0)), F.length(text_col)
                )
            ),
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), num_literals, F.lit(_STRETCH)))
        )
        .select(
            hash_pattern(segment_start, segment_end).alias("outline"),
            "entry",
            num_literals,
            segment_start,
        )
    )
    shared_blocking_keys = (
        segments.groupBy("outline").count().filter(F.col("count") > 1)
    )
    patterns = (
        materialize(
            salted_join(
                segments,
                shared_blocking_keys,
                ["outline"],
                "left_semi",
                spread_by=["entry"],
                salts=1,
            )
        )
        .join(entries, "entry")
        .withColumn("cut", F.explode(F.sequence(segment_start, segment_end)))
        .select(hash_pattern(F.col("cut"), F.col("cut")), "entry")
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and would broadcast far too many rows.
    candidates = (
        patterns.toDF("pattern", "one")
        .join(patterns.toDF("pattern", "other").hint("merge"), "pattern")
        .filter(F.col("one") < F.col("other"))
        .select("one", "other")
        .distinct()
    )
    left = entries.select(
        F.col("entry").alias("one"), group_col, F.col(text_col).alias("one_text")
    )
    right = entries.select(
        F.col("entry").alias("other"), group_col, F.col(text_col).alias("other_text")
    )
    return (
        candidates.join(left, "one")
        .join(right, ["other", group_col])
        .filter(F.levenshtein("one_text", "other_text", 1) == 1)
        .select(
            group_col,
            F.least("one_text", "other_text").alias("a"),
            F.greatest("one_text", "other_text").alias("b"),
        )
    )
