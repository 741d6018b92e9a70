"""Bottom-k sketches: the ``k`` smallest hashes of a text's word shingles, as a sorted array.

Sketches are mergeable: the sketch of a union is the bottom ``k`` of the union of the sketches. Two sketches contain
every hash of both texts up to the smaller of their maximum values, so those hashes form a uniform sample for
estimation. A text with fewer than ``k`` distinct shingles is represented in full, and its estimates are exact.

Only built-in Spark expressions are used. Sketches must be built and queried with the same ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import evaluate_once, text_or_empty, temp_column_name

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16
_SHINGLES_PER_PART = 1024


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, lowercased and tokenized on whitespace.

    A text shorter than a shingle counts as one shingle. Null, empty or blank text yields an empty sketch. Long texts
    are hashed in chunks that are merged into the sketch incrementally, which keeps each sort small.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + i) for i in range(shingle_words))), 1
            )

        def merge_chunk(acc: Column, start: Column) -> Column:
            hashes = F.transform(
                F.sequence(start, F.least(start + _SHINGLES_PER_PART - 1, last_start)),
                hash_shingle,
            )
            return merge(acc, _truncate_sketch(hashes, _sketch_threshold(acc, k)), k=k)

        merged = F.aggregate(
            F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_PART)),
            _empty_sketch(),
            merge_chunk,
        )
        return F.when(F.size(words) > 0, merged).otherwise(_empty_sketch())

    return evaluate_once(
        F.array_remove(F.split(F.lower(text_or_empty(text)), r"\s+"), ""), sketch_words
    )


def merge(*sketches: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches into a sketch of the union of their shingles. Null sketches are treated as empty."""
    return F.slice(
        F.sort_array(F.array_distinct(F.concat(*map(_sketch_or_empty, sketches)))), 1, k
    )


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged sketch per group, such as the chapters of a book or the documents of a source.

    Each task emits only its ``k`` smallest hashes per group, so groups can be arbitrarily large. Null keys form a
    group, and a group without shingles gets an empty sketch.
    """
    hash_col = temp_column_name("hash")
    rank_col = temp_column_name("place")
    hashes_df = df.select(*keys, F.explode_outer(column).alias(hash_col)).distinct()
    ranked_df = hashes_df.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
        ),
    )
    return (
        ranked_df.filter(F.col(rank_col) <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(hash_col)).alias(column))
    )


def resemblance(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if both sketches are empty or null."""
    left = _sketch_or_empty(left)
    right = _sketch_or_empty(right)
    return _share(left, right, F.array_union(left, right), k, of_nothing=F.lit(1.0))


def containment(
    inner: Column | str, outer: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the inner text's shingles that also occur in the outer text.

    Returns 1 for an empty inner sketch, and null if the outer text is so much longer that the sample contains none
    of the inner text's shingles.
    """
    inner = _sketch_or_empty(inner)
    outer = _sketch_or_empty(outer)
    return _share(inner, outer, inner, k, of_nothing=F.when(F.size(inner) == 0, 1.0))


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    hashes = _sketch_or_empty(hashes)
    estimate = F.try_divide(F.lit((k - 1.0) * _MAX_HASH), _sketch_threshold(hashes, k))
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(estimate)


def to_fingerprint(hashes: Column | str) -> Column:
    """Serialize a sketch to a hexadecimal string."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Deserialize a sketch from a string produced by ``to_fingerprint``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        hex_hashes, lambda hex_hash: F.conv(hex_hash, 16, 10).cast("bigint")
    )


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _sketch_or_empty(hashes: Column | str) -> Column:
    return F.coalesce(hashes, _empty_sketch())


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the threshold up to which the sketch contains every hash of its text."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(_MAX_HASH))


def _truncate_sketch(hashes: Column, threshold: Column) -> Column:
    return evaluate_once(
        threshold, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
    )


def _share(
    left: Column, right: Column, population: Column, k: int, of_nothing: Column
) -> Column:
    sample = _truncate_sketch(
        population, F.least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), F.size(sample)), of_nothing
    )
