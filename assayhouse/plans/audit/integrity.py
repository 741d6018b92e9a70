"""Tamper detection for the raw log: manifest verification and a hash chain of daily digests."""

import hashlib
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.hashing import sha256
from assayhouse.functions.logic import null_to_zero
from assayhouse.functions.text import concat_ordered
from assayhouse.functions.times import (
    day_of,
    from_epoch,
    timestamp_literal,
    time_bucket,
)
from assayhouse.operators.dedup import first_per_key
from assayhouse.operators.ordering import asof_join
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.tables import Table

_MINUTE = timedelta(minutes=1)
# Each minute is split into chunks of 4,096 consecutive line IDs.
_CHUNK_BITS = 12


class SealMismatchError(RuntimeError):
    """Raised when the log no longer matches the stored seals for the given ``days``."""

    def __init__(self, days: list[date]):
        super().__init__(
            f"the log differs from its seals on {len(days)} days, first on {days[0]}"
        )
        self.days = days


def verify_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the lines that are ``changed``, ``missing`` or ``added`` relative to the manifest."""
    hashed = lines.select(
        "line_id",
        "source",
        sha256(F.col("line")).alias("found"),
        F.lit(True).alias("logged"),
    )
    finding = (
        F.when(F.col("logged").isNull(), "missing")
        .when(F.col("digest").isNull(), "added")
        .when(~F.col("found").eqNullSafe(F.col("digest")), "changed")
    )
    compared = hashed.join(manifest, "line_id", "full").withColumn("finding", finding)
    return compared.filter(F.col("finding").isNotNull()).select(
        "line_id", "finding", "source", "sealed_at"
    )


def build_seal_chain(lines: DataFrame) -> DataFrame:
    """Compute a digest of each day's lines and a hash chain digest linking it to all earlier days.

    An auditor can recompute the digests from the raw lines as follows, where H is hex-encoded SHA-256:

    * line digest: H of ``<line_id>:<line>``, or of the ID alone for a null line;
    * minute digest: H of the minute's line digests, ordered by ``line_id``;
    * ``day_digest``: H of the digests of the day's non-empty minutes, in chronological order;
    * ``chain_digest``: H of the previous day's ``chain_digest`` (initially empty) followed by this ``day_digest``.
    """
    return _build_seal_chains(
        _compute_line_digests(lines).withColumn("chain", F.lit(0))
    ).drop("chain")


def verify_seals(lines: DataFrame, seals: DataFrame) -> DataFrame:
    """Recompute the ``build_seal_chain`` digests and compare each day with its first stored seal. Read-only.

    Each chain covers the line IDs from its ``first_line_id`` up to the start of the next chain. The first chain also
    covers any earlier IDs. ``first_break`` flags the earliest day in each chain whose ``state`` is not "intact".
    """
    starts = seals.select(F.lit(0).alias("log"), "first_line_id").distinct()
    digests = _compute_line_digests(lines).withColumn("log", F.lit(0))
    start = F.col("first_line_id")
    joined = asof_join(
        digests,
        starts,
        ["log"],
        at="line_id",
        since="first_line_id",
        value=start,
        name="chain",
    )
    chained = joined.withColumn(
        "chain", F.coalesce("chain", seals.agg(F.min(start)).scalar())
    ).dropna(subset=["chain"])

    join_keys = ["first_line_id", "log_date"]
    seal_columns = ["line_count", "day_digest", "chain_digest"]
    stored = first_per_key(seals, join_keys, ["seal_id"]).select(
        *join_keys, F.struct(*seal_columns).alias("seal")
    )
    differs = {name: F.col(name) != F.col("seal")[name] for name in seal_columns}
    state = (
        F.when(F.col("seal").isNull(), "unsealed")
        .when(F.col("day_digest").isNull(), "missing")
        .when(differs["line_count"] | differs["day_digest"], "changed")
        .when(differs["chain_digest"], "chain_broken")
        .otherwise("intact")
    )
    first_break = F.min(F.when(state != "intact", F.col("log_date"))).over(
        Window.partitionBy(start)
    )
    return (
        _build_seal_chains(chained)
        .withColumnRenamed("chain", "first_line_id")
        .join(stored, join_keys, "full")
        .select(
            *join_keys,
            null_to_zero("line_count").alias("line_count"),
            "day_digest",
            "chain_digest",
            state.alias("state"),
            F.col("log_date").eqNullSafe(first_break).alias("first_break"),
        )
    )


@scratch_scope()
def extend_seals(lines: DataFrame, seals: Table) -> DataFrame:
    """Update and return the stored hash chain. Raise ``SealMismatchError`` if already sealed data has changed.

    The latest day may still be receiving lines, so the table metadata records an arrival-time high-water mark.
    """
    chain = build_seal_chain(lines)
    if watermark := seals.notes.get("sealed_until"):
        chain = materialize(chain)
        until = datetime.fromisoformat(watermark)
        in_last_seal = F.col("received_at").between(
            timestamp_literal(datetime.combine(until, time.min)),
            timestamp_literal(until),
        )
        recomputed = chain.filter(F.col("log_date") < until.date()).union(
            build_seal_chain(lines.filter(in_last_seal))
        )
        if mismatched_days := _find_mismatched_days(recomputed, seals.read()):
            raise SealMismatchError(mismatched_days)
    new_watermark = lines.agg(F.max("received_at").cast("string")).first()[0]
    return seals.replace(chain, sealed_until=new_watermark)


def _find_mismatched_days(recomputed: DataFrame, stored: DataFrame) -> list[date]:
    """Return the days whose digests differ or exist in only one chain. Collects at most one row per day."""
    compared = stored.join(
        recomputed.select("log_date", F.col("day_digest").alias("found")),
        "log_date",
        "full",
    )
    return sorted(
        row.log_date
        for row in compared.filter(~F.equal_null("found", "day_digest")).collect()
    )


def _compute_line_digests(lines: DataFrame) -> DataFrame:
    minute = time_bucket(F.col("received_at"), _MINUTE).alias("minute")
    return lines.select(
        minute, "line_id", sha256(F.concat_ws(":", "line_id", "line")).alias("digest")
    )


def _build_seal_chains(line_digests: DataFrame) -> DataFrame:
    # Each group is bounded: a day has at most 1,440 minute digests.
    return _chain_daily_digests(
        _compute_minute_digests(line_digests)
        .groupBy(
            "chain", day_of(from_epoch(F.col("minute"), _MINUTE)).alias("log_date")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            sha256(concat_ordered("digest", ["minute"])).alias("day_digest"),
        )
    )


def _chain_daily_digests(days: DataFrame) -> DataFrame:
    """Add ``chain_digest`` by folding over a sorted array of each chain's days.

    The fold is sequential because each digest depends on the previous one. With one entry per day, the array is small.
    """

    def append_chain_digest(acc: Column, day: Column) -> Column:
        return F.array_append(
            acc, sha256(F.concat(F.element_at(acc, -1), day["day_digest"]))
        )

    def with_chain_digest(day: Column, index: Column) -> Column:
        return day.withField("chain_digest", F.get("chain", index + 1))

    return (
        days.groupBy("chain")
        .agg(F.sort_array(F.collect_list(F.struct(*days.columns))).alias("days"))
        .withColumn("chain", F.aggregate("days", F.lit([""]), append_chain_digest))
        .select(F.inline(F.transform("days", with_chain_digest)))
    )


def _compute_minute_digests(line_digests: DataFrame) -> DataFrame:
    """Compute one digest per chain and minute.

    Partial SHA-256 results cannot be merged, so a minute's chunks are built in parallel and then streamed through
    the hash in a single task.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = []
        for (chain, minute), minute_chunks in groupby(
            rows, itemgetter("chain", "minute")
        ):
            hasher, lines = hashlib.sha256(), 0
            for chunk in minute_chunks:
                hasher.update(chunk["text"].encode())
                lines += chunk["lines"]
            digests.append(
                {
                    "chain": chain,
                    "minute": minute,
                    "lines": lines,
                    "digest": hasher.hexdigest(),
                }
            )
        if digests:
            yield pa.RecordBatch.from_pylist(digests)

    chunks = line_digests.groupBy(
        "chain", "minute", F.shiftright("line_id", _CHUNK_BITS).alias("piece")
    ).agg(
        F.count("*").alias("lines"), concat_ordered("digest", ["line_id"]).alias("text")
    )
    sorted_chunks = chunks.repartition("chain", "minute").sortWithinPartitions(
        "chain", "minute", "piece"
    )
    return sorted_chunks.mapInArrow(
        hash_partition, "chain bigint, minute bigint, lines bigint, digest string"
    )
