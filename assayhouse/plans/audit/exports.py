"""Audit log exports with manifests for integrity verification.

An export is a set of JSON Lines files. Its manifest lists each file's row count and SHA-256 checksum, which the
recipient can verify with ``wc -l`` and ``sha256sum``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.hashing import sha256
from assayhouse.functions.logic import null_to_zero
from assayhouse.functions.text import JSON_OPTIONS
from assayhouse.functions.times import month_of

_ROWS_PER_FILE = 100_000
_MANIFEST_SCHEMA = "file string, rows bigint, sha256 string"


class CorruptExportError(RuntimeError):
    """Raised when an export's files do not match its manifest."""


def export_hits(hits: DataFrame, export_dir: str) -> DataFrame:
    """Write search hits and their manifest to ``hits`` and ``manifest`` in a new directory, and read the hits back."""
    spark = hits.sparkSession
    hits.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **JSON_OPTIONS).json(
        f"{export_dir}/hits"
    )
    _describe_files(spark, f"{export_dir}/hits").write.json(f"{export_dir}/manifest")
    return spark.read.options(**JSON_OPTIONS).json(f"{export_dir}/hits", hits.schema)


def verify_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check ``export_hits`` output against its manifest and return any modified, missing or unlisted files."""
    return (
        _compare_with_manifest(spark, f"{export_dir}/hits", f"{export_dir}/manifest")
        .filter("differs")
        .select("file")
    )


def require_valid_export(spark: SparkSession, export_dir: str) -> None:
    """Raise ``CorruptExportError`` if ``verify_export`` finds a mismatch."""
    if mismatch := verify_export(spark, export_dir).first():
        raise CorruptExportError(
            f"{mismatch.file} in {export_dir} differs from its proof"
        )


def export_by_month(log: DataFrame, data_dir: str, manifest_dir: str) -> None:
    """Write deduplicated requests and their manifests to two new directories, partitioned as ``month=<first day>``."""
    requests = log.distinct().withColumn("month", month_of(F.col("ts")))
    requests.write.partitionBy("month").options(
        maxRecordsPerFile=_ROWS_PER_FILE, **JSON_OPTIONS
    ).json(data_dir)
    _with_month(_describe_files(log.sparkSession, data_dir)).write.partitionBy(
        "month"
    ).json(manifest_dir)


def verify_monthly_exports(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return the expected and actual row counts and the ``state`` of each month written by ``export_by_month``.

    The source log is not required. Files are compared as bytes and never parsed, so a corrupt file cannot prevent
    the others from being verified.
    """
    expected = F.sum("sealed_rows")
    actual = F.sum("found_rows")
    state = (
        F.when(actual < expected, "rows_missing")
        .when(actual > expected, "rows_added")
        .when(F.max("differs"), "changed")
    )
    return (
        _with_month(_compare_with_manifest(spark, data_dir, manifest_dir))
        .groupBy("month")
        .agg(
            expected.alias("sealed_rows"),
            actual.alias("found_rows"),
            state.otherwise("intact").alias("state"),
        )
    )


def _with_month(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "month", F.regexp_extract("file", "^month=([^/]*)", 1).try_cast("date")
    )


def _compare_with_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    expected = spark.read.json(manifest_dir, _MANIFEST_SCHEMA, recursiveFileLookup=True)
    actual = _describe_files(spark, data_dir)
    is_match = expected["sha256"].eqNullSafe(actual["sha256"]) & expected[
        "rows"
    ].eqNullSafe(actual["rows"])
    counts = null_to_zero(expected["rows"]).alias("sealed_rows"), null_to_zero(
        actual["rows"]
    ).alias("found_rows")
    return expected.join(actual, "file", "full").select(
        "file", *counts, (~is_match).alias("differs")
    )


def _describe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    # Bypass Hadoop's local checksum files, which would fail the read of a modified file before it can be compared.
    raw_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    return spark.read.load(
        data_dir, "binaryFile", recursiveFileLookup=True, **raw_fs_options
    ).select(
        F.regexp_extract("path", "(month=[^/]*/)?[^/]*$", 0).alias("file"),
        F.regexp_count(F.col("content").cast("string"), F.lit("[^\n]++"))
        .cast("bigint")
        .alias("rows"),
        sha256(F.col("content")).alias("sha256"),
    )
