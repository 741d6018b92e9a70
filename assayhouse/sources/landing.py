"""Landing folders: directory trees of UTF-8 CSV files with headers, uncompressed or .gz, .bz2, .deflate or .zst.

File metadata consists of ``path`` (relative to the folder), ``file_id`` (the number after the last underscore in
the file name, if any) and ``landed_at`` (a timestamp such as ``20250331T133059.000000`` in the file name, falling
back to the modification time). A load may read a file more than once, so landed files must be immutable.

Invalid UTF-8 or incomplete decompression fails any batch or streaming read of a file, regardless of its size.
"""

import shutil
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from assayhouse.functions.text import concat_ordered
from assayhouse.functions.times import from_epoch
from assayhouse.operators.csv_blocks import assemble_records
from assayhouse.operators.csv_records import parse_data_records, split_contents
from assayhouse.operators.joins import salted_join, union_all
from assayhouse.shipping import ship_library
from assayhouse.sources.compression import (
    COMPRESSED_PATTERN,
    UnreadableFileError,
    iter_line_chunks,
)
from assayhouse.storage import filesystem
from assayhouse.storage.scratch import materialize

# Files up to this size are parsed whole, with no shuffle. Larger files are split into blocks and read in parallel.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
MAX_BATCH_BYTES = 64 * 1024**3
# Spark fetches the status of every file in a micro-batch in one job, at a few hundred bytes per file.
MAX_BATCH_FILES = 500_000

_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_TIMESTAMP_PATTERN = r"(\d{8}T\d{6}\.\d{6})[^/]*\z"
_FILE_ID_PATTERN = r"_(-?\d+)\.[^/_]*\z"
_MAX_LISTED_PATHS = 10_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NOT_UTF8_REASON = "it is not UTF-8"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_CONTENTS_SCHEMA = (
    "path string, file_id bigint, landed_at timestamp_ntz, content string"
)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Read a folder or single file into one row per record, with file metadata, 1-based ``position`` and ``columns``."""
    return parse_data_records(
        read_records(spark, folder, columns, max_whole_bytes, skipped), columns
    )


def read_records(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    skipped: DataFrame | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Read raw headers and records; see ``split_contents``. A missing folder is treated as empty.

    Pass the result of ``find_unreadable_files`` as ``skipped`` to exclude those files instead of failing.
    ``wanted`` is a file filter, such as one from ``build_path_filter``.
    """
    if not filesystem.exists(spark, folder):
        return split_contents(spark.createDataFrame([], _FILE_CONTENTS_SCHEMA), columns)

    def exclude_skipped(df: DataFrame) -> DataFrame:
        return (
            df
            if skipped is None
            else df.join(skipped.select("path"), "path", "left_anti")
        )

    def validate_encoding(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, _validate_utf8(column)) if skipped is None else df

    files = _files(spark, folder, wanted)
    is_uncompressed = ~_is_compressed()
    is_large = F.col("_metadata.file_size") > max_whole_bytes
    small_files = validate_encoding(
        files.filter(is_uncompressed & ~is_large).select(
            _file_metadata(), F.col("content").cast("string")
        ),
        "content",
    )
    records = split_contents(
        small_files.select(*_file_metadata_columns(spark, folder), "content"), columns
    )

    has_large, has_compressed = files.agg(
        F.max(is_uncompressed & is_large), F.max(~is_uncompressed)
    ).first()
    line_dfs = []
    if has_large:
        line_dfs.append(
            validate_encoding(
                _select_lines(
                    _scan_text(spark, folder, wanted).filter(is_uncompressed & is_large)
                ),
                "line",
            )
        )
    if has_compressed:
        line_dfs.append(
            _read_compressed_lines(
                exclude_skipped(_list_compressed_files(files, folder)), folder
            )
        )
    return exclude_skipped(
        records.unionByName(
            parse_records_from_lines(union_all(line_dfs), folder, columns)
        )
        if line_dfs
        else records
    )


def find_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that ``read_csv`` would fail on, each with its failure ``reason``."""
    lines = _select_lines(_scan_text(spark, folder).filter(~_is_compressed()))
    non_utf8_files = (
        lines.filter(~F.is_valid_utf8("line"))
        .select("file", F.lit(_NOT_UTF8_REASON).alias("reason"))
        .distinct()
    )

    def iter_read_errors(stream: pa.NativeFile, path: str) -> Iterator[str]:
        try:
            for _ in iter_line_chunks(stream, path):
                pass
        except UnreadableFileError as error:
            yield str(error)

    corrupt_files = _map_files(
        _list_compressed_files(_files(spark, folder), folder),
        folder,
        iter_read_errors,
        "reason",
    )
    return non_utf8_files.union(corrupt_files).select(
        *_file_metadata_columns(spark, folder), "reason"
    )


def read_csv_permissive(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``read_csv``, but emit one row at position 0 with a ``reason`` per unreadable file instead of failing."""
    unreadable_files = materialize(find_unreadable_files(spark, folder))
    records = read_csv(spark, folder, columns, skipped=unreadable_files)
    return records.unionByName(
        unreadable_files.withColumn("position", F.lit(0)), allowMissingColumns=True
    )


def read_contents(
    spark: SparkSession, folder: str, wanted: Column | None = None
) -> DataFrame:
    """Return one row per non-empty file with its full raw ``content``, optionally filtered by ``wanted``."""
    contents = _files(spark, folder, wanted).select(
        _file_metadata(), F.col("content").cast("string")
    )
    return contents.select(*_file_metadata_columns(spark, folder), "content")


def build_path_filter(paths: DataFrame, folder: str) -> Column:
    """Build a filter that prunes a scan to the files in the ``path`` column, or matches all if there are too many."""
    collected_paths = [
        row.path for row in paths.select("path").limit(_MAX_LISTED_PATHS + 1).collect()
    ]
    if len(collected_paths) > _MAX_LISTED_PATHS:
        return F.lit(True)
    return _relative_path(paths.sparkSession, folder, "_metadata.file_path").isin(
        collected_paths
    )


def list_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every file. Spark scans skip empty files, so tasks list the subfolders in parallel."""
    uri = filesystem.to_arrow_uri(spark, folder)

    def expand_folders(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for parent in (
                row["path"] for row in batch.to_pylist() if not row["is_file"]
            ):
                entries = fs.get_file_info(
                    pyarrow.fs.FileSelector(f"{root}/{parent}", recursive=recursive)
                )
                rows = [
                    {"path": entry.path[len(root) + 1 :], "is_file": entry.is_file}
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

    root_df = spark.sql("SELECT '' AS path, false AS is_file")
    first_level = _spread(
        root_df.mapInArrow(partial(expand_folders, False), root_df.schema)
    )
    entries = first_level.mapInArrow(partial(expand_folders, True), root_df.schema)
    return entries.filter(F.col("is_file") & ~F.col("path").rlike("(^|/)[._]")).select(
        "path"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None, all_arrived: bool = False
) -> DataStreamReader:
    """Create a file stream reader with micro-batches capped at ``files_per_batch``, or ``MAX_BATCH_BYTES`` if unset.

    With ``all_arrived``, a batch contains every new file, for jobs that split it by something other than file age.
    ``maxFileAge`` is raised because by default Spark ignores files more than a week older than the newest.
    """
    trigger_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.options(
        maxFileAge="36500d", **({} if all_arrived else trigger_limit)
    )


def stream_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file, up to ``MAX_BATCH_FILES`` per batch. Pass each batch to ``read_csv_batch``."""
    reader = create_file_stream_reader(
        _create_listing_session(spark),
        min(files_per_batch or MAX_BATCH_FILES, MAX_BATCH_FILES),
    )
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    # Return the stream through a global temp view so that its query appears in the caller's ``spark.streams``.
    view_name = f"arriving_{uuid.uuid4().hex}"
    files.select(
        _relative_path(spark, folder, "_metadata.file_path")
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_csv_batch(paths: DataFrame, folder: str, columns: Sequence[str]) -> DataFrame:
    """Like ``read_csv``, but read the files in one micro-batch from ``stream_paths``.

    Only the batch's files are opened, unless there are too many for a path filter. In that case, all files in
    their modification time range are scanned and a semi join keeps the batch's records.
    """
    spark = paths.sparkSession
    paths = paths.coalesce(spark.sparkContext.defaultParallelism)
    if paths.count() <= _MAX_LISTED_PATHS:
        return parse_data_records(
            read_records(
                spark, folder, columns, wanted=build_path_filter(paths, folder)
            ),
            columns,
        )
    paths = materialize(paths)
    records = parse_data_records(
        read_records(
            spark, folder, columns, wanted=_modification_time_filter(paths, folder)
        ),
        columns,
    )
    return salted_join(
        records, paths, ["path"], "left_semi", spread_by=["position"], salts=1
    )


def parse_records_from_lines(
    lines: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Assemble records from ``lines``, which must come directly from the scan to preserve their order within blocks."""
    return assemble_records(
        lines, columns, _file_metadata_columns(lines.sparkSession, folder)
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write a table of files (``file_id``, ``landed_at``, ``content``) to a landing folder, byte for byte."""
    timestamp = F.to_csv(
        F.struct("landed_at"), {"timestampNTZFormat": _TIMESTAMP_FORMAT}
    )
    file_name = F.format_string("customers_%s_%d.csv", timestamp, "file_id")
    files_with_content = files.filter(F.col("content").isNotNull())
    write_files(
        files_with_content.select(
            file_name.alias("path"), F.col("content").alias("text")
        ),
        folder,
    )


def write_records(
    records: DataFrame, folder: str, records_per_piece: int = 5_000
) -> None:
    """Write one file per ``path`` from its ``record`` values, ordered by ``position``.

    A file can have only one writer, so records are concatenated into chunks in parallel for it to stream out.
    """
    chunk_index = F.floor(F.col("position") / records_per_piece).alias("piece")
    text = F.concat(concat_ordered("record", ["position"], "\r\n"), F.lit("\r\n"))
    chunks = records.groupBy("path", chunk_index).agg(text.alias("text"))
    write_files(
        chunks.repartition("path").sortWithinPartitions("path", "piece"), folder
    )


def write_files(chunks: DataFrame, folder: str) -> None:
    """Write one file per ``path`` from its ``text`` chunks, which must be adjacent rows. Existing files are skipped.

    Spark's writers choose their own file names, so tasks write through Arrow. Each file is written to a temporary
    path and renamed when complete, which makes task retries idempotent. The extension determines the compression.
    """
    ship_library(chunks.sparkSession)
    filesystem.make_folder(chunks.sparkSession, folder)
    uri = filesystem.to_arrow_uri(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["text"].to_pylist())
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            if fs.get_file_info(f"{root}/{path}").is_file:
                continue
            parent, _, file_name = f"{root}/{path}".rpartition("/")
            temp_path = f"{parent}/.{uuid.uuid4().hex}-{file_name}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                encoded_chunks = (text.encode() for _, text in file_rows)
                file.writelines(
                    _deflate_chunks(encoded_chunks)
                    if path.endswith(".deflate")
                    else encoded_chunks
                )
            fs.move(temp_path, f"{root}/{path}")
        yield from ()

    chunks.select("path", "text").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def copy_files(paths: DataFrame, source_folder: str, target_folder: str) -> None:
    """Copy each file in the ``path`` column byte for byte."""
    spark = paths.sparkSession
    filesystem.make_folder(spark, target_folder)
    uris = [
        filesystem.to_arrow_uri(spark, source_folder),
        filesystem.to_arrow_uri(spark, target_folder),
    ]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = map(
            pyarrow.fs.FileSystem.from_uri, uris
        )
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            target_fs.create_dir(f"{target_root}/{path}".rpartition("/")[0])
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{path}", compression=None
                ) as source_file,
                target_fs.open_output_stream(
                    f"{target_root}/{path}", compression=None
                ) as target_file,
            ):
                shutil.copyfileobj(source_file, target_file)
        yield from ()

    _spread(paths.select("path")).mapInArrow(
        copy_partition, "path string"
    ).write.format("noop").mode("append").save()


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config that lists files with one task per core instead of one per file."""
    session = spark.newSession()
    settings = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # Attaching to a running session leaves startup-only configs in it, which have no effect and cannot be set.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def _modification_time_filter(paths: DataFrame, folder: str) -> Column:
    """Build a filter that prunes a scan to the modification time range of the files in the ``path`` column."""
    spark = paths.sparkSession
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    files = _files(spark, folder).select(
        _relative_path(spark, folder, "_metadata.file_path"),
        modified_micros.alias("modified"),
    )
    matched_files = files.coalesce(spark.sparkContext.defaultParallelism).join(
        paths, "path", "left_semi"
    )
    return modified_micros.between(
        *matched_files.agg(F.min("modified"), F.max("modified")).first()
    )


def _spread(paths: DataFrame) -> DataFrame:
    """Repartition by path. A listing is tiny compared to its files, so AQE would otherwise coalesce it into one task."""
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, "path")


def _deflate_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj()
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def _is_compressed() -> Column:
    return F.col("_metadata.file_name").rlike(COMPRESSED_PATTERN)


def _validate_utf8(column: str) -> Column:
    text = F.col(column).cast("string")
    encoding_error = F.raise_error(
        F.concat(F.lit("cannot read "), "file.uri", F.lit(f": {_NOT_UTF8_REASON}"))
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(encoding_error).alias(column)


def _file_metadata() -> Column:
    uri = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    return F.struct(uri.alias("uri"), modified_at.alias("modified")).alias("file")


def _files(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files if wanted is None else files.filter(wanted)


def _scan_text(
    spark: SparkSession, folder: str, wanted: Column | None = None
) -> DataFrame:
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines if wanted is None else lines.filter(wanted)


def _list_compressed_files(files: DataFrame, folder: str) -> DataFrame:
    compressed_files = files.filter(_is_compressed()).select(_file_metadata())
    return compressed_files.select(
        "file", _relative_path(files.sparkSession, folder, "file.uri")
    )


def _read_compressed_lines(files: DataFrame, folder: str) -> DataFrame:
    def read_chunks(stream: pa.NativeFile, path: str) -> Iterator[str]:
        try:
            yield from iter_line_chunks(stream, path)
        except UnreadableFileError as error:
            raise UnreadableFileError(f"cannot read {path}: {error}") from error

    return _map_files(files, folder, read_chunks, "line").withColumn(
        "block_start", F.lit(0).cast("bigint")
    )


def _map_files(
    files: DataFrame,
    folder: str,
    read_fn: Callable[[pa.NativeFile, str], Iterator[str]],
    name: str,
) -> DataFrame:
    """Apply ``read_fn`` to the byte stream of each ``file`` and return one row per yielded string, in order."""
    spark = files.sparkSession
    ship_library(spark)
    uri = filesystem.to_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for index, relative_path in enumerate(batch["path"].to_pylist()):
                path, file_metadata = (
                    f"{root}/{relative_path}".rstrip("/"),
                    batch["file"][index : index + 1],
                )
                with fs.open_input_stream(path, compression=None) as stream:
                    yield from (
                        pa.record_batch({"file": file_metadata, name: [text]})
                        for text in read_fn(stream, path)
                    )

    return _spread(files).mapInArrow(
        read_partition, files.select("file", F.lit("").alias(name)).schema
    )


def _select_lines(lines: DataFrame) -> DataFrame:
    block_start = F.col("_metadata.file_block_start").alias("block_start")
    return lines.select(_file_metadata(), block_start, F.col("value").alias("line"))


def _file_metadata_columns(spark: SparkSession, folder: str) -> list[Column]:
    timestamp = F.regexp_extract("file.uri", _TIMESTAMP_PATTERN, 1)
    iso_timestamp = F.regexp_replace(
        timestamp, r"(\d{4})(\d\d)(\d\dT\d\d)(\d\d)", "$1-$2-$3:$4:"
    )
    modified_at = from_epoch(F.unix_micros("file.modified"), timedelta(microseconds=1))
    return [
        _relative_path(spark, folder, "file.uri"),
        F.regexp_extract("file.uri", _FILE_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.coalesce(iso_timestamp.try_cast("timestamp_ntz"), modified_at).alias(
            "landed_at"
        ),
    ]


def _relative_path(spark: SparkSession, folder: str, uri: str) -> Column:
    # Unlike a URI, a Hadoop path is not percent-encoded and has a single slash after the scheme if there is no host.
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(
        path, F.lit(len(filesystem.qualify_path(spark, folder).rstrip("/")) + 2)
    ).alias("path")
