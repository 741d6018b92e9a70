"""Parquet tables with atomic commits.

Spark's overwrite mode empties a folder before writing, so a failed job would lose the table. Here every write
goes to a new folder and is committed by a small versioned JSON manifest that lists the table's parts (folders or
files). Readers see the previous snapshot until the manifest exists. It also stores job metadata (``notes``), such
as the last key issued, so that data and progress are always committed together.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayhouse.functions.times import day_of, timestamp_literal, month_of
from assayhouse.storage import filesystem
from assayhouse.storage.filesystem import ManagedFolder

SMALL_FOLDER_BYTES = 64 * 1024 * 1024
FILE_COLUMN = "stored_file"

_MONTH_COLUMN = "stored_month"


class TableNotFoundError(LookupError):
    """Raised when a job requires a table that has not been created yet."""


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer commits first. Nothing was committed by this write, so the job can be retried."""


@dataclass(frozen=True)
class DataFiles:
    """Written Parquet folders or files. They are not part of a table until committed."""

    schema: StructType
    paths: list[str]


class Table:
    """A snapshot of a stored table, as of the last time this instance opened, refreshed or committed to it.

    If ``dated_by`` names a timestamp column, the table is partitioned by month and sorted by that column, so that
    a few days can be read, or a few months rewritten, without touching the rest.

    ``admit`` filters all incoming rows. Jobs can call it before writing when rejected rows must not be counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str | None = None,
        admit: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.dated_by = dated_by
        self.admit = admit
        self.notes: dict[str, Any] = {}
        self._version = 0
        self._files = DataFiles(StructType(), [])
        self._written: dict[str, ManagedFolder] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""
        if self.exists() and not filesystem.exists(
            self.spark, self._next_version_file()
        ):
            return
        manifest_names = filesystem.list_names(self.spark, f"{self.path}/versions")
        if manifest_names:
            manifest = json.loads(
                filesystem.read_text(
                    self.spark, f"{self.path}/versions/{manifest_names[-1]}"
                )
            )
            self._version, self.notes, self.dated_by = (
                manifest["version"],
                manifest["notes"],
                manifest["dated_by"],
            )
            folders = [
                folder if ":/" in folder else f"{self.path}/{folder}"
                for folder in manifest["folders"]
            ]
            self._files = DataFiles(StructType.fromJson(manifest["schema"]), folders)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._version > 0

    def has_files(self) -> bool:
        """Return whether the table has any data files. A table without files has no rows."""
        return bool(self._files.paths)

    @property
    def parts(self) -> Sequence[str]:
        """The folders and individual files in the current snapshot."""
        return tuple(self._files.paths)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given folders or files of the table."""
        if not self.exists():
            raise TableNotFoundError(self.path)
        return self.spark.read.schema(self._files.schema).parquet(*parts)

    def files_of(self, source: DataFrame | Collection[str]) -> list[str]:
        """Return qualified file paths from a ``with_file_column`` result, or from its distinct ``FILE_COLUMN`` values.

        The size of the collected result is bounded by the table's file count.
        """
        uris = (
            [row[0] for row in source.select(FILE_COLUMN).distinct().collect()]
            if isinstance(source, DataFrame)
            else source
        )
        return [filesystem.qualify_path(self.spark, unquote(uri)) for uri in uris]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_parts(self._files.paths)

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read the month partitions that contain the given dates."""
        return self.read_parts(self._folders_of(months))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days from a month-partitioned table."""
        df = self.read_months(days)
        if not days:
            return df
        start = datetime.combine(min(days), time.min)
        end = datetime.combine(max(days), time.max)
        timestamp = F.col(self.dated_by)
        return df.filter(
            timestamp.between(timestamp_literal(start), timestamp_literal(end))
            & day_of(timestamp).isin(*days)
        )

    def read_period(self, since: datetime | None, until: datetime | None) -> DataFrame:
        """Read whole month partitions from ``since`` through ``until``. ``None`` leaves that end unbounded."""
        first_month, last_month = (
            f"{bound.isoformat():.7}"
            for bound in (since or datetime.min, until or datetime.max)
        )
        month_by_part = {
            part: part.partition(f"/{_MONTH_COLUMN}=")[2][:7]
            for part in self._files.paths
        }
        return self.read_parts(
            [
                part
                for part, month in month_by_part.items()
                if first_month <= month <= last_month or not month
            ]
        )

    def read_all_written(self) -> DataFrame:
        """Read every file in the table's data folder, including files that the current snapshot does not reference."""
        data_paths = (
            [f"{self.path}/data"]
            if filesystem.exists(self.spark, f"{self.path}/data")
            else []
        )
        return self.spark.read.schema(self._files.schema).parquet(
            *data_paths, recursiveFileLookup=True
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(
                DataFiles(
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                    [],
                )
            )

    def adopt(self, parquet_path: str) -> "Table":
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        if not self.exists():
            path = filesystem.qualify_path(self.spark, parquet_path)
            self.replace(
                DataFiles(self.spark.read.parquet(path).schema, [path]), adopted=path
            )
        return self

    def replace(self, data: DataFrame | DataFiles, **notes: Any) -> DataFrame:
        """Overwrite the table and return the rows as stored."""
        return self._publish(data, [], notes)

    def append(self, data: DataFrame | DataFiles, **notes: Any) -> DataFrame:
        """Append the rows and return them as stored. Columns missing from either side are read as null."""
        return self._publish(data, self._files.paths, notes)

    def note(self, **notes: Any) -> None:
        """Commit progress metadata without changing any rows."""
        self.append(DataFiles(self._files.schema, []), **notes)

    def replace_months(self, df: DataFrame, months: Collection[date]) -> DataFrame:
        """Overwrite the given month partitions, leaving the files of other partitions untouched."""
        return self.replace_parts(df, self._folders_of(months))

    def replace_parts(
        self, data: DataFrame | DataFiles, replaced_parts: Collection[str], **notes: Any
    ) -> DataFrame:
        """Replace the given folders, or individual files in them, with ``data``. All other files are untouched."""
        replaced_parts = set(replaced_parts)
        ancestor_folders = {
            path[:end]
            for path in replaced_parts
            for end, character in enumerate(path)
            if character == "/"
        }

        def expand_part(part: str) -> list[str]:
            if part not in ancestor_folders:
                return [part]
            return [
                path
                for name in filesystem.list_names(self.spark, part)
                for path in expand_part(f"{part}/{name}")
            ]

        parts = [path for part in self._files.paths for path in expand_part(part)]
        if unknown_parts := replaced_parts.difference(parts):
            raise ValueError(f"{min(unknown_parts)} is not a part of {self.path}")
        return self._publish(
            data, [part for part in parts if part not in replaced_parts], notes
        )

    def compact(self, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact folders smaller than ``small_bytes`` into one. Rows are unchanged and larger folders are untouched."""
        small_folders = {
            folder
            for folder in self._files.paths
            if filesystem.size(self.spark, folder) < small_bytes
        }
        if len(small_folders) > 1:
            self.replace_parts(
                self.read_parts(sorted(small_folders)).hint("rebalance"), small_folders
            )

    def write(
        self, df: DataFrame, gather_days: bool = True, admitted: bool = False
    ) -> DataFiles:
        """Stage files for ``replace`` or ``append`` to commit. ``admitted`` skips ``admit``, e.g. for the table's own rows.

        For a month-partitioned table, rebalancing by day keeps each day in few files and splits days too large for a task.
        Rows that were just shuffled can use ``gather_days=False``: each task then writes one file per month.
        """
        folder = self._new_folder()
        df = df if admitted else self.admit(df)
        if not self.dated_by:
            df.write.parquet(folder)
            return DataFiles(df.schema, [folder])
        timestamp = F.col(self.dated_by)
        rebalanced_df = (
            df.withColumn("_day", day_of(timestamp))
            .hint("rebalance", "_day")
            .drop("_day")
            if gather_days
            else df
        )
        sorted_df = rebalanced_df.withColumn(
            _MONTH_COLUMN, month_of(timestamp)
        ).sortWithinPartitions(_MONTH_COLUMN, timestamp)
        sorted_df.write.partitionBy(_MONTH_COLUMN).parquet(folder)
        return DataFiles(
            df.schema,
            [f"{folder}/{name}" for name in filesystem.list_names(self.spark, folder)],
        )

    def write_parts(
        self, df: DataFrame, partition_column: str
    ) -> tuple[DataFrame, dict[int, DataFiles]]:
        """Stage several commits in one Spark job, one for each value of an integer partition column.

        Returns all written rows and a mapping from partition value to the files to pass to ``replace`` or ``append``.
        """
        folder = self._new_folder()
        self.admit(df).write.partitionBy(partition_column).parquet(folder)
        schema = df.drop(partition_column).schema
        partition_names = filesystem.list_names(self.spark, folder)
        files_by_partition = {
            int(name.partition("=")[2]): DataFiles(schema, [f"{folder}/{name}"])
            for name in partition_names
        }
        return self.spark.read.schema(df.schema).parquet(folder), files_by_partition

    def superseded(self) -> list[str]:
        """List the unreferenced folders and files that the table wrote. Call only when no write is in progress."""
        return [
            f"{self.path}/data/{name}/{subpath}".rstrip("/")
            for name, subpath in self._unused()
        ]

    def discard_superseded(self, among: Collection[str] | None = None) -> list[str]:
        """Delete the ``superseded`` folders and files written by this instance, optionally limited to those in ``among``.

        Data written by other runs or registered with ``adopt`` is never deleted. Returns the remaining unreferenced
        paths for the storage owner to clean up.
        """
        remaining_paths = []
        for name, subpath in self._unused():
            path = f"{self.path}/data/{name}/{subpath}".rstrip("/")
            if name in self._written and (among is None or path in among):
                self._written[name].remove(subpath)
            else:
                remaining_paths.append(path)
        if (external_path := self.notes.get("adopted")) and filesystem.exists(
            self.spark, external_path
        ):
            remaining_paths += (
                f"{external_path}/{subpath}"
                for subpath in self._unused_below(external_path, self._files.paths)
            )
        return [path.rstrip("/") for path in remaining_paths]

    def _unused(self) -> list[tuple[str, str]]:
        """Return (folder name, subpath) pairs for unreferenced data. An empty subpath means the entire folder."""
        self.refresh()
        data_folder = f"{self.path}/data"
        parts_by_folder = defaultdict(list)
        for part in self._files.paths:
            parts_by_folder[
                part.removeprefix(f"{data_folder}/").partition("/")[0]
            ].append(part)
        names = filesystem.list_names(self.spark, data_folder)
        return [
            (name, subpath)
            for name in names
            for subpath in self._unused_below(
                f"{data_folder}/{name}", parts_by_folder[name]
            )
        ]

    def _unused_below(self, folder: str, referenced_parts: Sequence[str]) -> list[str]:
        if folder in referenced_parts:
            return []
        if not (
            nested_parts := [
                part for part in referenced_parts if part.startswith(f"{folder}/")
            ]
        ):
            return [""]
        names = filesystem.list_names(self.spark, folder)
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self._unused_below(f"{folder}/{name}", nested_parts)
        ]

    def _folders_of(self, months: Collection[date]) -> list[str]:
        if not self.dated_by or any(
            f"/{_MONTH_COLUMN}=" not in folder for folder in self._files.paths
        ):
            raise ValueError(f"{self.path} is not laid out by date")
        partition_segments = {
            f"/{_MONTH_COLUMN}={month.replace(day=1)}" for month in months
        }
        return [
            part
            for part in self._files.paths
            if any(segment in part for segment in partition_segments)
        ]

    def _next_version_file(self) -> str:
        return f"{self.path}/versions/{self._version + 1:012d}.json"

    def _new_folder(self) -> str:
        folder = ManagedFolder(self.spark, f"{self.path}/data", "write")
        self._written[folder.name] = folder
        return folder.path

    def _publish(
        self,
        data: DataFrame | DataFiles,
        retained_parts: list[str],
        notes: dict[str, Any],
    ) -> DataFrame:
        base_schema = self._files.schema if retained_parts else StructType()
        schema = _merge_schemas(base_schema, data.schema)
        added_files = data if isinstance(data, DataFiles) else self.write(data)
        snapshot_files = DataFiles(schema, retained_parts + added_files.paths)
        manifest = {
            "version": self._version + 1,
            "folders": [
                folder.removeprefix(f"{self.path}/") for folder in snapshot_files.paths
            ],
            "notes": self.notes | notes,
            "dated_by": self.dated_by,
            "schema": schema.jsonValue(),
        }
        try:
            filesystem.write_new_text(
                self.spark, self._next_version_file(), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(self.path) from error
        self._version, self._files, self.notes = (
            manifest["version"],
            snapshot_files,
            manifest["notes"],
        )
        return self.read_parts(added_files.paths)


def with_file_column(df: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMN`` to a DataFrame read directly from a table, for use with ``Table.files_of``."""
    return df.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Add the new columns of ``other`` to ``schema``. Type conflicts raise, as the files could not be read together."""
    for field in other:
        if (
            field.name in schema.names
            and schema[field.name].dataType.simpleString()
            != field.dataType.simpleString()
        ):
            raise TypeError(
                f"cannot store {field.simpleString()} in {schema[field.name].simpleString()}"
            )
    return StructType(
        schema.fields + [field for field in other if field.name not in schema.names]
    )
