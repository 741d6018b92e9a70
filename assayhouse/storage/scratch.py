"""Scratch storage for intermediate results in the cluster's shared folder, where they survive executor loss."""

import re
import tempfile
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from assayhouse.storage.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_folder(spark: SparkSession, label: str, scoped: bool = True) -> str:
    """Return a unique path, deleted on application exit or, if ``scoped``, when the enclosing ``scratch_scope`` exits."""
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = ManagedFolder(spark, shared_folder, "assayhouse")
        _application_folders[key].remove_on_exit()
    folder = ManagedFolder(spark, _application_folders[key].path, label)
    if scoped and (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder.path


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, scoped: bool = True
) -> DataFrame:
    """Compute the DataFrame once, write it as Parquet and read it back.

    This truncates the lineage like a reliable checkpoint. It also enables column pruning downstream and
    lets Spark plan joins from the actual size instead of an estimate.
    """
    spark = reader or rows.sparkSession
    path = new_folder(spark, "rows", scoped)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached_on_disk(results: Collection[DataFrame]) -> Iterator[None]:
    """Lazily persist DataFrames on executor disks and unpersist them when the block exits.

    Use this for personal data, which a killed job must not leave behind in the shared folder. Partitions lost with
    an executor are recomputed, so a DataFrame's input must remain available until its last use.
    """
    try:
        for df in results:
            df.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for df in results:
            df.unpersist(blocking=True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits. Also works as a decorator."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
