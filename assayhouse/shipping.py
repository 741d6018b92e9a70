"""Distribute the library to executors for the few steps that run its Python code there."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from assayhouse.storage import filesystem
from assayhouse.storage.scratch import get_shared_folder

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = filesystem.ManagedFolder(
        spark, get_shared_folder(spark), "assayhouse-code"
    )
    folder.remove_on_exit()
    zip_path = f"{folder.path}/{folder.name}.zip"
    filesystem.write_new_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(filesystem.qualify_path(spark, zip_path))
    _shipped_app_ids.add(sc.applicationId)
