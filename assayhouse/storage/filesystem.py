"""File system helpers that use Spark's Hadoop client, so that paths resolve the same way as in ``spark.read``."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_physical_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount points and symlinks."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert an existing path to an Arrow URI, dropping ``file:`` and replacing ``s3a://`` with ``s3://``."""
    return (
        resolve_physical_path(spark, path)
        .removeprefix("file:")
        .replace("s3a://", "s3://", 1)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Like ``write_new_bytes``, for UTF-8 text."""
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class ManagedFolder:
    """A folder with a unique random name. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self, below: str = "") -> None:
        """Recursively delete the folder, or only the relative path ``below`` within it."""
        fs, hadoop_path = _resolve(self._spark, f"{self.path}/{below}")
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"could not remove {hadoop_path.toString()}")

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
