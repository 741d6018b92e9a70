"""A file-based warehouse with one folder per layer and one subfolder per table."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from assayhouse.storage import filesystem, scratch
from assayhouse.storage.suppression import SUPPRESSION_TABLE, exclude_suppressed
from assayhouse.storage.tables import Table


class Warehouse:
    """A catalog of tables by layer. A layer is created with its first table, and all writes exclude suppressed subjects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, which is deleted when the application exits."""
        return cls(spark, scratch.new_folder(spark, "warehouse"))

    @property
    def suppression(self) -> Table:
        """The suppression list of erased data subjects."""
        return self.table(SUPPRESSION_TABLE)

    def path(self, name: str) -> str:
        """Return the folder path for ``layer.table``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def new_folder(self, name: str) -> str:
        """Return a unique folder path under ``layer.name`` for file output that is not a table."""
        return f"{self.path(name)}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def table(self, name: str, dated_by: str | None = None) -> Table:
        """Return the table ``layer.table``, whether or not it exists yet."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, self.path(name), dated_by, self._admit
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """Return the ``layer.table`` names of all existing tables."""
        layers = filesystem.list_names(self.spark, self.root)
        names = (
            f"{layer}.{name}"
            for layer in layers
            for name in filesystem.list_names(self.spark, self.path(layer))
        )
        return [name for name in names if Table(self.spark, self.path(name)).exists()]

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the latest snapshot of each ``layer.table`` registered as the temp view ``layer_table``."""
        for name in self.table_names():
            Table(self.spark, self.path(name)).read().createOrReplaceTempView(
                f"`{name.replace('.', '_')}`"
            )
        return self.spark.sql(statement)

    def _admit(self, df: DataFrame) -> DataFrame:
        return exclude_suppressed(df, self.suppression)
