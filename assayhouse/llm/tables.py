"""The corpus tables, each a Parquet file or folder named ``<table>.parquet`` in one input folder."""

from pyspark.sql import DataFrame, SparkSession

from assayhouse.sources.inputs import get_input_path
from assayhouse.storage import filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_BYTES_PER_TASK = 1 << 19
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    A single small file has one row group and would be processed by one task, so it is repartitioned for parallelism.
    """
    path = get_input_path(folder, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if (
        len(df.inputFiles()) != 1
        or (size_bytes := filesystem.size(spark, path)) > _ROW_GROUP_BYTES
    ):
        return df
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df
