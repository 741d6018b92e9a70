"""Copy bronze and silver over JDBC between the warehouse and a relational database with matching table names."""

from pyspark.sql.types import StructType

from assayhouse.plans.layers.bronze import BRONZE_TABLE
from assayhouse.plans.layers.silver import SILVER_TABLE
from assayhouse.sources import jdbc
from assayhouse.sources.inputs import SCHEMAS
from assayhouse.storage.warehouse import Warehouse

_KEYS = {BRONZE_TABLE: "id", SILVER_TABLE: "customer_key"}


def publish_layers(warehouse: Warehouse, database: jdbc.Database) -> list[str]:
    """Overwrite the database's bronze and silver tables from the warehouse, and return the table names."""
    for table_name, key in _KEYS.items():
        jdbc.replace_table(
            warehouse.table(table_name).read().to(_get_schema(table_name)),
            database,
            table_name,
            key,
        )
    return list(_KEYS)


def import_layers(database: jdbc.Database, warehouse: Warehouse) -> list[str]:
    """Bootstrap bronze and silver from the database, preserving customer keys, and return the imported table names.

    Tables that already exist in the warehouse are skipped.
    """
    missing_tables = [
        table_name for table_name in _KEYS if not warehouse.table(table_name).exists()
    ]
    for table_name in missing_tables:
        df = jdbc.read_table(warehouse.spark, database, table_name, _KEYS[table_name])
        warehouse.table(table_name).replace(df.to(_get_schema(table_name)))
    return missing_tables


def _get_schema(table_name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table_name.partition(".")[2]])
