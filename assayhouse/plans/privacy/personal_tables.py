"""Registry of tables that contain personal data."""

from typing import NamedTuple

from assayhouse.plans.layers import bronze, history, silver
from assayhouse.plans.quality import gate
from assayhouse.storage.tables import Table
from assayhouse.storage.warehouse import Warehouse


class PersonalTable(NamedTuple):
    """A personal data table and the names of its key, name, email and load timestamp columns.

    ``issues_keys`` is false when keys come from the source, so loads do not generate them from the current maximum.
    """

    table: str
    key: str
    name: str
    email: str
    loaded_at: str | None = None
    issues_keys: bool = True


FEED = PersonalTable(
    "customer_feed", "record_id", "name", "email", "received_at", issues_keys=False
)
BRONZE = PersonalTable("customers_raw", "id", "name", "email", "ingestion_timestamp")
SILVER = PersonalTable(
    "customers_clean", "customer_key", "customer_name", "customer_email", "created_at"
)
PERSONAL_TABLES = (FEED, BRONZE, SILVER)

STORED_FEED_TABLE = "bronze.customer_feed"

# All tables in which this library's jobs store plaintext names or emails.
WAREHOUSE_TABLES = (
    *(source._replace(table=f"copies.{source.table}") for source in PERSONAL_TABLES),
    FEED._replace(table=STORED_FEED_TABLE),
    BRONZE._replace(table=bronze.BRONZE_TABLE),
    BRONZE._replace(table=bronze.LANDED_TABLE, key="position"),
    BRONZE._replace(table=silver.QUARANTINE_TABLE),
    FEED._replace(table=silver.FEED_QUARANTINE_TABLE),
    FEED._replace(table=gate.PUBLISHED_FEED_TABLE),
    SILVER._replace(table=silver.SILVER_TABLE),
    SILVER._replace(table=history.NAME_HISTORY_TABLE, key="version", loaded_at=None),
)


def get_personal_tables(warehouse: Warehouse) -> dict[PersonalTable, Table]:
    """Return the ``WAREHOUSE_TABLES`` that exist in the warehouse."""
    tables = {source: warehouse.table(source.table) for source in WAREHOUSE_TABLES}
    return {source: table for source, table in tables.items() if table.exists()}
