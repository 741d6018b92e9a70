"""Medallion pipelines for customer data and data governance jobs on Apache Spark."""

from assayhouse.session import build_session
from assayhouse.storage.tables import Table
from assayhouse.storage.warehouse import Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
