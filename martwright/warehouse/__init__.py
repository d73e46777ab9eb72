"""Warehouse tables backed by plain Parquet, and the loaders that maintain them."""

from martwright.warehouse.history import Load
from martwright.warehouse.quarantine import quarantine_spec, update_quarantine
from martwright.warehouse.spec import TableSpec
from martwright.warehouse.tables import DELETED, NotStoredError, StoredTable, Warehouse

__all__ = [
    "DELETED",
    "Load",
    "NotStoredError",
    "StoredTable",
    "TableSpec",
    "Warehouse",
    "quarantine_spec",
    "update_quarantine",
]
