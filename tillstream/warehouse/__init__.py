"""Declarative table definitions organized by layer, and the warehouse that refreshes them from a landing zone."""

from tillstream.warehouse.datasets import (
    ChangeTable,
    Dataset,
    DriftingTable,
    DroppedRows,
    FullLoadTable,
    JoinedView,
    LoadOnceTable,
    MaintainedTable,
    ManualTable,
    MaterializedView,
    PurgeableTable,
    RawTable,
    RescuingTable,
    RuledTable,
    SummedView,
    ValidatedTable,
    View,
    quarantine_table,
)
from tillstream.warehouse.store import Warehouse

__all__ = [
    "ChangeTable",
    "Dataset",
    "DriftingTable",
    "DroppedRows",
    "FullLoadTable",
    "JoinedView",
    "LoadOnceTable",
    "MaintainedTable",
    "ManualTable",
    "MaterializedView",
    "PurgeableTable",
    "RawTable",
    "RescuingTable",
    "RuledTable",
    "SummedView",
    "ValidatedTable",
    "View",
    "Warehouse",
    "quarantine_table",
]
