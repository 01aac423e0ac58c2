"""Readers and writers.

Every reader declares its schema, so no job pays for inference and a drifting
file cannot silently change a column's type.
"""

from fieldpulse.sources.tables import (
    WorkOrderTables,
    read_table,
    read_tables,
    read_work_order_tables,
)
from fieldpulse.sources.extracts import (
    read_actuals,
    read_holidays,
    read_map_features,
    read_planning,
    read_zip_boundaries,
    zip_boundaries_from_features,
)
from fieldpulse.sources.sinks import write_map_features, write_schedule_csv, write_table, written_row_counts

__all__ = [
    "WorkOrderTables",
    "read_table",
    "read_tables",
    "read_work_order_tables",
    "read_actuals",
    "read_holidays",
    "read_map_features",
    "read_planning",
    "read_zip_boundaries",
    "zip_boundaries_from_features",
    "write_map_features",
    "write_schedule_csv",
    "write_table",
    "written_row_counts",
]
