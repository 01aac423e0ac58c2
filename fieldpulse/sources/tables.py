"""Parquet table readers.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``, a
file or a directory of part files). Readers apply the declared schema; Spark
then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.schemas import TABLE_SCHEMAS, WORK_ORDER_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Read several named tables whole, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


@dataclass(frozen=True)
class WorkOrderTables:
    """The six tables behind the work-order fact."""

    work_order: DataFrame
    job_code: DataFrame
    order_state: DataFrame
    assignment: DataFrame
    resource: DataFrame
    tech_user: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WORK_ORDER_TABLES}

    def replace(self, **tables: DataFrame) -> "WorkOrderTables":
        values = self.as_dict()
        values.update(tables)
        return WorkOrderTables(**values)


def read_work_order_tables(spark: SparkSession, folder: str) -> WorkOrderTables:
    """Read the six work-order tables of ``folder`` with declared schemas."""
    return WorkOrderTables(**read_tables(spark, folder, WORK_ORDER_TABLES))
