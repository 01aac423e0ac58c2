"""Data-quality jobs: null profiles, reference integrity and state fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.operators import profile, record_checks
from fieldpulse.schemas import WORK_ORDER_TABLES
from fieldpulse.session import checkpointed, output_folder
from fieldpulse.sources import read_table, read_tables, write_table

PROFILED_TABLES = (*WORK_ORDER_TABLES, "planning", "actuals", "zip_boundary", "holiday")


def null_profile(spark: SparkSession, folder: str, names=PROFILED_TABLES) -> DataFrame:
    """Type, null count and row count of every column of every input table."""
    return profile.null_profile(read_tables(spark, folder, names))


def reference_integrity(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Reference counts of the six work-order tables; dangling rows are
    written to one quarantine table per relationship."""
    quarantine = quarantine or output_folder(spark, "quarantine")
    return profile.reference_integrity(read_tables(spark, folder, WORK_ORDER_TABLES), quarantine)


def order_state_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return profile.order_state_fanout(read_table(spark, folder, "order_state"))


def state_record_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check every order-state record; write those without faults to the table
    ``clean`` and the others to ``quarantine`` under ``target``, and return the
    faults, one row each."""
    target = target or output_folder(spark, "state-records")
    checked = checkpointed(record_checks.checked_records(read_table(spark, folder, "order_state")))
    write_table(checked.where("size(faults) = 0").drop("faults"), f"{target}/clean")
    write_table(checked.where("size(faults) > 0").drop("faults"), f"{target}/quarantine")
    return record_checks.named_faults(checked)
