"""The full utilization run: build the fact once, write five report tables.

The fact is written once as a Parquet table and every report is computed
from that written copy, so the six-table join runs once per run and the
reports' lineage starts at the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.operators import lifecycle
from fieldpulse.operators import utilization as util
from fieldpulse.operators.fact import work_order_fact
from fieldpulse.operators.geo import zip_utilization_geo
from fieldpulse.session import output_folder
from fieldpulse.sources import read_work_order_tables, read_zip_boundaries, written_row_counts
from fieldpulse.sources.tables import table_path

REPORTS = (
    "technician_utilization",
    "zip_utilization",
    "zip_utilization_geo",
    "dispatch_area_utilization",
    "lifecycle_stage_means",
)


def utilization_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five report tables under ``target`` (replacing earlier
    runs) and return ``report, row_count`` for each."""
    target = (target or output_folder(spark, "utilization_report")).rstrip("/")
    fact_path = f"{target}/_fact"
    work_order_fact(read_work_order_tables(spark, folder)).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    boundaries = read_zip_boundaries(spark, table_path(folder, "zip_boundary"))
    builders = {
        "technician_utilization": lambda: util.technician_utilization(fact),
        "zip_utilization": lambda: util.zip_utilization(fact),
        # The map table reads the ZIP report just written.
        "zip_utilization_geo": lambda: zip_utilization_geo(
            spark.read.parquet(f"{target}/zip_utilization"), boundaries
        ),
        "dispatch_area_utilization": lambda: util.dispatch_area_utilization(fact),
        "lifecycle_stage_means": lambda: lifecycle.lifecycle_stage_means(lifecycle.lifecycle_durations(fact)),
    }
    paths = {name: f"{target}/{name}" for name in REPORTS}
    for name in REPORTS:
        builders[name]().write.mode("overwrite").parquet(paths[name])
    counts = written_row_counts(spark, paths)
    return spark.createDataFrame([(name, counts[name]) for name in REPORTS], "report string, row_count bigint")
