"""Writers.

Results are written with Spark's own writers; a write replaces the target
folder, so a rerun gives the same table instead of adding to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written_row_counts(spark: SparkSession, paths: dict) -> dict:
    """Rows of each written Parquet table (``name -> path``), counted in one
    Spark job; a table with no rows counts 0."""
    if not paths:
        return {}
    tagged = [spark.read.parquet(path).select(F.lit(name).alias("table")) for name, path in paths.items()]
    counted = {
        r["table"]: r["n"]
        for r in reduce(DataFrame.unionAll, tagged).groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return {name: counted.get(name, 0) for name in paths}


SCHEDULE_CSV_HEADER = ("CALLID", "EARLIEST STARTDATE", "DUEDATE", "SCHEDULEDDATE")


def write_schedule_csv(schedule: DataFrame, path: str) -> str:
    """Write scheduled jobs as CSV with the schedule header and ISO dates.

    Only rows that received a date are written; the file is a set of part
    files under ``path`` with a header line in each.
    """
    rows = schedule.where(F.col("scheduleddate").isNotNull()).select(
        F.col("callid").alias(SCHEDULE_CSV_HEADER[0]),
        F.date_format("earliest_startdate", "yyyy-MM-dd").alias(SCHEDULE_CSV_HEADER[1]),
        F.date_format("duedate", "yyyy-MM-dd").alias(SCHEDULE_CSV_HEADER[2]),
        F.date_format("scheduleddate", "yyyy-MM-dd").alias(SCHEDULE_CSV_HEADER[3]),
    )
    rows.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_map_features(layer: DataFrame, path: str) -> str:
    """Write the GeoJSON texts in ``feature``, one Feature per line."""
    layer.select("feature").write.mode("overwrite").text(path)
    return path
