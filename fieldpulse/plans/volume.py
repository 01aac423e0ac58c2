"""Order-volume jobs: counts per day, week and month, and the trend requests.

A request's default date range is the span of the cleaned data (first to
last order date), as a dashboard's date pickers start out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.operators import demand
from fieldpulse.operators import forecast as fc
from fieldpulse.operators import volume as vol
from fieldpulse.session import checkpointed, output_folder
from fieldpulse.sources import read_table

STANDARD_REQUESTS = (
    ("day", "2023-01-01", "2024-12-31", 3),
    ("week", "2024-01-01", "2024-12-31", 6),
    ("month", "2024-01-01", "2024-12-31", 5),
)


def orders_with_job_code(spark: SparkSession, folder: str) -> DataFrame:
    return vol.orders_with_job_code(read_table(spark, folder, "work_order"), read_table(spark, folder, "job_code"))


def counts(spark: SparkSession, folder: str) -> DataFrame:
    """Day, week and month counts, computed (not written)."""
    return vol.order_volume_counts(orders_with_job_code(spark, folder))


def write_counts(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Write the counts as one table partitioned by grain and return its path.

    Partitioning by grain lets every request read only its grain's files.
    """
    target = target or output_folder(spark, "order_volume_counts")
    counts(spark, folder).write.mode("overwrite").partitionBy("grain").parquet(target)
    return target


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("grain", "period", "job_code_id", "core_description", "order_count")


def order_volume_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the count tables once and return them as read back."""
    return read_counts(spark, write_counts(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return vol.date_bounds(orders_with_job_code(spark, folder))


def _request(spark, folder, grain, start, end):
    """Counts of one grain for a request, and its date range.

    The day counts are checkpointed (written under the session's checkpoint
    folder), so the orders are scanned once; the default range, the top-N
    and the trend all read the small checkpointed counts.
    """
    day = checkpointed(vol.daily_order_counts(orders_with_job_code(spark, folder)))
    if start is None or end is None:
        first, last = day.agg(F.min("period"), F.max("period")).first()
        start = start or first
        end = end or last
    return vol.roll_up(day, grain), start, end


def volume_trend(spark: SparkSession, folder: str, grain: str = "day", start=None, end=None, n: int = 10) -> DataFrame:
    c, start, end = _request(spark, folder, grain, start, end)
    if start is None:
        return spark.createDataFrame([], "period date, core_description string, order_count bigint")
    return vol.volume_trend(c, grain, start, end, n)


def top_job_types(spark: SparkSession, folder: str, grain: str = "day", start=None, end=None, n: int = 10) -> DataFrame:
    c, start, end = _request(spark, folder, grain, start, end)
    if start is None:
        return spark.createDataFrame([], "rank int, core_description string, order_count bigint")
    return vol.top_job_types(c, grain, start, end, n)


def volume_summary(spark: SparkSession, folder: str, grain: str = "day", start=None, end=None, n: int = 10) -> DataFrame:
    c, start, end = _request(spark, folder, grain, start, end)
    if start is None:
        return spark.createDataFrame(
            [(grain, 0, 0, 0.0)], "grain string, periods bigint, total_orders bigint, orders_per_period double"
        )
    return vol.volume_summary(vol.volume_trend(c, grain, start, end, n), grain, start, end)


def volume_report(spark: SparkSession, folder: str, target: str | None = None, requests=STANDARD_REQUESTS) -> DataFrame:
    """Write the count tables, then answer the standard trend requests from
    them; the answer rows are tagged with their grain."""
    stored = read_counts(spark, write_counts(spark, folder, target))
    parts = [
        vol.volume_trend(stored, grain, start, end, n).select(F.lit(grain).alias("grain"), "*")
        for grain, start, end, n in requests
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("grain", "period", "core_description", "order_count")


def order_volume_forecast(spark: SparkSession, folder: str, n: int = 5, horizon: int = 8) -> DataFrame:
    """Weekly order forecast for the ``n`` busiest descriptions."""
    # The last week is read before the forecast is built; the checkpointed
    # day counts keep the orders from being scanned twice.
    day = checkpointed(vol.daily_order_counts(orders_with_job_code(spark, folder)))
    # A week whose Sunday the orders do not reach is unfinished and is forecast too.
    last_day = day.agg(F.max("period")).first()[0]
    weeks = vol.roll_up(day, "week").filter(F.date_add("period", 6) <= F.lit(last_day))
    return fc.weekly_forecast(weeks, n=n, horizon=horizon)


def regional_demand_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per dispatch area and job type, each month's orders against a year earlier."""
    return demand.regional_demand_change(checkpointed(demand.monthly_area_counts(orders_with_job_code(spark, folder))))
