"""Plan against actuals: attach outcomes to a schedule and compare the daily
counts of planned and actual work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.operators.calendar import date_spine


def merge_actuals(schedule: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left-join each scheduled job to its outcome rows on ``callid``.

    A call with k outcome rows gives k rows; one with none keeps one row
    with null status and date. ``actual_date`` is the date of the actual start.
    """
    outcomes = actuals.select(
        F.col("callid").alias("__callid"), "status",
        F.to_date("scheduledstart").alias("actual_date"),
    )
    joined = schedule.join(outcomes, schedule.callid == outcomes["__callid"], "left")
    return joined.select(
        "callid", "earliest_startdate", "duedate", "scheduleddate", "status", "actual_date"
    )


def planned_day_counts(merged: DataFrame) -> DataFrame:
    """Distinct planned calls per scheduled date."""
    return (
        merged.where(F.col("scheduleddate").isNotNull())
        .groupBy(F.col("scheduleddate").alias("date"))
        .agg(F.count_distinct("callid").alias("planned"))
    )


def actual_day_counts(merged: DataFrame) -> DataFrame:
    """Outcome rows per actual start date (repeated outcomes count each time)."""
    return (
        merged.where(F.col("actual_date").isNotNull())
        .groupBy(F.col("actual_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def schedule_day_counts(merged: DataFrame) -> DataFrame:
    """The planned and actual daily series as one long table."""
    planned = planned_day_counts(merged).select(
        F.lit("planned").alias("series"), "date", F.col("planned").cast("long").alias("jobs")
    )
    actual = actual_day_counts(merged).select(
        F.lit("actual").alias("series"), "date", F.col("actual").cast("long").alias("jobs")
    )
    return planned.unionByName(actual)


def schedule_variance(merged: DataFrame) -> DataFrame:
    """Per date from the first to the last date of either series (weekends
    included): planned and actual counts (0 when absent), actual minus planned
    and a label: ``Ahead`` above 0, ``Extra (Planning Leftover)`` below, null at 0."""
    planned = planned_day_counts(merged)
    actual = actual_day_counts(merged)
    both = planned.select("date").unionByName(actual.select("date"))
    spine = date_spine(both, "date")
    # Daily series are a few rows per calendar day.
    table = spine.join(planned, "date", "left").join(actual, "date", "left").select(
        "date",
        F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )
    diff = F.col("actual") - F.col("planned")
    return table.select(
        "date", "planned", "actual", diff.alias("difference"),
        F.when(diff > 0, F.lit("Ahead")).when(diff < 0, F.lit("Extra (Planning Leftover)")).alias("label"),
    ).orderBy("date")


def actuals_status_summary(planning: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per district and status as written: outcome rows, distinct calls,
    distinct calls absent from the plan, and rows with an actual start."""
    planned_calls = planning.select(F.col("callid").alias("__planned")).distinct()
    flagged = actuals.join(planned_calls, actuals.callid == planned_calls["__planned"], "left")
    unplanned = F.when(F.col("__planned").isNull(), F.col("callid"))
    return flagged.groupBy("district", "status").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_distinct("callid").alias("calls"),
        F.count_distinct(unplanned).alias("unplanned_calls"),
        F.count("scheduledstart").alias("started"),
    )
