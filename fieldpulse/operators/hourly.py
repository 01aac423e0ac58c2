"""Hourly activity: each technician-day work slice spread over clock hours.

Let ``s`` and ``e`` be the clock hours of the job's ``enroute_at`` and
``completed``. The slice is spread as follows, each emitted hour getting
``minutes / divisor`` and ``1 / divisor`` orders:

* ``e == s``: hour ``s``, divisor 1;
* ``e > s``: hours ``s .. e-1``, divisor ``e - s + 1`` -- one share is not
  emitted, as in the original analysis; ``conserve=True`` also emits hour ``e``;
* ``e < s`` (past midnight): hours ``s .. 23`` then ``0 .. e-1``, divisor
  ``24 - s + e``.

Every slice of a multi-day job repeats the same hours on its own date.
Rates and idle time are per slice-hour, not per technician-hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import clip_lower, clip_upper, day_name, month_name
from fieldpulse.operators.intervals import day_slices
from fieldpulse.operators.volume import GRAINS, period_start

BUSINESS_HOURS = (8, 17)

HOURLY_COLUMNS = (
    "logon_id", "date", "hour", "work_minutes", "order_count", "utilization_rate",
    "idle_minutes", "idle_pct", "day_of_week", "month", "is_weekend", "is_business_hour",
)


def split_by_hour(slices: DataFrame, conserve: bool = False) -> DataFrame:
    """Spread day slices (with ``enroute_at``, ``completed``, ``elapsed_minutes``)
    over clock hours; adds ``hour``, ``work_minutes`` and ``order_count``."""
    s = F.hour("enroute_at")
    e = F.hour("completed")
    rows = F.when(e == s, F.lit(1)).when(e > s, e - s + (1 if conserve else 0)).otherwise(24 - s + e)
    divisor = F.when(e == s, F.lit(1)).when(e > s, e - s + 1).otherwise(24 - s + e)
    spread = slices.withColumns({"_s": s, "_rows": rows, "_div": divisor.cast("double")})
    spread = spread.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1)))
    return spread.withColumns({
        "hour": F.pmod(F.col("_s") + F.col("_i"), F.lit(24)).cast("int"),
        "work_minutes": F.col("elapsed_minutes") / F.col("_div"),
        "order_count": F.lit(1.0) / F.col("_div"),
    }).drop("_s", "_rows", "_div", "_i")


def hourly_activity(fact: DataFrame, conserve: bool = False) -> DataFrame:
    """Per slice-hour: minutes, fractional orders, rate, idle time and calendar features."""
    slices = day_slices(fact).where(F.col("logon_id").isNotNull())
    hours = split_by_hour(slices, conserve)
    wm = F.col("work_minutes")
    idle = clip_lower(F.lit(60.0) - wm, 0.0)
    lo, hi = BUSINESS_HOURS
    return hours.select(
        "logon_id",
        "date",
        "hour",
        "work_minutes",
        "order_count",
        clip_upper(wm / F.lit(60.0), 1.0).alias("utilization_rate"),
        idle.alias("idle_minutes"),
        (idle / F.lit(60.0) * F.lit(100.0)).alias("idle_pct"),
        day_name("date").alias("day_of_week"),
        month_name("date").alias("month"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        F.col("hour").between(lo, hi).alias("is_business_hour"),
    )


def hourly_activity_report(hourly: DataFrame) -> DataFrame:
    """Per clock hour with rows: minutes, distinct technicians, orders, means."""
    return (
        hourly.groupBy("hour")
        .agg(
            F.sum("work_minutes").alias("total_minutes"),
            F.countDistinct("logon_id").alias("technicians"),
            F.sum("order_count").alias("orders"),
            F.avg("utilization_rate").alias("mean_rate"),
            F.sum("idle_minutes").alias("idle_minutes"),
            F.avg("idle_pct").alias("mean_idle_pct"),
        )
        .orderBy("hour")
    )


def hourly_extremes(report: DataFrame) -> DataFrame:
    """Hours of highest and lowest mean idle share and of peak mean rate.

    Ties go to the smallest hour. An empty report gives one row of nulls.
    """
    hour = F.col("hour")
    idle = F.col("mean_idle_pct")
    rate = F.col("mean_rate")
    # A null ordering key is skipped by min_by, so hours without a value
    # never win.
    by_idle_desc = F.when(idle.isNotNull(), F.struct(-idle, hour))
    by_idle_asc = F.when(idle.isNotNull(), F.struct(idle, hour))
    by_rate_desc = F.when(rate.isNotNull(), F.struct(-rate, hour))
    return report.agg(
        F.min_by(hour, by_idle_desc).cast("int").alias("max_idle_hour"),
        F.max(idle).alias("max_idle_pct"),
        F.min_by(hour, by_idle_asc).cast("int").alias("min_idle_hour"),
        F.min(idle).alias("min_idle_pct"),
        F.min_by(hour, by_rate_desc).cast("int").alias("peak_util_hour"),
        (F.max(rate) * F.lit(100.0)).alias("peak_util_pct"),
    )


#: Two to this power registers: counts are within about 0.8 percent (one standard error).
SKETCH_BITS = 14


def technician_sketches(hourly: DataFrame) -> DataFrame:
    """One small summary per date and clock hour, to be stored: a sketch of the
    technicians at work, and the exact minutes. Sketches can be merged, so any
    period is answered from them without the work records."""
    return hourly.groupBy("date", "hour", "is_business_hour").agg(
        F.hll_sketch_agg("logon_id", SKETCH_BITS).alias("sketch"), F.sum("work_minutes").alias("total_minutes")
    )


def approx_hourly_technicians(sketches: DataFrame) -> DataFrame:
    """Per date and hour: approximate distinct technicians and exact minutes, from ``technician_sketches``."""
    return sketches.groupBy("date", "hour").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("technicians"), F.sum("total_minutes").alias("total_minutes")
    )


def active_technicians(sketches: DataFrame) -> DataFrame:
    """Approximate distinct technicians per day, week and month, over all hours
    and over business hours alone, from ``technician_sketches``."""
    periods = F.array(*(
        F.struct(F.lit(grain).alias("grain"), period_start(F.col("date"), grain).alias("period")) for grain in GRAINS
    ))
    in_business = F.when(F.col("is_business_hour"), F.col("sketch"))
    return sketches.select(F.inline(periods), "is_business_hour", "sketch").groupBy("grain", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("technicians"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(in_business)), F.lit(0).cast("long")).alias("business_hour_technicians"),
    )


TECHNICIAN_HOUR_COLUMNS = (
    "logon_id", "date", "hour", "slices", "work_minutes", "order_count", "utilization_rate",
    "idle_minutes", "overbooked_minutes",
)


def hourly_technician_utilization(fact: DataFrame, conserve: bool = True) -> DataFrame:
    """Per technician, date and clock hour: the slices of that hour summed
    first, then the rate (capped at 1), idle minutes and minutes beyond 60.

    ``hourly_activity`` rates each slice-hour alone, so two half-hour jobs in
    one hour read as two half-idle hours; here they make one full hour. By
    default every share of a job is kept (``conserve=True``), so the minutes
    of a technician's hours add up to the job's elapsed minutes.
    """
    slices = day_slices(fact).where(F.col("logon_id").isNotNull())
    hours = split_by_hour(slices, conserve)
    summed = hours.groupBy("logon_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("slices"),
        F.sum("work_minutes").alias("work_minutes"),
        F.sum("order_count").alias("order_count"),
    )
    wm = F.col("work_minutes")
    return summed.select(
        "logon_id",
        "date",
        "hour",
        F.col("slices").cast("long").alias("slices"),
        "work_minutes",
        "order_count",
        clip_upper(wm / F.lit(60.0), 1.0).alias("utilization_rate"),
        clip_lower(F.lit(60.0) - wm, 0.0).alias("idle_minutes"),
        clip_lower(wm - F.lit(60.0), 0.0).alias("overbooked_minutes"),
    )
