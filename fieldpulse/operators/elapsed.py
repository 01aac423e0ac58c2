"""Elapsed-time utilization: enroute-to-completed minutes against a
420-minute shift, and the breakdowns built on it.

The daily rate is rounded half to even at four places before anything
downstream (means, bins, quantiles) uses it, as the analyses do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import day_name, first_chars, round_half_even, weekday_index
from fieldpulse.operators.intervals import day_slices
from fieldpulse.operators.utilization import SHIFT_MINUTES

# Right-closed job-count buckets: (upper edge, label). The last is open.
JOB_COUNT_BUCKETS = (
    (3, "1–3"),
    (6, "4–6"),
    (9, "7–9"),
    (12, "10–12"),
    (15, "13–15"),
    (18, "16–18"),
    (None, "19+"),
)

SECTORS = ("E", "G")


def _rate(total, shift_minutes: int):
    return round_half_even(total / F.lit(float(shift_minutes)), 4)


def daily_elapsed_utilization(fact: DataFrame, shift_minutes: int = SHIFT_MINUTES) -> DataFrame:
    """Per technician and date: split elapsed minutes, job slices and rate."""
    slices = day_slices(fact).where(F.col("logon_id").isNotNull())
    daily = slices.groupBy("logon_id", "date").agg(
        F.sum("elapsed_minutes").alias("total_minutes_worked"),
        F.count(F.lit(1)).alias("jobs_count"),
    )
    return daily.withColumn(
        "utilization_rate", _rate(F.col("total_minutes_worked"), shift_minutes)
    ).withColumn("utilization_rate_pct", F.col("utilization_rate") * F.lit(100.0))


def sector_daily_utilization(fact: DataFrame, shift_minutes: int = SHIFT_MINUTES) -> DataFrame:
    """Per technician, date and sector (E or G): clamped elapsed minutes,
    job slices and rate.

    The sector is the upper-cased first character of the job code name as
    stored, so a name with a leading blank belongs to no sector.
    """
    rows = fact.where(F.col("logon_id").isNotNull()).withColumn(
        "sector", F.upper(first_chars("name", 1))
    ).where(F.col("sector").isin(*SECTORS))
    slices = day_slices(rows, clamp_negative_elapsed=True)
    daily = slices.groupBy("logon_id", "date", "sector").agg(
        F.sum("elapsed_minutes").alias("total_minutes_worked"),
        F.count(F.lit(1)).alias("jobs_count"),
    )
    return daily.withColumn("utilization_rate", _rate(F.col("total_minutes_worked"), shift_minutes))


def job_count_bucket(jobs):
    """Bucket order (1..7) of a job count; null for counts below 1."""
    expr = None
    for i, (upper, _label) in enumerate(JOB_COUNT_BUCKETS, start=1):
        cond = jobs <= upper if upper is not None else jobs > JOB_COUNT_BUCKETS[-2][0]
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(jobs >= 1, expr)


def utilization_by_job_count(daily_elapsed: DataFrame) -> DataFrame:
    """Mean daily percent per job-count bucket; all seven buckets appear."""
    spark = daily_elapsed.sparkSession
    buckets = spark.createDataFrame(
        [(i, label) for i, (_u, label) in enumerate(JOB_COUNT_BUCKETS, start=1)],
        "bucket_order int, job_count_range string",
    )
    stats = (
        daily_elapsed.withColumn("bucket_order", job_count_bucket(F.col("jobs_count")))
        .where(F.col("bucket_order").isNotNull())
        .groupBy("bucket_order")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("utilization_rate_pct").alias("mean_utilization_pct"),
        )
    )
    # Both sides have at most seven rows.
    return (
        buckets.join(F.broadcast(stats), "bucket_order", "left")
        .select(
            "bucket_order",
            "job_count_range",
            F.coalesce("days", F.lit(0)).cast("long").alias("days"),
            "mean_utilization_pct",
        )
        .orderBy("bucket_order")
    )


def utilization_by_weekday(daily_elapsed: DataFrame) -> DataFrame:
    """Mean daily percent per weekday present, Monday (0) first."""
    return (
        daily_elapsed.groupBy(weekday_index("date").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("utilization_rate_pct").alias("mean_utilization_pct"),
            F.min("date").alias("_a_date"),
        )
        .select(
            F.col("weekday").cast("int").alias("weekday"),
            day_name("_a_date").alias("day_name"),
            "days",
            "mean_utilization_pct",
        )
        .orderBy("weekday")
    )


QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def approx_utilization_quantiles(daily_elapsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10/p25/p50/p75/p90 of daily percent per weekday.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches after the shuffle, so no group is sorted or gathered whole; the
    rank error is at most ``1 / accuracy`` of the group size.
    """
    qs = F.percentile_approx("utilization_rate_pct", list(QUANTILES), accuracy)
    grouped = daily_elapsed.groupBy(weekday_index("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), qs.alias("q")
    )
    return grouped.select(
        F.col("weekday").cast("int").alias("weekday"),
        "days",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    ).orderBy("weekday")
