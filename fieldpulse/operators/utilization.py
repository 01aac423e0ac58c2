"""Utilization: the share of a shift spent travelling and on site.

There are four definitions in use and they give different numbers, so all
four are kept:

* timestamp legs split over the dates touched (``technician_utilization``);
* reported seconds split over the dates touched (``zip_utilization``);
* reported seconds booked whole to the eligible date
  (``technician_utilization_reported``, ``dispatch_area_utilization`` and the
  rankings);
* elapsed enroute-to-completed minutes split over dates
  (``daily_elapsed_utilization`` and everything built on it).

Daily utilization is uncapped, overlapping jobs both count, a day whose
components are all null counts as 0, and means are unweighted over the days
that have a row. All of these are grouped aggregates, which Spark runs as a
partial aggregate before the shuffle, so a technician with a third of all
rows costs no more than a partial sum per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.columns import order_free_mean, round_half_even
from fieldpulse.operators.intervals import day_slices, split_over_days, with_work_durations

SHIFT_HOURS = 7
SHIFT_SECONDS = SHIFT_HOURS * 3600
SHIFT_MINUTES = SHIFT_HOURS * 60


def _sum_or_zero(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def daily_totals(
    slices: DataFrame,
    keys,
    travel: str = "travel_seconds",
    site: str = "site_seconds",
    shift_seconds: int = SHIFT_SECONDS,
) -> DataFrame:
    """Per ``keys``: travel, site and worked seconds and the share of a shift.

    Rows with a null key are dropped first. Each component sum skips nulls
    and is 0 when all are null.
    """
    keys = list(keys)
    present = slices.where(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        present = present.where(F.col(k).isNotNull())
    daily = present.groupBy(*keys).agg(
        _sum_or_zero(travel).alias("travel_seconds"),
        _sum_or_zero(site).alias("site_seconds"),
    )
    worked = F.col("travel_seconds") + F.col("site_seconds")
    return daily.withColumns({
        "worked_seconds": worked,
        "daily_utilization_ratio": worked / F.lit(float(shift_seconds)),
    }).withColumn("utilization_pct", F.col("daily_utilization_ratio") * F.lit(100.0))


def daily_utilization(fact: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Per technician and date, timestamp-leg seconds split over dates touched."""
    return daily_totals(day_slices(fact), ["logon_id", "date"], shift_seconds=shift_seconds).select(
        "logon_id", "date", "travel_seconds", "site_seconds", "worked_seconds",
        "daily_utilization_ratio", "utilization_pct",
    )


def mean_daily_ratio(daily: DataFrame, keys) -> DataFrame:
    """Unweighted mean of daily ratios per ``keys`` and its percentage."""
    return daily.groupBy(*keys).agg(
        F.avg("daily_utilization_ratio").alias("daily_utilization_ratio")
    ).withColumn("utilization_pct", F.col("daily_utilization_ratio") * F.lit(100.0))


def technician_utilization(fact: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Mean daily share of a shift per technician, from timestamp legs."""
    return mean_daily_ratio(daily_utilization(fact, shift_seconds), ["logon_id"])


def _eligible_daily(fact: DataFrame, keys, shift_seconds: int) -> DataFrame:
    rows = fact.where(F.col("eligible").isNotNull()).withColumn("date", F.to_date("eligible"))
    return daily_totals(
        rows, [*keys, "date"], travel="travel_reported", site="site_reported",
        shift_seconds=shift_seconds,
    )


def technician_utilization_reported(fact: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Mean daily share per technician from reported seconds on the eligible date."""
    return mean_daily_ratio(_eligible_daily(fact, ["logon_id"], shift_seconds), ["logon_id"])


def dispatch_area_utilization(fact: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Mean daily share per dispatch area (reported seconds on the eligible date),
    highest first, ties by area."""
    daily = _eligible_daily(fact, ["logon_id", "dispatch_area"], shift_seconds)
    return (
        daily.groupBy("dispatch_area")
        .agg(F.avg("daily_utilization_ratio").alias("daily_utilization_ratio"))
        .withColumn("avg_utilization_pct", F.col("daily_utilization_ratio") * F.lit(100.0))
        .orderBy(F.desc("avg_utilization_pct"), F.asc("dispatch_area"))
    )


def zip_utilization(
    fact: DataFrame, complete_rows_only: bool = False, shift_seconds: int = SHIFT_SECONDS
) -> DataFrame:
    """Per five-character ZIP prefix: mean daily percent (2 places), total
    worked seconds and the number of technician-day-ZIP groups.

    Reported seconds are split over the dates touched. With
    ``complete_rows_only`` a slice adds ``travel + site`` only when both are
    reported, so a row missing either adds nothing but still creates its group.
    ``total_jobs`` counts technician-day-ZIP groups, not jobs.
    """
    rows = fact.where(F.col("slr_zip").isNotNull()).withColumn(
        "zip5", F.substring("slr_zip", 1, 5)
    )
    slices = split_over_days(rows, ["travel_reported", "site_reported"]).where(
        F.col("logon_id").isNotNull()
    )
    keys = ["logon_id", "date", "zip5"]
    if complete_rows_only:
        daily = slices.groupBy(*keys).agg(
            _sum_or_zero(F.col("travel_reported") + F.col("site_reported")).alias("worked")
        )
    else:
        daily = slices.groupBy(*keys).agg(
            (_sum_or_zero("travel_reported") + _sum_or_zero("site_reported")).alias("worked")
        )
    daily = daily.withColumn("pct", F.col("worked") / F.lit(float(shift_seconds)) * F.lit(100.0))
    return daily.groupBy("zip5").agg(
        # Summed exactly, so a mean at a rounding tie rounds the same way
        # however the rows are partitioned.
        round_half_even(order_free_mean("pct"), 2).alias("daily_util_pct"),
        F.sum("worked").alias("total_worked"),
        F.count(F.lit(1)).alias("total_jobs"),
    )


def jobs_per_technician(fact: DataFrame) -> DataFrame:
    """Fact rows per technician, unfinished and repeated rows included."""
    return (
        fact.where(F.col("logon_id").isNotNull())
        .groupBy("logon_id")
        .agg(F.count(F.lit(1)).alias("total_jobs"))
    )


def technician_workload(reported: DataFrame, jobs: DataFrame) -> DataFrame:
    """Reported-seconds utilization next to the job total, for logons in both."""
    return reported.join(jobs, "logon_id", "inner").select(
        "logon_id", "utilization_pct", "total_jobs"
    )


def technician_workload_from_fact(fact: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """``technician_workload`` of ``technician_utilization_reported`` and
    ``jobs_per_technician`` in one pass over the fact.

    Rows are summed per technician and eligible date, rows without an
    eligible date kept as their own group: the job total adds up every
    group, and the utilization averages the dated ones only. So the fact is
    built and shuffled once instead of once per side.
    """
    rows = fact.where(F.col("logon_id").isNotNull()).select(
        "logon_id", F.to_date("eligible").alias("date"), "travel_reported", "site_reported"
    )
    per_day = rows.groupBy("logon_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        (_sum_or_zero("travel_reported") + _sum_or_zero("site_reported")).alias("worked"),
    )
    ratio = F.when(F.col("date").isNotNull(), F.col("worked") / F.lit(float(shift_seconds)))
    per_tech = per_day.groupBy("logon_id").agg(
        F.avg(ratio).alias("daily_utilization_ratio"),
        F.sum("rows").cast("long").alias("total_jobs"),
    )
    # As the inner join of the two sides: only technicians with a dated day.
    return per_tech.where(F.col("daily_utilization_ratio").isNotNull()).select(
        "logon_id",
        (F.col("daily_utilization_ratio") * F.lit(100.0)).alias("utilization_pct"),
        "total_jobs",
    )


def utilization_vs_jobs(workload: DataFrame) -> DataFrame:
    """Technicians at or under full utilization, with their job totals."""
    return workload.where(F.col("utilization_pct") <= 100.0)


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best ``n``),
    so only ``n`` rows per task reach the final step.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def lowest_utilization(reported: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` technicians with the lowest reported-seconds utilization."""
    ranked = _ranked(reported, [F.asc("utilization_pct"), F.asc("logon_id")], n)
    return ranked.select("rank", "logon_id", "daily_utilization_ratio", "utilization_pct")


def busiest_technicians(workload: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` technicians with the most jobs, with their utilization."""
    ranked = _ranked(workload, [F.desc("total_jobs"), F.asc("logon_id")], n)
    return ranked.select("rank", "logon_id", "total_jobs", "utilization_pct")


def utilization_definitions_compare(fact: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Per technician, utilization percent under each of the four definitions.

    One pass over the fact: every row is exploded into its day slices (each
    measure divided by the dates touched) plus one booking of its reported
    seconds whole on the eligible date, tagged by kind. One aggregate per
    technician, kind and date, then one per technician, gives all four
    measures, so the fact is built and shuffled once. A measure with no days
    for a technician is null; a technician with neither kind of day is left
    out.
    """
    rows = with_work_durations(fact).where(F.col("logon_id").isNotNull())
    split = F.col("kind") == F.lit("split")
    first = F.to_date("enroute_at")
    last = F.to_date("completed")
    dates = F.when(split, F.when(first <= last, F.sequence(first, last))).otherwise(
        F.array(F.to_date("eligible"))
    )
    days = F.when(split, F.datediff(last, first) + 1).otherwise(F.lit(1)).cast("double")
    booked = (
        rows.withColumn("kind", F.explode(F.array(F.lit("split"), F.lit("eligible"))))
        .withColumn("days", days)
        .withColumn("date", F.explode(dates))
    )
    per_day = booked.where(F.col("date").isNotNull()).groupBy("logon_id", "kind", "date").agg(
        _sum_or_zero(F.col("travel_seconds") / F.col("days")).alias("t_ts"),
        _sum_or_zero(F.col("site_seconds") / F.col("days")).alias("s_ts"),
        _sum_or_zero(F.col("travel_reported") / F.col("days")).alias("t_rep"),
        _sum_or_zero(F.col("site_reported") / F.col("days")).alias("s_rep"),
        F.sum(F.col("elapsed_minutes") / F.col("days")).alias("minutes"),
    )
    shift = F.lit(float(shift_seconds))
    per_tech = per_day.groupBy("logon_id").agg(
        F.avg(F.when(split, (F.col("t_ts") + F.col("s_ts")) / shift)).alias("ts_ratio"),
        F.avg(F.when(split, (F.col("t_rep") + F.col("s_rep")) / shift)).alias("rep_ratio"),
        F.avg(F.when(
            split, round_half_even(F.col("minutes") / F.lit(shift_seconds / 60.0), 4) * F.lit(100.0)
        )).alias("elapsed_split_pct"),
        F.avg(F.when(~split, (F.col("t_rep") + F.col("s_rep")) / shift)).alias("eligible_ratio"),
    )
    return per_tech.where(F.col("ts_ratio").isNotNull() | F.col("eligible_ratio").isNotNull()).select(
        "logon_id",
        (F.col("ts_ratio") * F.lit(100.0)).alias("timestamp_split_pct"),
        (F.col("rep_ratio") * F.lit(100.0)).alias("reported_split_pct"),
        (F.col("eligible_ratio") * F.lit(100.0)).alias("reported_eligible_pct"),
        "elapsed_split_pct",
    )
