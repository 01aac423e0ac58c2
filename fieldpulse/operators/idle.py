"""Idle gaps: stretches of a technician's day between two jobs with no work open.

The jobs' intervals are swept in order of their start with the latest end so
far; a start after that end closes a gap. The sweep runs within each clock hour,
and the latest end of all earlier hours is carried in, so a job open since the
day before still counts and a login that books a large share of all work is not
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_COLUMNS = ("logon_id", "gap_start", "gap_end", "idle_minutes")


def work_starts(fact: DataFrame) -> DataFrame:
    """Each time at which a technician starts work, the latest end of the jobs
    started then, and the clock hour: ``logon_id, start, end, hour``.

    Jobs that end no later than they start are left out, and so are jobs closed
    before they were completed, whose completion is a typing error.
    """
    mistyped = F.coalesce(F.col("closed") < F.col("completed"), F.lit(False))
    jobs = fact.where(F.col("logon_id").isNotNull() & (F.col("enroute_at") < F.col("completed")) & ~mistyped)
    return (
        jobs.groupBy("logon_id", F.col("enroute_at").alias("start"))
        .agg(F.max("completed").alias("end"))
        .withColumn("hour", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start")))
    )


def idle_gaps(starts: DataFrame) -> DataFrame:
    """One row per gap (``GAP_COLUMNS``) with both ends on one date.

    ``starts`` comes from ``work_starts`` and is read twice. Time before a day's
    first job and after its last is no gap.
    """
    hours = starts.groupBy("logon_id", "hour").agg(F.max("end").alias("hour_end"))
    before = Window.partitionBy("logon_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("logon_id", "hour", F.max("hour_end").over(before).alias("carried"))
    within = Window.partitionBy("logon_id", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    swept = starts.join(carried, ["logon_id", "hour"]).select(
        "logon_id", "start", F.greatest("carried", F.max("end").over(within)).alias("last_end")
    )
    idle = (F.col("last_end") < F.col("start")) & (F.to_date("last_end") == F.to_date("start"))
    return swept.where(idle).select(
        "logon_id",
        F.col("last_end").alias("gap_start"),
        F.col("start").alias("gap_end"),
        (F.timestamp_diff("MICROSECOND", F.col("last_end"), F.col("start")) / F.lit(60_000_000.0)).alias("idle_minutes"),
    )
