"""Overlapping work per technician-day.

Daily utilization adds every job's minutes, so jobs that run at the same
time push a day above 100%. This operator finds those days and measures the
overlap exactly: each job's ``enroute_at``-``completed`` interval is clipped
to every calendar date it touches (half-open, ``[start, end)``), and a sweep
over the clipped slices gives, per technician-day,

* ``jobs``: slices of positive length;
* ``busy_minutes``: their summed length (what daily utilization counts);
* ``covered_minutes``: the length of their union (time with any job open);
* ``overlap_minutes``: time with two or more jobs open;
* ``max_concurrent``: the most jobs open at once.

Only days with ``max_concurrent >= 2`` are returned. Exact copies of a state
record count once; intervals that end before they start, or have no end,
have no slices; back-to-back jobs (one ends as the next starts) do not
overlap.

Scale: the sweep is a running sum of +1/-1 events. Events are first summed
per timestamp (a map-side partial aggregate), then the running sum is split
by minute of the day: a window over at most 1,441 minute rows per
technician-day gives each minute its opening count, and a second window runs
inside each minute. So no technician-day, however busy (a shared crew login
may book a large share of all work), is ordered in one task as a whole, and
no pairs of jobs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OVERLAP_COLUMNS = (
    "logon_id", "date", "jobs", "busy_minutes", "covered_minutes", "overlap_minutes", "max_concurrent",
)

_MICROS_PER_MINUTE = 60_000_000.0


def day_clipped_slices(fact: DataFrame) -> DataFrame:
    """One row per distinct state record and date touched, with the interval
    clipped to that date: ``logon_id, date, slice_start, slice_end``."""
    jobs = fact.where(
        F.col("logon_id").isNotNull() & F.col("enroute_at").isNotNull() & F.col("completed").isNotNull()
    ).select("order_state_id", "logon_id", "enroute_at", "completed").distinct()
    first = F.to_date("enroute_at")
    last = F.to_date("completed")
    dated = jobs.withColumn("date", F.explode(F.when(first <= last, F.sequence(first, last))))
    day_start = F.col("date").cast("timestamp_ntz")
    day_end = F.date_add("date", 1).cast("timestamp_ntz")
    clipped = dated.select(
        "logon_id",
        "date",
        F.greatest("enroute_at", day_start).alias("slice_start"),
        F.least("completed", day_end).alias("slice_end"),
    )
    return clipped.where(F.col("slice_end") > F.col("slice_start"))


def _minute_of_day(ts):
    return (F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), ts) / F.lit(_MICROS_PER_MINUTE)).cast(
        "int"
    )


def sweep_events(fact: DataFrame) -> DataFrame:
    """Net change of open jobs at each distinct time of each technician-day:
    ``logon_id, date, t, net, opened, minute``.

    Each slice gives a +1 event at its start and a -1 event at its end, summed
    per timestamp; ends and starts at the same instant cancel, which is what
    makes back-to-back jobs not overlap. The sweep reads this table twice,
    so a job over large inputs stores it once (a checkpoint) rather than
    building the fact for each read.
    """
    slices = day_clipped_slices(fact)
    events = slices.select(
        "logon_id",
        "date",
        F.inline(F.array(
            F.struct(F.col("slice_start").alias("t"), F.lit(1).alias("delta")),
            F.struct(F.col("slice_end").alias("t"), F.lit(-1).alias("delta")),
        )),
    )
    return (
        events.groupBy("logon_id", "date", "t")
        .agg(
            F.sum("delta").alias("net"),
            F.sum(F.when(F.col("delta") == 1, 1).otherwise(0)).alias("opened"),
        )
        .withColumn("minute", _minute_of_day(F.col("t")))
    )


def technician_day_overlap(fact: DataFrame) -> DataFrame:
    """Technician-days with overlapping jobs and how much they overlap."""
    return overlap_from_events(sweep_events(fact))


def overlap_from_events(events: DataFrame) -> DataFrame:
    """The sweep over ``sweep_events`` rows: technician-days with overlap."""
    day = ["logon_id", "date"]
    minutes = events.groupBy(*day, "minute").agg(F.sum("net").alias("minute_net"), F.min("t").alias("minute_first"))
    by_minute = Window.partitionBy(*day).orderBy("minute")
    minutes = minutes.select(
        *day,
        "minute",
        F.coalesce(
            F.sum("minute_net").over(by_minute.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("open_before"),
        F.lead("minute_first").over(by_minute).alias("next_minute_first"),
    )
    within = Window.partitionBy(*day, "minute").orderBy("t")
    segments = events.join(minutes, [*day, "minute"], "inner").select(
        *day,
        "opened",
        (F.col("open_before") + F.sum("net").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("open"),
        F.coalesce(F.lead("t").over(within), F.col("next_minute_first")).alias("next_t"),
        "t",
    )
    length = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("t"), F.col("next_t")), F.lit(0)) / F.lit(
        _MICROS_PER_MINUTE
    )
    open_jobs = F.col("open")
    daily = segments.groupBy(*day).agg(
        F.sum("opened").cast("long").alias("jobs"),
        F.sum(length * open_jobs).alias("busy_minutes"),
        F.sum(F.when(open_jobs >= 1, length).otherwise(F.lit(0.0))).alias("covered_minutes"),
        F.sum(F.when(open_jobs >= 2, length).otherwise(F.lit(0.0))).alias("overlap_minutes"),
        F.max(open_jobs).cast("int").alias("max_concurrent"),
    )
    return daily.where(F.col("max_concurrent") >= 2).select(*OVERLAP_COLUMNS)
