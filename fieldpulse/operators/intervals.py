"""Work intervals: durations from lifecycle stamps and the split over days.

A job's interval runs from ``enroute_at`` to ``completed`` and is divided at
``onsite_at`` into travel and on-site legs. Multi-day work is split by the
calendar dates it touches, each date getting an equal share, however long
the span (a mistyped year yields many dates, which ``explode`` streams
without holding them in memory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import clip_lower, seconds_between

DURATION_COLUMNS = ("travel_seconds", "site_seconds", "elapsed_minutes")


def with_work_durations(fact: DataFrame) -> DataFrame:
    """Add travel and site seconds and elapsed minutes; nulls and negatives kept."""
    return fact.withColumns({
        "travel_seconds": seconds_between("enroute_at", "onsite_at"),
        "site_seconds": seconds_between("onsite_at", "completed"),
        "elapsed_minutes": seconds_between("enroute_at", "completed") / F.lit(60.0),
    })


def work_durations(fact: DataFrame) -> DataFrame:
    """One row per fact row with its three durations."""
    return with_work_durations(fact).select(
        "order_state_id", "order_id", "logon_id", "enroute_at", "onsite_at", "completed",
        *DURATION_COLUMNS,
    )


def split_over_days(
    rows: DataFrame,
    measures,
    start: str = "enroute_at",
    end: str = "completed",
) -> DataFrame:
    """One row per calendar date the interval touches, measures divided equally.

    Rows with a null end or an end date before the start date give no rows.
    Adds ``date`` and ``days`` (the number of dates touched); every column in
    ``measures`` becomes ``measure / days``; other columns are carried.
    """
    first = F.to_date(start)
    last = F.to_date(end)
    span = F.when(first <= last, F.sequence(first, last))
    exploded = rows.withColumn("days", (F.datediff(last, first) + 1).cast("int")).withColumn(
        "date", F.explode(span)
    )
    return exploded.withColumns({m: F.col(m) / F.col("days") for m in measures})


SLICE_MEASURES = ("travel_seconds", "site_seconds", "travel_reported", "site_reported", "elapsed_minutes")

SLICE_COLUMNS = (
    "order_state_id", "order_id", "logon_id", "date", "days", *SLICE_MEASURES,
)


def day_slices(fact: DataFrame, clamp_negative_elapsed: bool = False) -> DataFrame:
    """Fact rows split over dates, keeping every fact column.

    With ``clamp_negative_elapsed`` a negative elapsed time becomes 0 before
    the split (the slice still counts as a job).
    """
    rows = with_work_durations(fact)
    if clamp_negative_elapsed:
        rows = rows.withColumn("elapsed_minutes", clip_lower("elapsed_minutes", 0.0))
    return split_over_days(rows, SLICE_MEASURES)


def work_day_slices(fact: DataFrame) -> DataFrame:
    """Per fact row and date touched, each measure divided by the dates touched."""
    return day_slices(fact).select(*SLICE_COLUMNS)
