"""Order volume: counts per day, week and month per job code, and the
top-N trend requests answered from them.

The counts of all three grains come from one scan and one shuffle of the
orders. A trend request is then a
filter, a top-N, a broadcast semi-join of at most N descriptions and a small
aggregate over the pre-aggregated counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.columns import ratio_or_zero
from fieldpulse.functions.sizing import broadcast_if_small

GRAINS = ("day", "week", "month")

ORDER_JOB_CODE_COLUMNS = (
    "order_id", "order_num", "job_code", "priority", "eligible", "expires", "dispatch_area",
    "slr_zip", "slr_city", "timestamp", "update_stamp", "job_code_id", "name",
    "core_description", "typical_duration", "timestamp_job",
)


def orders_with_job_code(work_order: DataFrame, job_code: DataFrame) -> DataFrame:
    """Every order with its job code's columns; unknown codes give nulls.

    ``job_code.timestamp`` is renamed ``timestamp_job`` to keep both.
    """
    codes = broadcast_if_small(job_code.withColumnRenamed("timestamp", "timestamp_job"))
    joined = work_order.join(codes, work_order.job_code == codes.job_code_id, "left")
    return joined.select(*ORDER_JOB_CODE_COLUMNS)


def volume_orders(orders: DataFrame, *carry: str) -> DataFrame:
    """Orders with an eligible time, a known job code and a description,
    with their calendar ``date`` and the columns in ``carry``."""
    return (
        orders.where(
            F.col("eligible").isNotNull()
            & F.col("job_code_id").isNotNull()
            & F.col("core_description").isNotNull()
        )
        .select("job_code_id", "core_description", F.to_date("eligible").alias("date"), *carry)
    )


def period_start(date_col, grain: str):
    """Start of the period containing the date: the date, its Monday, or the
    first of its month."""
    if grain == "day":
        return date_col
    if grain == "week":
        return F.trunc(date_col, "week")
    if grain == "month":
        return F.trunc(date_col, "month")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per date, job code id and description."""
    return (
        volume_orders(orders)
        .groupBy(F.col("date").alias("period"), "job_code_id", "core_description")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def roll_up(day_counts: DataFrame, grain: str) -> DataFrame:
    """Day counts summed to a coarser grain."""
    if grain == "day":
        return day_counts
    return day_counts.groupBy(
        period_start(F.col("period"), grain).alias("period"), "job_code_id", "core_description"
    ).agg(F.sum("order_count").cast("long").alias("order_count"))


def order_volume_counts(orders: DataFrame) -> DataFrame:
    """Counts for all three grains as one table with a ``grain`` column.

    Each order emits its day, week and month key and one grouped count runs
    over them, so the order table is scanned and shuffled once; the partial
    count before the shuffle folds the three keys per order back down to
    one row per task and key.
    """
    keyed = volume_orders(orders).select(
        "job_code_id",
        "core_description",
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("grain"), period_start(F.col("date"), g).alias("period"))
            for g in GRAINS
        ])).alias("k"),
    )
    return keyed.groupBy("k.grain", "k.period", "job_code_id", "core_description").agg(
        F.count(F.lit(1)).alias("order_count")
    ).select("grain", "period", "job_code_id", "core_description", "order_count")


def _as_date(d):
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d)[:10])


def check_range(start, end):
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        raise ValueError("a volume request needs a start and an end date")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end


def _in_range(counts: DataFrame, grain: str, start, end) -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    rows = counts
    if "grain" in counts.columns:
        rows = rows.where(F.col("grain") == grain)
    return rows.where(F.col("period").between(F.lit(start), F.lit(end)))


def top_job_types(counts: DataFrame, grain: str, start, end, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with most orders over ``[start, end]``, ranked.

    A period is in range when its start lies in the range. Codes sharing a
    description merge; ties go to the description that sorts first.
    """
    start, end = check_range(start, end)
    totals = (
        _in_range(counts, grain, start, end)
        .groupBy("core_description")
        .agg(F.sum("order_count").cast("long").alias("order_count"))
    )
    top = totals.orderBy(F.desc("order_count"), F.asc("core_description")).limit(n)
    w = Window.orderBy(F.desc("order_count"), F.asc("core_description"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "core_description", "order_count"
    )


def volume_trend(counts: DataFrame, grain: str, start, end, n: int = 10) -> DataFrame:
    """Orders per period of the ``n`` busiest descriptions of the range."""
    start, end = check_range(start, end)
    rows = _in_range(counts, grain, start, end)
    # The kept descriptions are at most n rows, a proven bound for broadcast.
    top = F.broadcast(top_job_types(counts, grain, start, end, n).select("core_description"))
    return (
        rows.join(top, "core_description", "left_semi")
        .groupBy("period", "core_description")
        .agg(F.sum("order_count").cast("long").alias("order_count"))
        .orderBy("period", "core_description")
    )


def volume_summary(trend: DataFrame, grain: str, start, end) -> DataFrame:
    """Periods covered, total orders and orders per period of a trend result.

    Daily requests divide by the calendar days requested; weekly and monthly
    ones by the periods present in the result.
    """
    start, end = check_range(start, end)
    total = F.coalesce(F.sum("order_count"), F.lit(0)).cast("long")
    if grain == "day":
        periods = F.lit((end - start).days + 1).cast("long")
    else:
        periods = F.count_distinct("period").cast("long")
    return trend.agg(total.alias("total_orders"), periods.alias("periods")).select(
        F.lit(grain).alias("grain"),
        "periods",
        "total_orders",
        ratio_or_zero(F.col("total_orders").cast("double"), F.col("periods")).alias("orders_per_period"),
    )


def date_bounds(orders: DataFrame) -> DataFrame:
    """First and last calendar date of the cleaned volume orders (one row)."""
    cleaned = volume_orders(orders)
    return cleaned.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
