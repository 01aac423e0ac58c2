"""Distributions: equal-width histograms and a Gaussian kernel density.

The value range is a one-row global aggregate, read back as two numbers;
binning is then a per-row expression followed by a grouped count, so no
value is ever gathered in one place. Bin ``i`` of ``bins`` covers
``[lo + (i-1)w, lo + iw)`` with ``w = (hi - lo) / bins``; the maximum falls
in the last bin, and a constant input puts everything in bin 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value_range(values: DataFrame, col: str, *extra: Column):
    """``lo, hi`` of ``col`` (and any ``extra`` aggregates) in one pass."""
    row = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), *extra).first()
    return tuple(row)


def bin_index(value: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``value``, consistent with the bin edges ``lo + k*w``.

    The first guess ``floor((v - lo) / w) + 1`` is corrected by one in either
    direction when floating-point rounding puts it across an edge, so a value
    lies in bin ``i`` exactly when ``lo + (i-1)w <= v < lo + iw``.
    """
    if hi == lo:
        return F.lit(1)
    w = (hi - lo) / bins
    guess = F.floor((value - F.lit(lo)) / F.lit(w)) + 1
    start = F.lit(lo) + (guess - 1) * F.lit(w)
    end = F.lit(lo) + guess * F.lit(w)
    fixed = F.when(value < start, guess - 1).when(value >= end, guess + 1).otherwise(guess)
    return F.greatest(F.lit(1), F.least(F.lit(bins), fixed)).cast("int")


def _bin_table(spark, lo: float, hi: float, bins: int) -> DataFrame:
    w = (hi - lo) / bins
    rows = [(i, lo + (i - 1) * w, lo + i * w) for i in range(1, bins + 1)]
    if hi == lo:
        rows = [(i, lo, lo) for i in range(1, bins + 1)]
    return spark.createDataFrame(rows, "bin int, bin_start double, bin_end double")


def equal_width_histogram(
    values: DataFrame, col: str, bins: int, count_name: str = "count", value_range=None
) -> DataFrame:
    """Rows per bin over non-null ``col``; all ``bins`` bins appear.

    No values gives no rows. ``value_range`` may pass ``(lo, hi)`` when the
    caller has already computed it.
    """
    present = values.where(F.col(col).isNotNull())
    lo, hi = value_range if value_range is not None else _value_range(present, col)
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], f"bin int, bin_start double, bin_end double, {count_name} bigint")
    lo, hi = float(lo), float(hi)
    counts = present.groupBy(bin_index(F.col(col), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    # The bin table has ``bins`` rows and the counts at most as many.
    return (
        _bin_table(spark, lo, hi, bins)
        .join(F.broadcast(counts), "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name))
        .orderBy("bin")
    )


def technician_histogram(utilization: DataFrame, bins: int = 20) -> DataFrame:
    """Technicians per equal-width bin of ``utilization_pct``."""
    return equal_width_histogram(utilization, "utilization_pct", bins, "technicians")


def daily_distribution(daily_elapsed: DataFrame, bins: int = 100, target: float = 1.0) -> DataFrame:
    """Technician-days per bin of the daily rate, with the mean rate and target.

    The range and the mean come from one aggregate.
    """
    present = daily_elapsed.where(F.col("utilization_rate").isNotNull())
    lo, hi, mean = _value_range(present, "utilization_rate", F.avg("utilization_rate"))
    hist = equal_width_histogram(present, "utilization_rate", bins, "days", (lo, hi))
    return hist.select(
        "bin", "bin_start", "bin_end", "days",
        F.lit(mean).cast("double").alias("mean_rate"),
        F.lit(float(target)).alias("target"),
    )


def sector_histogram(sector_daily: DataFrame, bins: int = 50) -> DataFrame:
    """Per sector, share of technician-days in each of ``bins`` shared bins."""
    present = sector_daily.where(F.col("utilization_rate").isNotNull())
    lo, hi = _value_range(present, "utilization_rate")
    spark = sector_daily.sparkSession
    schema = "sector string, bin int, bin_start double, bin_end double, days bigint, percent double"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    counts = present.groupBy(
        "sector", bin_index(F.col("utilization_rate"), lo, hi, bins).alias("bin")
    ).agg(F.count(F.lit(1)).alias("days"))
    # Every sector present gets every bin: one row per sector is expanded
    # to its bins, then the bin edges (``bins`` rows) are attached.
    grid = (
        counts.select("sector").distinct()
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(F.broadcast(_bin_table(spark, lo, hi, bins)), "bin")
    )
    filled = grid.join(counts, ["sector", "bin"], "left").withColumn(
        "days", F.coalesce("days", F.lit(0)).cast("long")
    )
    # One total per sector; adaptive execution broadcasts it from its
    # measured size.
    totals = counts.groupBy("sector").agg(F.sum("days").alias("_total"))
    return (
        filled.join(totals, "sector")
        .select(
            "sector", "bin", "bin_start", "bin_end", "days",
            (F.col("days") / F.col("_total") * F.lit(100.0)).alias("percent"),
        )
        .orderBy("sector", "bin")
    )


def kernel_density(values: DataFrame, value_col: str, group_col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced x values.

    Bandwidth ``h = stddev_samp * n^(-1/5)``; the grid runs from
    ``min - 3h`` to ``max + 3h``. Values are first counted per distinct
    value, then each distinct value adds its weighted kernel to every grid
    point, and the contributions are summed per group and point. The work
    is (distinct values x points), spread over all tasks, with no pairwise
    join. Groups with fewer than two values or zero spread give no rows.
    """
    present = values.where(F.col(value_col).isNotNull() & F.col(group_col).isNotNull())
    params = present.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(value_col).alias("sd"),
        F.min(value_col).alias("lo"),
        F.max(value_col).alias("hi"),
    )
    params = params.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    params = params.where((F.col("n") >= 2) & (F.col("h") > 0))
    params = params.withColumns({
        "x0": F.col("lo") - F.lit(3.0) * F.col("h"),
        "step": (F.col("hi") - F.col("lo") + F.lit(6.0) * F.col("h")) / F.lit(float(points - 1)),
    })
    weights = present.groupBy(group_col, F.col(value_col).alias("v")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    # One parameter row per group. The parameters are an aggregate, so
    # adaptive execution knows their exact size once that stage has run and
    # broadcasts them when small; an unbounded number of groups stays a
    # shuffle join.
    spread = weights.join(params, group_col).withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    x = F.col("x0") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    contrib = spread.select(
        group_col, F.col("point").cast("int").alias("point"), x.alias("x"),
        (F.col("weight") * kernel / (F.col("n") * F.col("h"))).alias("c"),
    )
    return (
        contrib.groupBy(group_col, "point")
        .agg(F.first("x").alias("x"), F.sum("c").alias("density"))
        .orderBy(group_col, "point")
    )


def sector_density(sector_daily: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density of the daily rate per sector."""
    return kernel_density(sector_daily, "utilization_rate", "sector", points).select(
        "sector", "point", "x", "density"
    )
