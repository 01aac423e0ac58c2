"""Weekly order-volume forecast for the busiest job types.

Order volume is weekday-heavy and seasonal, so a week is best predicted from
the same week of earlier years, adjusted for the current level:

* the series of each of the ``n`` busiest descriptions is completed with
  zero weeks between its own first week and the last week of the data;
* ``base(h)`` is the mean of the weeks exactly 52, 104, ... weeks before the
  target week ``h`` (up to ``seasons`` years back);
* ``scale`` is the orders of the last 13 weeks over the mean orders of the
  same 13 weeks in those earlier years;
* the forecast is ``base(h) * scale``. With less than a year of history the
  forecast is the mean of the last four weeks (``method`` says which).

The band is the forecast plus or minus 1.96 standard deviations of the last
13 weeks. Everything is a join or aggregate over (descriptions x weeks) rows,
so the cost does not grow with the order volume. A hold-out on the last
weeks of the data showed this beating both a straight-line trend and
repeating the last week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_WEEKS = 13
RECENT_WEEKS = 4

FORECAST_SCHEMA = (
    "core_description string, week date, week_ahead int, forecast double, lower double, upper double, "
    "method string"
)


def weekly_series(weekly_counts: DataFrame, n: int) -> DataFrame:
    """``core_description, period, t, orders`` for the ``n`` busiest
    descriptions, zero-filled; ``t`` is 0 for the last week and negative before."""
    per_desc = weekly_counts.groupBy("period", "core_description").agg(F.sum("order_count").alias("orders"))
    top = (
        per_desc.groupBy("core_description")
        .agg(F.sum("orders").alias("total"), F.min("period").alias("first"))
        .orderBy(F.desc("total"), F.asc("core_description")).limit(n)
    )
    last = per_desc.agg(F.max("period")).first()[0]
    if last is None:
        return None
    # At most n descriptions, each expanded from its own first week to the
    # last week of the data.
    grid = F.broadcast(top.select("core_description", "first")).select(
        "core_description",
        F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("period"),
    )
    return grid.join(per_desc, ["period", "core_description"], "left").select(
        "core_description", "period",
        (F.datediff("period", F.lit(last)) / F.lit(7)).cast("int").alias("t"),
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
    ), last


def weekly_forecast(
    weekly_counts: DataFrame, n: int = 5, horizon: int = 8, seasons: int = 2
) -> DataFrame:
    """``weekly_counts``: ``period`` (a Monday), ``core_description``,
    ``order_count``. Returns ``FORECAST_SCHEMA`` rows, ``horizon`` per description."""
    spark = weekly_counts.sparkSession
    built = weekly_series(weekly_counts, n)
    if built is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    series, last = built
    first_t = series.groupBy("core_description").agg(F.min("t").alias("t0"))
    targets = first_t.select(
        "core_description", "t0",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("week_ahead"),
    ).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(seasons))))
    lookback = targets.withColumn("t", F.col("week_ahead") - F.lit(52) * F.col("k")).where(F.col("t") >= F.col("t0"))
    base = lookback.join(series.select("core_description", "t", "orders"), ["core_description", "t"]).groupBy(
        "core_description", "week_ahead"
    ).agg(F.avg("orders").alias("base"))
    # Level: the last 13 weeks against the same 13 weeks of earlier years
    # (only years whose 13 weeks lie fully inside the history).
    level_rows = series.withColumn("k", F.lit(0)).where(F.col("t") > -LEVEL_WEEKS)
    for k in range(1, seasons + 1):
        level_rows = level_rows.unionByName(
            series.where((F.col("t") <= -52 * k) & (F.col("t") > -52 * k - LEVEL_WEEKS)).withColumn("k", F.lit(k))
        )
    sums = level_rows.groupBy("core_description", "k").agg(
        F.sum("orders").alias("s"), F.count(F.lit(1)).alias("w")
    ).where(F.col("w") == LEVEL_WEEKS)
    level = sums.groupBy("core_description").agg(
        F.max(F.when(F.col("k") == 0, F.col("s"))).alias("recent"),
        F.avg(F.when(F.col("k") > 0, F.col("s"))).alias("prior"),
    )
    stats = series.groupBy("core_description").agg(
        F.avg(F.when(F.col("t") > -RECENT_WEEKS, F.col("orders"))).alias("recent_mean"),
        F.stddev_samp(F.when(F.col("t") > -LEVEL_WEEKS, F.col("orders"))).alias("spread"),
    )
    scale = F.when(F.col("prior") > 0, F.col("recent") / F.col("prior")).otherwise(F.lit(1.0))
    seasonal = F.col("base").isNotNull()
    point = F.when(seasonal, F.col("base") * scale).otherwise(F.col("recent_mean"))
    band = F.lit(1.96) * F.coalesce(F.col("spread"), F.lit(0.0))
    rows = (
        targets.select("core_description", "week_ahead").distinct()
        .join(base, ["core_description", "week_ahead"], "left")
        .join(level, "core_description", "left")
        .join(stats, "core_description", "left")
    )
    return rows.select(
        "core_description",
        F.date_add(F.lit(last), F.col("week_ahead") * 7).alias("week"),
        F.col("week_ahead").cast("int"),
        point.alias("forecast"),
        F.greatest(point - band, F.lit(0.0)).alias("lower"),
        (point + band).alias("upper"),
        F.when(seasonal, F.lit("seasonal")).otherwise(F.lit("recent_mean")).alias("method"),
    ).orderBy("core_description", "week_ahead")


def backtest(weekly_counts: DataFrame, holdout_weeks: int = 8, n: int = 5, seasons: int = 2) -> DataFrame:
    """Forecast the last ``holdout_weeks`` weeks from the weeks before them and
    compare with what happened: mean absolute error per description for the
    forecast and for repeating the last training week."""
    series_all = weekly_series(weekly_counts, n)
    if series_all is None:
        raise ValueError("no weekly counts")
    series, _last = series_all
    train_counts = weekly_counts.join(
        series.where(F.col("t") <= -holdout_weeks).select("period").distinct(), "period", "left_semi"
    )
    pred = weekly_forecast(train_counts, n=n, horizon=holdout_weeks, seasons=seasons)
    actual = series.where(F.col("t") > -holdout_weeks).select(
        "core_description", F.col("period").alias("week"), F.col("orders").alias("actual")
    )
    naive = series.where(F.col("t") == -holdout_weeks).select("core_description", F.col("orders").alias("naive"))
    scored = pred.join(actual, ["core_description", "week"], "left").join(naive, "core_description", "left")
    return scored.groupBy("core_description").agg(
        F.avg(F.abs(F.col("forecast") - F.coalesce("actual", F.lit(0.0)))).alias("mae_forecast"),
        F.avg(F.abs(F.col("naive") - F.coalesce("actual", F.lit(0.0)))).alias("mae_naive"),
    )
