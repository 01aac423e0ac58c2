"""Calendars: the working days of a month and continuous date spines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def month_dates(spark: SparkSession, year: int, month: int) -> DataFrame:
    """Every date of the month, one row each (28 to 31 rows)."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return spark.range(1).select(F.explode(F.sequence(first, F.last_day(first))).alias("workday"))


def workday_calendar(holidays: DataFrame, year: int = 2023, month: int = 1) -> DataFrame:
    """Monday-to-Friday dates of the month that are not holidays, numbered
    ``day_index`` 0, 1, ... in date order."""
    spark = holidays.sparkSession
    first = _dt.date(year, month, 1)
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    # At most 31 distinct holiday dates can fall in one month.
    month_holidays = (
        holidays.where(F.col("holiday_date").between(F.lit(first), F.lit(nxt - _dt.timedelta(days=1))))
        .select(F.col("holiday_date").alias("workday"))
        .distinct()
    )
    days = month_dates(spark, year, month).where(F.weekday("workday") < 5)
    days = days.join(F.broadcast(month_holidays), "workday", "left_anti")
    # A month has at most 23 working days; one ordered window over them.
    return days.select(
        "workday", (F.row_number().over(Window.orderBy("workday")) - 1).cast("int").alias("day_index")
    )


def date_spine(dates: DataFrame, col: str = "date") -> DataFrame:
    """Every date from the earliest to the latest value of ``col``."""
    bounds = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(col)
    )
