"""How late records change a closed month's utilization.

A month's figure is reported when the month closes; records loaded afterwards
change it. Both figures come from one pass over the fact: every day slice is
summed once in full and once only if it was loaded in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.operators.intervals import day_slices
from fieldpulse.operators.utilization import SHIFT_SECONDS


def utilization_restatement(fact: DataFrame, loaded: str = "timestamp", shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Per technician and month, mean daily utilization at the month's close and now.

    ``loaded`` names the fact's column with each record's load time. A record
    counts at the close when it was loaded before the next month began; one whose
    work touches two months is judged for each by that month's close. A month
    without a day at its close has a null figure then.
    """
    slices = day_slices(fact).where(F.col("logon_id").isNotNull()).withColumn("month", F.trunc("date", "month"))
    in_time = F.col(loaded) < F.add_months("month", 1).cast("timestamp_ntz")

    def worked(present):
        legs = (F.sum(F.when(present, F.col(leg))) for leg in ("travel_seconds", "site_seconds"))
        travel, site = (F.coalesce(leg, F.lit(0.0)) for leg in legs)
        return (travel + site) / F.lit(float(shift_seconds)) * F.lit(100.0)

    daily = slices.groupBy("logon_id", "month", "date").agg(
        worked(F.lit(True)).alias("now"), worked(in_time).alias("close"), F.max(in_time).alias("in_time")
    )
    at_close = F.when(F.col("in_time"), F.col("close"))
    return daily.groupBy("logon_id", "month").agg(
        F.count(at_close).alias("days_at_close"),
        F.avg(at_close).alias("pct_at_close"),
        F.count(F.lit(1)).alias("days_now"),
        F.avg("now").alias("pct_now"),
    )
