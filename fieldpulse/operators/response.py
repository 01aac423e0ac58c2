"""Response time by order priority: how long after dispatch a technician
arrives on site.

Priority orders (leaks, outages) must be reached quickly, so per priority
and month of dispatch this counts the dispatched state records, those that
reached the site, and those whose arrival is stamped before the dispatch
(data errors, kept out of the times), with the mean, approximate median and
approximate 90th percentile minutes from ``dispatch_at`` to ``onsite_at``.
Exact copies of a state record count once; records of unknown orders are
left out; orders without a priority form their own group (null priority).

Scale: the state side is hash-partitioned by order id once, and both the
removal of copies and the join to ``work_order`` on the order id reuse that
partitioning, so each of the two large tables is shuffled once. Grouping is
by priority and month, a handful of keys, so every measure is a partial
aggregate merged after the shuffle; the percentiles come from one bounded
sketch per group (``percentile_approx``), as an exact percentile would
buffer a whole priority's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import seconds_between

RESPONSE_COLUMNS = (
    "priority", "month", "dispatched", "arrived", "arrival_before_dispatch",
    "mean_response_minutes", "median_response_minutes", "p90_response_minutes",
)


def priority_response_times(order_state: DataFrame, work_order: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per priority and dispatch month, arrivals and response minutes.

    Each percentile's rank is within ``1 / accuracy`` of the group's arrival
    count.
    """
    states = (
        order_state.select("order_state_id", "for_order", "dispatch_at", "onsite_at")
        .repartition("for_order")
        .dropDuplicates(["for_order", "order_state_id"])
    )
    orders = work_order.select(F.col("order_id").alias("for_order"), "priority")
    minutes = seconds_between("dispatch_at", "onsite_at") / F.lit(60.0)
    timed = states.join(orders, "for_order", "inner").select(
        "priority",
        F.trunc("dispatch_at", "month").alias("month"),
        minutes.alias("minutes"),
    )
    arrived = F.col("minutes") >= 0
    on_time = F.when(arrived, F.col("minutes"))
    per_group = timed.groupBy("priority", "month").agg(
        F.count(F.lit(1)).alias("dispatched"),
        F.count(on_time).alias("arrived"),
        F.count(F.when(F.col("minutes") < 0, F.lit(1))).alias("arrival_before_dispatch"),
        F.avg(on_time).alias("mean_response_minutes"),
        F.percentile_approx(on_time, [0.5, 0.9], accuracy).alias("q"),
    )
    return per_group.select(
        "priority",
        "month",
        F.col("dispatched").cast("long"),
        F.col("arrived").cast("long"),
        F.col("arrival_before_dispatch").cast("long"),
        "mean_response_minutes",
        F.element_at("q", 1).alias("median_response_minutes"),
        F.element_at("q", 2).alias("p90_response_minutes"),
    )
