"""Job lifecycle: hours spent in each stage from dispatch to close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import seconds_between

STAGES = (
    "time_to_receive", "time_to_ack", "time_to_leave", "time_to_enroute", "onsite_duration",
    "post_completion_delay",
)


def lifecycle_durations(fact: DataFrame) -> DataFrame:
    """Per acknowledged fact row, six stage lengths in hours.

    Receive, acknowledge, leave and post-completion come from timestamps;
    the en-route and on-site stages come from the reported seconds. A stage
    with a null input is null; negative lengths are kept.
    """
    def hours(a, b):
        return seconds_between(a, b) / F.lit(3600.0)

    return fact.where(F.col("acknowledged_at").isNotNull()).select(
        "order_state_id",
        "order_id",
        "logon_id",
        hours("dispatch_at", "received_at").alias("time_to_receive"),
        hours("received_at", "acknowledged_at").alias("time_to_ack"),
        hours("acknowledged_at", "enroute_at").alias("time_to_leave"),
        (F.col("travel_reported") / F.lit(3600.0)).alias("time_to_enroute"),
        (F.col("site_reported") / F.lit(3600.0)).alias("onsite_duration"),
        hours("completed", "closed").alias("post_completion_delay"),
    )


def lifecycle_stage_means(durations: DataFrame) -> DataFrame:
    """Mean hours per stage as six rows, longest first, ties by stage name."""
    means = durations.agg(*[F.avg(s).alias(s) for s in STAGES])
    long = means.unpivot([], list(STAGES), "stage", "average_hours")
    return long.orderBy(F.desc_nulls_last("average_hours"), F.asc("stage"))
