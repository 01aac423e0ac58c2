"""Monthly demand against the same month a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.operators.volume import volume_orders

MONTHS_BACK = 12


def monthly_area_counts(orders: DataFrame) -> DataFrame:
    """Counted orders per dispatch area, job description and month."""
    return (
        volume_orders(orders, "dispatch_area")
        .where(F.col("dispatch_area").isNotNull())
        .groupBy("dispatch_area", "core_description", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def regional_demand_change(counts: DataFrame) -> DataFrame:
    """Each month's orders, those of twelve months before, and the change.

    Every count is emitted for its own month and for the month a year later and
    the two are added up, so demand that appears or vanishes keeps its row and the
    counts aren't joined to themselves. Months run from a year after the first
    month with an order to the last one. ``counts`` comes from
    ``monthly_area_counts`` and is read twice.
    """
    first, last = counts.agg(F.add_months(F.min("month"), MONTHS_BACK), F.max("month")).first()
    none = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("month"), F.col("orders"), none.alias("before")),
        F.struct(F.add_months("month", MONTHS_BACK).alias("month"), none.alias("orders"), F.col("orders").alias("before")),
    )
    change = F.col("orders") - F.col("orders_year_before")
    return (
        counts.select("dispatch_area", "core_description", F.inline(both))
        .where(F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("dispatch_area", "core_description", "month")
        .agg(F.sum("orders").alias("orders"), F.sum("before").alias("orders_year_before"))
        .withColumns({"change": change, "change_pct": F.try_divide(change, F.col("orders_year_before")) * F.lit(100.0)})
    )
