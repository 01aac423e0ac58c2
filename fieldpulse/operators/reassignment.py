"""How often an order's work is handed from one technician to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.operators.fact import technician_logons
from fieldpulse.sources.tables import WorkOrderTables

REASSIGNED = "REASSIGNED"


def handoffs_per_order(assignments: DataFrame) -> DataFrame:
    """Per order with an assignment, its number of hand-offs.

    ``assignments`` carries each one's ``logon_id``, null where unknown. A
    hand-off is a reassigned assignment followed by one of another technician,
    both known; the order is that of ``dispatched``, then of the id.
    """
    sequence = Window.partitionBy("for_order").orderBy("dispatched", "assignment_id")
    following = assignments.withColumn("next_logon", F.lead("logon_id").over(sequence))
    handed = (F.col("assignment_state") == REASSIGNED) & (F.col("logon_id") != F.col("next_logon"))
    return following.groupBy("for_order").agg(F.count_if(handed).alias("handoffs"))


def reassignment_rate(tables: WorkOrderTables) -> DataFrame:
    """Per dispatch area and job code: orders with an assignment, how many were
    handed off, their share, and the mean number of hand-offs per order."""
    technicians = technician_logons(tables.resource, tables.tech_user)
    assignments = tables.assignment.where(F.col("for_order").isNotNull()).join(
        technicians, F.col("for_resource") == F.col("resource_id"), "left"
    )
    orders = tables.work_order.where(F.col("dispatch_area").isNotNull() & F.col("job_code").isNotNull()).select(
        "order_id", "dispatch_area", "job_code"
    )
    counted = orders.join(handoffs_per_order(assignments), F.col("order_id") == F.col("for_order"), "inner")
    return (
        counted.groupBy("dispatch_area", "job_code")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("handoffs") > 0).alias("handed_off_orders"),
            F.sum("handoffs").alias("handoffs"),
        )
        .select(
            "dispatch_area",
            "job_code",
            "orders",
            "handed_off_orders",
            (F.col("handed_off_orders") / F.col("orders")).alias("handed_off_share"),
            (F.col("handoffs") / F.col("orders")).alias("mean_handoffs"),
        )
    )
