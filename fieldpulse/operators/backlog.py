"""The daily backlog of orders per dispatch area.

Each order adds to and takes from the counts on the few dates at which it opens,
falls overdue and finishes; running sums over a full area-by-date grid then give
every day's backlog. No order is expanded to one row per day it is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BACKLOG_COLUMNS = ("dispatch_area", "date", "opened", "finished", "open_orders", "overdue_orders")
FINISHED_STATES, CANCELLED_STATE = ("COMPLETED", "CLOSED"), "CANCELLED"


def finishing_dates(order_state: DataFrame) -> DataFrame:
    """Per order with a state record, ``finish``: the date on which it ended by
    its last record (latest ``dispatch_at``, then greatest id), null while open."""
    last = order_state.groupBy("for_order").agg(
        F.max(F.struct("dispatch_at", "order_state_id", "order_state", "completed", "timestamp")).alias("last")
    )
    state = F.col("last.order_state")
    ended = F.when(state.isin(*FINISHED_STATES), F.coalesce("last.completed", "last.timestamp")).when(
        state == CANCELLED_STATE, F.col("last.timestamp")
    )
    return last.select("for_order", F.to_date(ended).alias("finish"))


def backlog_changes(work_order: DataFrame, order_state: DataFrame) -> DataFrame:
    """Per area and date, how many orders open, finish, fall overdue and stop being overdue."""
    orders = work_order.where(F.col("eligible").isNotNull() & F.col("dispatch_area").isNotNull()).select(
        "order_id", "dispatch_area", F.to_date("eligible").alias("open"), F.to_date("expires").alias("expires")
    )
    ended = orders.join(finishing_dates(order_state), F.col("order_id") == F.col("for_order"), "left").select(
        "dispatch_area",
        "open",
        F.when(F.col("finish").isNotNull(), F.greatest("open", "finish")).alias("finish"),
        F.when(F.col("expires").isNotNull(), F.greatest("open", F.date_add("expires", 1))).alias("overdue"),
    )
    overdue = F.col("overdue").isNotNull() & (F.col("finish").isNull() | (F.col("overdue") < F.col("finish")))
    on = lambda date, opened, finished, late: F.struct(
        date.alias("date"), F.lit(opened).alias("opened"), F.lit(finished).alias("finished"), F.lit(late).alias("late")
    )
    dates = F.array(
        on(F.col("open"), 1, 0, 0),
        on(F.col("finish"), 0, 1, 0),
        on(F.when(overdue, F.col("overdue")), 0, 0, 1),
        on(F.when(overdue, F.col("finish")), 0, 0, -1),
    )
    return (
        ended.select("dispatch_area", F.inline(dates))
        .where(F.col("date").isNotNull())
        .groupBy("dispatch_area", "date")
        .agg(*(F.sum(c).alias(c) for c in ("opened", "finished", "late")))
    )


def order_backlog_daily(changes: DataFrame) -> DataFrame:
    """One row per area and date (``BACKLOG_COLUMNS``), from the first to the
    last date on which any order opens. ``changes`` comes from
    ``backlog_changes`` and is read several times."""
    first, last = changes.where("opened > 0").agg(F.min("date"), F.max("date")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    # An area's first change is an opening, so every area has a row here.
    grid = changes.select("dispatch_area").distinct().select("dispatch_area", F.explode(days).alias("date"))
    filled = grid.join(changes, ["dispatch_area", "date"], "left").fillna(0, ["opened", "finished", "late"])
    so_far = Window.partitionBy("dispatch_area").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "dispatch_area",
        "date",
        "opened",
        "finished",
        F.sum(F.col("opened") - F.col("finished")).over(so_far).alias("open_orders"),
        F.sum("late").over(so_far).alias("overdue_orders"),
    )
