"""Row rules for order-state records, each fault named."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import stripped
from fieldpulse.operators.backlog import FINISHED_STATES
from fieldpulse.operators.fact import LIFECYCLE

REPORTED_TIMES = ("total_time_en_route", "total_time_on_site")
# Digits with at most a leading sign and one decimal point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _fault(column: str, fault: str, found: Column) -> Column:
    named = F.struct(F.lit(column).alias("column_name"), F.lit(fault).alias("fault"))
    return F.when(found, named)


def record_faults() -> Column:
    """The faults of a record as an array of ``column_name`` and ``fault``.

    ``out_of_order``: a lifecycle stamp earlier than any before it.
    ``not_a_number`` and ``negative``: a reported time that is no plain number, or
    below 0. ``missing``: no completion although the record says it is finished.
    Null stamps and null reported times are no fault.
    """
    faults = []
    for i, stamp in enumerate(LIFECYCLE[1:], 1):
        latest = F.greatest(*LIFECYCLE[:i]) if i > 1 else F.col(LIFECYCLE[0])
        faults.append(_fault(stamp, "out_of_order", F.col(stamp) < latest))
    for time in REPORTED_TIMES:
        text = stripped(time)
        number = text.rlike(_PLAIN_NUMBER)
        faults.append(_fault(time, "not_a_number", ~number))
        faults.append(_fault(time, "negative", number & text.rlike("^-.*[1-9]")))
    finished = F.col("order_state").isin(*FINISHED_STATES)
    faults.append(_fault("completed", "missing", finished & F.col("completed").isNull()))
    return F.array_compact(F.array(*faults))


def checked_records(order_state: DataFrame) -> DataFrame:
    """Every distinct record with its ``faults``; exact copies count once."""
    return order_state.distinct().withColumn("faults", record_faults())


def named_faults(checked: DataFrame) -> DataFrame:
    """One row per record id, column and fault."""
    return checked.select("order_state_id", F.inline("faults")).distinct()
