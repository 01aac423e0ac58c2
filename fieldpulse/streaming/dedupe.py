"""Dropping replayed copies of order-state records in a stream.

Replays are exact copies of a record, so deduplication is by
``order_state_id``. Every id seen is remembered, which is exact whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_replayed_states(records: DataFrame) -> DataFrame:
    """``records`` with each ``order_state_id`` once."""
    return records.dropDuplicates(["order_state_id"])
