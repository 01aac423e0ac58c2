"""Append arriving order-state records to a table, dropping replayed copies.

Replays are exact copies of a record, so deduplication is by
``order_state_id``. The job remembers every id it has seen, exact whatever
the arrival order; the state store holds one key per record.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.schemas import ORDER_STATE
from fieldpulse.streaming.dedupe import drop_replayed_states


def start_order_state_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(ORDER_STATE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source)
    unique = drop_replayed_states(records)
    writer = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)
