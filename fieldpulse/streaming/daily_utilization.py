"""Per technician-day utilization maintained from a stream of order-state
records.

State records are first collected as they arrive, in micro-batches of any
size. All that was collected since the last update then meets the five static
tables at once, so how often these are read doesn't depend on the number of
files that arrive. Replayed copies are dropped by ``order_state_id``; each
record is joined exactly as in the batch fact (stream-static inner joins), is
split over the dates it touches, and updates the running travel and site sums
of its technician days. The sink receives only the technician-days each update
changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldpulse.operators.fact import work_order_fact
from fieldpulse.operators.intervals import day_slices
from fieldpulse.operators.utilization import SHIFT_SECONDS
from fieldpulse.schemas import ORDER_STATE
from fieldpulse.sources.tables import WorkOrderTables
from fieldpulse.streaming.changelog import changelog_writer, current_rows
from fieldpulse.streaming.dedupe import drop_replayed_states

KEYS = ("logon_id", "date")


def start_daily_utilization_stream(
    spark: SparkSession,
    source: str,
    tables: WorkOrderTables,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """``tables`` supplies the five static tables; its ``order_state`` is ignored.

    Records are collected beside the checkpoint, ``max_files_per_trigger`` files
    at a time, by a query of their own. With ``available_now`` it has ended when
    this returns the query that updates the sums; otherwise both keep running,
    and the other one is found in ``spark.streams.active``.
    """
    checkpoint = checkpoint.rstrip("/")
    arrived = f"{checkpoint}/arrived"
    collecting = _start_collecting(spark, source, arrived, f"{checkpoint}/collecting", max_files_per_trigger, available_now)
    if available_now:
        collecting.awaitTermination()
    states = drop_replayed_states(spark.readStream.schema(ORDER_STATE).parquet(arrived))
    fact = work_order_fact(tables.replace(order_state=states))
    slices = day_slices(fact).where(F.col("logon_id").isNotNull())
    sums = slices.groupBy("logon_id", "date").agg(
        F.sum("travel_seconds").alias("travel_sum"),
        F.sum("site_seconds").alias("site_sum"),
    )
    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(target))
    )
    return _triggered(writer, available_now).start()


def _start_collecting(spark: SparkSession, source: str, arrived: str, checkpoint: str, max_files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(ORDER_STATE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start(arrived)


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def current_daily_utilization(spark: SparkSession, target: str, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    rows = current_rows(spark, target, KEYS, ["travel_sum", "site_sum"])
    travel = F.coalesce("travel_sum", F.lit(0.0))
    site = F.coalesce("site_sum", F.lit(0.0))
    return rows.select(
        "logon_id", "date",
        travel.alias("travel_seconds"),
        site.alias("site_seconds"),
        (travel + site).alias("worked_seconds"),
        ((travel + site) / F.lit(float(shift_seconds))).alias("daily_utilization_ratio"),
        ((travel + site) / F.lit(float(shift_seconds)) * F.lit(100.0)).alias("utilization_pct"),
    )
