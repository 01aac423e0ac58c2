"""Daily order counts per job code, kept current as orders arrive.

Orders stream in from a folder of Parquet files and meet the static job
code table in a stream-static left join. The running counts per date, code
and description live in the state store; an order that arrives weeks after
its eligible date simply updates that date's count, because no watermark
discards it. The state is one row per (date, code, description), which
grows with the calendar, not with the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.functions.sizing import broadcast_if_small
from fieldpulse.schemas import WORK_ORDER
from fieldpulse.streaming.changelog import changelog_writer, current_rows

KEYS = ("period", "job_code_id", "core_description")


def start_order_volume_stream(
    spark: SparkSession,
    source: str,
    job_code: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(WORK_ORDER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(source)
    codes = broadcast_if_small(job_code.select("job_code_id", "core_description"))
    joined = orders.join(codes, orders.job_code == codes.job_code_id, "left")
    counted = (
        joined.where(
            F.col("eligible").isNotNull()
            & F.col("job_code_id").isNotNull()
            & F.col("core_description").isNotNull()
        )
        .groupBy(F.to_date("eligible").alias("period"), "job_code_id", "core_description")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    writer = (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_order_volume(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark, target, KEYS, ["order_count"])
