"""The work-order fact kept current while its three large tables arrive.

Orders, state records and assignments are streams of their own. Rows that
belong together may arrive months apart and in any order, so every row is kept
beside the checkpoint, as Parquet. A micro-batch joins what is new with what
is there, and writes the fact rows whose last part has just arrived. Its cost
is that of a batch join over the narrow columns of the fact, so large
micro-batches pay off.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.operators.fact import LIFECYCLE, work_order_fact
from fieldpulse.schemas import TABLE_SCHEMAS
from fieldpulse.sources.tables import WorkOrderTables
from fieldpulse.streaming.dedupe import drop_replayed_states

#: The streamed tables, each with the columns that the fact needs.
STREAMED_TABLES = {
    "work_order": ("order_id", "order_num", "job_code", "eligible", "dispatch_area", "slr_zip", "slr_city"),
    "order_state": ("order_state_id", "for_order", "order_num", "latest_assignment", "total_time_en_route", "total_time_on_site", *LIFECYCLE),
    "assignment": ("assignment_id", "for_resource"),
}


def start_work_order_fact_stream(
    spark: SparkSession,
    sources: Mapping[str, str],
    tables: WorkOrderTables,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write every fact row under ``target`` once all its parts are there.

    ``sources`` names the landing folder of each of ``STREAMED_TABLES``;
    ``tables`` supplies the three small ones. Replayed copies of a state record
    are dropped, and a restart from ``checkpoint`` neither loses nor repeats rows.
    """
    streams = []
    for name, columns in STREAMED_TABLES.items():
        reader = spark.readStream.schema(TABLE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(sources[name]).select(*columns)
        streams.append((drop_replayed_states(rows) if name == "order_state" else rows).withColumn("table", F.lit(name)))
    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_fact_writer(spark, tables, target.rstrip("/"), f"{checkpoint.rstrip('/')}/arrived"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _fact_writer(spark: SparkSession, tables: WorkOrderTables, target: str, arrived: str):
    """A ``foreachBatch`` function; what it writes replaces the files of a failed attempt of the same batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("table").parquet(f"{arrived}/batch_id={batch_id}")
        rows = spark.read.schema(batch.withColumn("batch_id", F.lit(0).cast("long")).schema).parquet(arrived)
        there = {(table, batch == batch_id) for table, batch in _arrived(rows)}
        facts = reduce(DataFrame.unionByName, _completed(tables, rows, F.col("batch_id") == batch_id, there))
        facts.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def _arrived(rows: DataFrame) -> set[tuple[str, int]]:
    """The table and batch of all kept rows. The folders of their files name both, so no row is read."""
    folders = {tuple(file.split("/")[-3:-1]) for file in rows.inputFiles()}
    return {(table.removeprefix("table="), int(batch.removeprefix("batch_id="))) for batch, table in folders}


def _completed(tables: WorkOrderTables, rows: DataFrame, new: Column, there: set[tuple[str, bool]]) -> Iterator[DataFrame]:
    """The fact rows with at least one new part: for each table those with a
    new row of it, any row of the tables before it and an old row of those after it.
    ``there`` says of which tables there are new (True) and old rows."""
    names = list(STREAMED_TABLES)
    found = False
    for i, name in enumerate(names):
        ages = {other: (True, False) if j < i else (j == i,) for j, other in enumerate(names)}
        last = name == names[-1] and not found
        if last or all(any((other, age) in there for age in ages[other]) for other in names):
            found = True
            sides = {other: rows.where((F.col("table") == other) & new.isin(*ages[other])).select(*STREAMED_TABLES[other]) for other in names}
            yield work_order_fact(tables.replace(**sides))


def current_work_order_fact(spark: SparkSession, target: str) -> DataFrame:
    """All fact rows written so far."""
    return spark.read.parquet(target).drop("batch_id")
