"""An idempotent sink for aggregates in update mode.

Each micro-batch's changed rows (new totals of the keys it touched) are
written to ``<target>/batch_id=<n>``, replacing whatever a failed attempt
of the same batch left there. The current table is the latest row per key
over all batches, read with one aggregate. Writing only changed keys keeps
every batch's cost proportional to its input rather than to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(target: str):
    """A ``foreachBatch`` function writing each batch to its own partition."""
    target = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, target: str, keys, values) -> DataFrame:
    """The latest value columns per key over all written batches."""
    log = spark.read.parquet(target)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
