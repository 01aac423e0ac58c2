"""Orders and their state records stored by order id.

Both tables are cut into the same buckets of order ids, so jobs that match
states to orders read bucket by bucket and shuffle neither table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.sources.tables import WorkOrderTables

ORDER_KEYS = {"work_order": "order_id", "order_state": "for_order"}


def write_order_store(tables: WorkOrderTables, target: str, buckets: int, name: str = "by_order") -> WorkOrderTables:
    """Store both tables under ``target``, every row and column unchanged, and
    return ``tables`` with the stored ones in their place.

    They are registered as ``<name>_work_order`` and ``<name>_order_state``; a
    later run replaces them. About 200 MB a bucket is a good size.
    """
    stored = {}
    for table, key in ORDER_KEYS.items():
        rows: DataFrame = getattr(tables, table)
        # Dealt out by the key first, each bucket becomes one file.
        writer = rows.repartition(buckets, key).write.format("parquet").mode("overwrite").option("path", f"{target}/{table}")
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(f"{name}_{table}")
        stored[table] = rows.sparkSession.table(f"{name}_{table}")
    return tables.replace(**stored)


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
