"""Data-quality profiles: null counts, reference integrity and state fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.sizing import broadcast_all_if_small
from fieldpulse.sources.sinks import written_row_counts


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and top-level column: type, null count and row count.

    Each table is scanned once by a single global aggregate (a partial
    count per task, then one small merge); a struct counts as null only
    when the whole value is null.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)
        ]
        counts = df.agg(*aggs)
        types = {c: t for c, t in df.dtypes}
        stacked = counts.select(
            F.col("__rows").alias("row_count"),
            F.explode(F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"n{i}").alias("null_count"),
                )
                for i, c in enumerate(cols)
            ])).alias("col"),
        )
        parts.append(stacked.select(
            F.lit(name).alias("table_name"),
            "col.column_name",
            "col.data_type",
            F.col("col.null_count").cast("long").alias("null_count"),
            F.col("row_count").cast("long").alias("row_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# child table, child column, parent table, parent key
WORK_ORDER_REFERENCES = (
    ("work_order", "job_code", "job_code", "job_code_id"),
    ("order_state", "for_order", "work_order", "order_id"),
    ("order_state", "latest_assignment", "assignment", "assignment_id"),
    ("assignment", "for_order", "work_order", "order_id"),
    ("assignment", "for_resource", "resource", "resource_id"),
    ("resource", "for_user", "tech_user", "user_id"),
)


def relationship_name(child: str, column: str) -> str:
    return f"{child}.{column}"


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())


def dangling_rows(child: DataFrame, column: str, parent: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    ``keys`` may pass the parent key set already marked for broadcast.
    """
    keys = _parent_keys(parent, key) if keys is None else keys
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__key"], "left_anti"
    )


def reference_counts(tables: dict[str, DataFrame], references=WORK_ORDER_REFERENCES) -> DataFrame:
    """Per relationship: child rows and null references (one scan per child)."""
    parts = []
    by_child: dict[str, list[str]] = {}
    for child, column, _p, _k in references:
        by_child.setdefault(child, []).append(column)
    for child, columns in by_child.items():
        counts = tables[child].agg(
            F.count(F.lit(1)).alias("child_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
        )
        # All of a child's relationship rows come from its one aggregate row,
        # so the aggregate is not split (and recomputed) per relationship.
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(
                F.lit(relationship_name(child, c)).alias("relationship"),
                F.col("child_rows").cast("long").alias("child_rows"),
                F.col(f"null_{c}").cast("long").alias("null_refs"),
            )
            for c in columns
        ]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_integrity(
    tables: dict[str, DataFrame],
    quarantine_folder: str | None = None,
    references=WORK_ORDER_REFERENCES,
) -> DataFrame:
    """Per relationship: child rows, null references and dangling references.

    With ``quarantine_folder`` the dangling child rows of each relationship
    are written to ``<folder>/<child>.<column>`` (replacing earlier runs) and
    counted from the written table, so they are computed once.
    """
    spark = next(iter(tables.values())).sparkSession
    # Parent key sets proven small (one job for all) are broadcast, so a hot
    # reference (the crew-pool resource, the busiest job code) is checked
    # where the child rows are, not gathered into one shuffle partition.
    key_sets = broadcast_all_if_small(*[_parent_keys(tables[p], k) for _c, _col, p, k in references])
    dangling_counts, written = [], []
    for (child, column, parent, key), keys in zip(references, key_sets):
        rows = dangling_rows(tables[child], column, tables[parent], key, keys)
        name = relationship_name(child, column)
        if quarantine_folder is not None:
            path = f"{quarantine_folder.rstrip('/')}/{name}"
            rows.write.mode("overwrite").parquet(path)
            written.append((name, path))
        else:
            dangling_counts.append((name, rows.count()))
    # All quarantine tables are counted in one job.
    dangling_counts += list(written_row_counts(spark, dict(written)).items())
    dangling = spark.createDataFrame(dangling_counts, "relationship string, dangling_refs bigint")
    return reference_counts(tables, references).join(dangling, "relationship").select(
        "relationship", "child_rows", "null_refs", "dangling_refs"
    )


def order_state_fanout(order_state: DataFrame) -> DataFrame:
    """Orders with more than one state record: rows, distinct ids, exact copies.

    The records are hash-partitioned by order once; finding exact copies
    (grouping by every column, order included) and the per-order counts both
    reuse that partitioning, so the table is shuffled once. An order has a
    few records, so no partition is hot.
    """
    cols = order_state.columns
    whole = order_state.repartition("for_order").groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_order = whole.groupBy("for_order").agg(
        F.sum("__copies").cast("long").alias("state_rows"),
        F.count_distinct("order_state_id").alias("distinct_state_ids"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    )
    return per_order.where(F.col("state_rows") > 1).select(
        "for_order",
        "state_rows",
        F.col("distinct_state_ids").cast("long"),
        (F.col("state_rows") - F.col("__distinct_rows")).cast("long").alias("exact_copies"),
    )
