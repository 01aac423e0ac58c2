"""Exact deduplication of a new batch of texts against an immutable snapshot.

A snapshot keeps one row per distinct text digest in buckets, and a static
binary fuse filter per bucket. The digests of a new batch are first grouped
among themselves. The filters then screen the groups; only those that may be
known join the snapshot's exact rows, where the texts are compared byte for
byte. Of equal texts the row with the largest id stays.

Null texts count as empty. A row without an id stays only if no equal text has
an id. Rows that repeat both id and text get equal decisions, and
``deduplicate`` keeps one of them. Other columns of the input are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import binary_fuse
from fieldpulse.llm.storage import stored

#: Distinct digests per bucket, the size of one filter.
BUCKET_KEYS = 50_000


def text_digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _groups(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """One row per distinct digest: ``sha``, 64-bit ``key``, largest id and number of rows."""
    return (
        docs.select(F.unhex(text_digest(text)).alias("sha"), F.col(id_column).alias("id"))
        .groupBy("sha")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("rows"))
        .withColumn("key", F.xxhash64("sha"))
    )


@dataclass(frozen=True)
class Snapshot:
    """Texts seen so far: exact rows and filters by bucket, and the documents that hold the texts."""

    rows: DataFrame
    filters: DataFrame
    buckets: int
    docs: DataFrame


def build_snapshot(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> Snapshot:
    groups = stored(_groups(docs, id_column, text), "snapshot-rows")
    buckets = groups.count() // BUCKET_KEYS + 1
    rows = groups.withColumn("bucket", F.pmod("key", F.lit(buckets)))

    def fused(bucket: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"bucket": bucket["bucket"].iloc[0], **binary_fuse.build(np.unique(bucket["key"].to_numpy()))}])

    filters = rows.select("bucket", "key").groupBy("bucket").applyInPandas(fused, "bucket long, seed long, segment long, segments long, cells binary")
    return Snapshot(rows, stored(filters, "snapshot-filters"), buckets, docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")))


def screen(groups: DataFrame, snapshot: Snapshot, n_groups: int) -> DataFrame:
    """The groups that the snapshot's filters cannot rule out."""
    parts = n_groups // (BUCKET_KEYS * snapshot.buckets) + 1
    mine = groups.withColumn("bucket", F.pmod("key", F.lit(snapshot.buckets))).withColumn("part", F.pmod(F.hash("sha"), F.lit(parts)))
    theirs = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def screened(some: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if some.empty or found.empty:
            return some.iloc[:0]
        return some[binary_fuse.contains(found.iloc[0].to_dict(), some["key"].to_numpy())]

    return mine.groupBy("bucket", "part").cogroup(theirs.groupBy("bucket", "part")).applyInPandas(screened, mine.schema)


def add_batch(snapshot: Snapshot, batch: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All distinct texts of snapshot and batch: ``sha``, ``keep_id`` and ``rows``.

    Two different texts with one digest would make every later step ambiguous,
    so the byte check fails the job if it ever finds them.
    """
    groups = stored(_groups(batch, id_column, text), "batch-groups")
    known = screen(groups, snapshot, groups.count()).select("sha", F.col("keep_id").alias("new_id"), F.col("rows").alias("new_rows"))
    pairs = stored(
        known.join(snapshot.rows.select("sha", F.col("keep_id").alias("old_id"), F.col("rows").alias("old_rows")), "sha"), "known-digests"
    )
    # The pairs grow with the corpus, so both sides of the text joins are always shuffled.
    old = snapshot.docs.join(pairs.select("sha", F.col("old_id").alias("id")).hint("merge"), "id")
    new = batch.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(pairs.select("sha", F.col("new_id").alias("id")).hint("merge"), "id")
    texts = lambda side, name: side.filter(F.unhex(text_digest("text")) == F.col("sha")).select("sha", F.coalesce("text", F.lit("")).alias(name))
    if not texts(old, "old_text").join(texts(new, "new_text"), "sha").filter("old_text != new_text").isEmpty():
        raise ValueError("two different texts have the same digest")
    # Known texts take both sides from their checked pair; what the filters ruled out is new and stays as it is.
    both = pairs.select("sha", F.greatest("old_id", "new_id").alias("keep_id"), (F.col("old_rows") + F.col("new_rows")).alias("rows"))
    alone = [side.select("sha", "keep_id", "rows").join(pairs.select("sha"), "sha", "left_anti") for side in (snapshot.rows, groups)]
    return both.unionByName(alone[0]).unionByName(alone[1])


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """A decision per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows up to the middle of the id range are the snapshot, later ones (and
    those without an id) the new batch.
    """
    low, high = docs.agg(F.min(id_column), F.max(id_column)).first()
    middle = 0 if low is None else (low + high) // 2
    older = F.coalesce(F.col(id_column) <= middle, F.lit(False))
    texts = add_batch(build_snapshot(docs.filter(older), id_column, text), docs.filter(~older), id_column, text)
    rows = docs.select(F.col(id_column), F.unhex(text_digest(text)).alias("sha"))
    return rows.join(texts, "sha").select(
        id_column,
        "keep_id",
        F.col("rows").alias("group_size"),
        F.col("keep_id").eqNullSafe(F.col(id_column)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    kept = exact_duplicates(docs, id_column, text).filter("kept").select(F.col(id_column).alias("_kept_id"), F.unhex("text_sha256").alias("_kept_sha"))
    marked = docs.select(F.struct(*docs.columns).alias("_row"), F.unhex(text_digest(text)).alias("_sha"))
    same = F.col("_row")[id_column].eqNullSafe(F.col("_kept_id")) & (F.col("_sha") == F.col("_kept_sha"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["_sha"]).select("_row.*")
