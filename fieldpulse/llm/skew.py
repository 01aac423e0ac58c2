"""A join that stays even when one key is in a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys in more than one of so many rows go to every task, so there are fewer of them than this.
HOT_SHARE = 50_000


def join_common_keys(rows: DataFrame, table: DataFrame, key: str, count: str, spread: str) -> DataFrame:
    """``rows`` left-joined with ``table`` on the 16-byte binary column ``key``.

    ``table`` has one row per key; its column ``count`` says how many rows hold
    the key. The commonest keys are broadcast, and their rows, which need no
    partner any more, are dealt out by ``spread`` (any column that tells rows
    apart) instead of meeting in one task. All other keys join by a shuffle.
    """
    total = table.agg(F.sum(F.col(count).cast("decimal(38,0)"))).first()[0] or 0
    common = F.col(count).cast("decimal(38,0)") * HOT_SHARE > F.lit(total)
    values = [c for c in table.columns if c != key]
    hot = table.filter(common).select(F.col(key), F.struct(*values).alias("_hot"))
    cold = table.filter(~common).select(F.col(key).alias("_key"), F.struct(*values).alias("_cold"))
    marked = rows.join(F.broadcast(hot), key, "left")
    # Eight bytes never equal a key of sixteen.
    apart = F.unhex(F.lpad(F.hex(F.xxhash64(spread)), 16, "0"))
    joined = marked.join(cold, F.when(F.col("_hot").isNull(), F.col(key)).otherwise(apart) == F.col("_key"), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in values))
