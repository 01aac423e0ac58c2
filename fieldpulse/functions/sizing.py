"""Size-checked broadcast.

A broadcast join copies one side to every executor, which is only safe when
that side is known to be small. ``broadcast_if_small`` counts the rows of the
(already projected) side and otherwise leaves the join to the planner's
shuffle join, which scales without limit. The count reads no columns and is
summed where the rows are; it is taken anew for every query, so a table that
was rewritten is judged by its present rows.

``broadcast_all_if_small`` counts several sides in one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are broadcast. The projections used
# here are a few narrow columns (under about 100 bytes a row), so a
# broadcast side stays near 100 MB at most.
DEFAULT_BROADCAST_ROWS = 1_000_000


def small_sides(*sides: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[bool]:
    """For each side, whether it has at most ``max_rows`` rows (one job)."""
    if not sides:
        return []
    tagged = [side.select(F.lit(i).alias("side")) for i, side in enumerate(sides)]
    rows = reduce(DataFrame.unionAll, tagged).groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["side"]: r["n"] for r in rows}
    return [counts.get(i, 0) <= max_rows for i in range(len(sides))]


def broadcast_all_if_small(*sides: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """Each side marked for broadcast when proven to have at most ``max_rows`` rows."""
    return [
        F.broadcast(side) if small else side
        for side, small in zip(sides, small_sides(*sides, max_rows=max_rows))
    ]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return broadcast_all_if_small(df, max_rows=max_rows)[0]
