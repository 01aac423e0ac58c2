"""Connected components of a graph too large for one machine, and groups read from sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges ``u``, ``v``: each vertex that has an edge to another one as
    ``key``, with the smallest vertex of its component as ``root``.

    Alternates two steps until nothing changes: every vertex links its larger
    neighbours, then its smaller ones, to the smallest vertex near it. Chains
    shorten by half each time, and a vertex with many links is only ever
    joined and aggregated, never collected.
    """
    pairs = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct(), "links")
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(pairs)
        if before == state:
            roots = pairs.select(F.col("u").alias("key"), F.col("v").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("key"), "root").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())


def labels(linked: np.ndarray) -> np.ndarray:
    """The smallest row of each row's component, for a symmetric matrix of links."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label, len(label)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``, one frame each."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        values = [frame[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        bounds = [0, *cuts.tolist()]
        for lo, hi in zip(bounds, bounds[1:]):
            yield frame.iloc[lo:hi]
        rest = frame.iloc[bounds[-1] :]
    if rest is not None and len(rest):
        yield rest
