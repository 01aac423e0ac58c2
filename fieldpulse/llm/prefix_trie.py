"""The trie of conversation prefixes: which openings many conversations share,
and how many bytes a cache of them would save.

Each distinct sequence of first turns is a node. The trie is built by van Emde
Boas recursion: all sequences are cut at half the depth, the prefix above each
cut gets a name, and the upper trie and the forests below the cuts are halved
again, all as rows of one table, until every piece is a single turn. Equal
pieces become one row at each level, so an opening that many conversations share
is worked on once. Totals then rise the same way: at each level every cut node
receives the totals of its forest and grafts them onto the nodes above it. So a
trie of depth d takes about log2(d) rounds down and as many up.

A sequence is held as one array of 24 bytes a turn, which bounds the length of
a single conversation at some eighty million turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.llm.skew import join_common_keys
from fieldpulse.llm.storage import stored

ROOT = b"\0" * 16
#: Ids of conversations that end in a node are put together in ranges of two to this power.
RANGE_BITS = 12


def turn_token(role: Column, text: Column) -> Column:
    """A digest of a turn, followed by the number of bytes of its text in 8 bytes."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 16, "0")))


def _bytes(token: Column) -> Column:
    return F.conv(F.hex(F.substring(token, 17, 8)), 16, 10).cast("long")


def _below(name: Column, token: Column) -> Column:
    """The name of the node that ``token`` leads to from the node ``name``."""
    return F.unhex(F.md5(F.concat(name, token)))


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _path(roots: pa.Array, tokens: pa.Array) -> pa.Array:
    """The names of all nodes that a piece leads through (linear in its length, unlike growing an array in SQL)."""
    paths = []
    for name, piece in zip(roots.to_pylist(), tokens.to_pylist()):
        paths.append([name := hashlib.md5(name + token).digest() for token in piece])
    return pa.array(paths, pa.list_(pa.binary()))


def sequences(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation as one row: ``conv_id`` and ``tokens``, its turns in order.

    Turns without a number come first; turns of one number are ordered by their
    content's digest. A null role or text counts as empty. Rows without a
    conversation id belong to none and are left out.
    """
    each = turns.filter(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), turn_token(F.col(role), F.col(text)).alias("token")).alias("at")
    )
    return each.groupBy("conv_id").agg(F.sort_array(F.collect_list("at"))["token"].alias("tokens"))


def _halved(pieces: DataFrame, half: int) -> DataFrame:
    """Every piece longer than ``half`` turns as its upper part and the rest, equal pieces as one row."""
    upper = F.slice("tokens", 1, half)
    cut = F.aggregate(upper, F.col("root"), _below)
    parts = F.when(
        F.size("tokens") > half,
        F.array(
            F.struct("root", "depth", upper.alias("tokens"), F.lit(True).alias("cut")),
            F.struct(cut.alias("root"), (F.col("depth") + half).alias("depth"), F.slice("tokens", half + 1, F.size("tokens")).alias("tokens"), F.lit(False).alias("cut")),
        ),
    ).otherwise(F.array(F.struct("root", "depth", "tokens", F.lit(False).alias("cut"))))
    return _merged(pieces.select(F.inline(parts), "convs", "least"))


def _merged(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("root", "depth", "tokens").agg(
        F.sum("convs").alias("convs"), F.min("least").alias("least"), F.max("cut").alias("cut")
    )


def _grafted(totals: DataFrame, pieces: DataFrame) -> DataFrame:
    """``totals`` after every cut node of ``pieces`` passed those of the forest below it to itself and the nodes above."""
    forests = totals.groupBy("parent").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    cuts = pieces.filter("cut").select(_path("root", "tokens").alias("path"))
    risen = cuts.join(forests, F.element_at("path", -1) == forests.parent).select(
        F.explode("path").alias("name"), F.lit(None).cast("binary").alias("parent"), "leaves", "saved"
    )
    return totals.unionByName(risen).groupBy("name").agg(
        F.max("parent").alias("parent"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )


def _ends(paths: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, ascending, with commas between.

    Ids are first joined within ranges, in any task; the pieces of a node then
    pass through one running digest, so no list of all ids is ever held.
    """
    ranges = (
        paths.select(F.aggregate("tokens", F.lit(ROOT), _below).alias("name"), "conv_id")
        .groupBy("name", F.shiftright("conv_id", RANGE_BITS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            names, ends = [], []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    names.append(node)
                    ends.append(running.hexdigest())
                node, running = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(ends, pa.string())], ["name", "ends"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["name", "ends"])

    sorted_ranges = ranges.repartition("name").sortWithinPartitions("name", "range").select("name", "ids")
    return sorted_ranges.mapInArrow(digests, "name binary, ends string")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``paths`` (``conv_id``, ``tokens``).

    ``conv_id``: the smallest member; ``depth``; ``parent_conv_id``: the smallest
    member of the node above; ``n_convs``: members; ``n_children``; ``n_leaves``:
    childless nodes at or below it; ``saved_tokens``: over the same nodes, the
    bytes of the last turn's text times the members but one; ``ends_sha256``: the
    digest of the ids that end there. A conversation without turns is a member
    of the root. Without conversations there is no row.
    """
    paths = stored(paths.select("conv_id", F.coalesce("tokens", F.array().cast("array<binary>")).alias("tokens")), "trie-paths")
    longest = paths.agg(F.max(F.size("tokens"))).first()[0] or 0
    half = 1 << max(0, (longest - 1).bit_length() - 1)
    levels = [stored(_merged(paths.select(
        F.lit(ROOT).alias("root"), F.lit(0).alias("depth"), "tokens", F.lit(1).cast("long").alias("convs"), F.col("conv_id").alias("least"), F.lit(False).alias("cut")
    )), "trie-level")]
    while half and longest > 1:
        levels.append(stored(_halved(levels[-1], half), "trie-level"))
        half //= 2
    # Pieces are single turns now, save that of a conversation without any.
    token = F.element_at("tokens", 1)
    nodes = levels[-1].filter(F.size("tokens") > 0).select(
        _below(F.col("root"), token).alias("name"), F.col("root").alias("parent"), (F.col("depth") + 1).alias("depth"), "convs", "least",
        (_bytes(token) * (F.col("convs") - 1)).alias("saved"),
    )
    everyone = paths.agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("least")).filter("convs > 0").select(
        F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), "convs", "least", F.lit(0).cast("long").alias("saved")
    )
    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("children")).withColumnRenamed("parent", "above")
    nodes = nodes.unionByName(everyone)
    nodes = stored(
        nodes.join(children, nodes.name == children.above, "left").drop("above").fillna(0, ["children"]), "trie-nodes"
    )
    totals = nodes.select("name", "parent", (F.col("children") == 0).cast("long").alias("leaves"), "saved")
    for pieces in reversed(levels[1:]):
        totals = stored(_grafted(totals, pieces), "trie-totals")
    top = totals.filter(F.col("parent") == F.lit(ROOT)).select(F.lit(ROOT).alias("name"), "leaves", "saved")
    totals = totals.select("name", "leaves", "saved").unionByName(top).groupBy("name").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    above = nodes.filter("children > 0").select(F.col("name").alias("parent"), F.col("least").alias("parent_conv_id"), "children")
    linked = join_common_keys(nodes.select("name", "parent", "depth", "least", "convs", F.col("children").alias("n_children")), above, "parent", "children", "name")
    none = hashlib.sha256(b"").hexdigest()
    return linked.join(totals, "name").join(_ends(paths), "name", "left").select(
        F.col("least").alias("conv_id"), F.col("depth").cast("long"), "parent_conv_id", F.col("convs").alias("n_convs"),
        F.col("n_children").cast("long"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(none)).alias("ends_sha256"),
    )
