"""A similarity join on word 5-grams: which documents are near copies of which.

Documents with the same words are one text. A forest of tries holds the
MinHash signature of every text: in each tree a text has a path of hashes, and
sorted paths are the trie, since texts below one node share a prefix. Matching
begins with whole paths. The prefix then shortens hash by hash until enough
pairs just at the threshold meet in some tree: by the probability that hashes
agree, which holds for any text, and as measured on a pair derived from every
text. Texts below one node are compared by signature;
what is plausible is linked into candidate groups, and within these the exact
Jaccard similarity of all pairs decides.

Nodes and groups of any size are split into blocks, and pairs of blocks are
compared in tasks of bounded memory. They return a row per text with its
number of links, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.components import connected_components, labels, whole_groups
from fieldpulse.llm.rows import keep_rows, row_digest
from fieldpulse.llm.storage import stored
from fieldpulse.llm.textarrays import mixed, shingle_hashes, text_slices, word_hashes

WORDS = 5
THRESHOLD = 0.8
#: Tries, and hashes in a path.
TREES, LONGEST_PREFIX = 20, 8
#: Share of the pairs just at the threshold that must meet.
RECALL = 0.995
#: A path has one byte for its tree and two for every hash.
PATH_BYTES = 1 + 2 * LONGEST_PREFIX
#: Signatures that agree less belong to texts below the threshold, by five standard errors.
PLAUSIBLE = 0.6
#: Texts, and word 5-grams, in one block.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1_000_000


@lru_cache(maxsize=1)
def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts, one of each for every hash of the forest."""
    random = np.random.default_rng(5)
    factor = random.integers(0, 1 << 31, (TREES * LONGEST_PREFIX, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factor, random.integers(0, 1 << 32, (TREES * LONGEST_PREFIX, 1), dtype=np.uint32)


def lowest_hashes(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of 5-grams, a row per tree."""
    factor, shift = _hash_functions()
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factor), np.iinfo(np.uint32).max, dtype=np.uint32)
    for part in range(0, len(low), 4096):
        lowest = np.minimum(lowest, (low[part : part + 4096] * factor + shift).min(axis=1))
    return lowest.reshape(TREES, LONGEST_PREFIX)


def paths(lowest: np.ndarray) -> bytes:
    """The paths of a text in all trees, one after the other."""
    out = np.empty((TREES, PATH_BYTES), dtype=np.uint8)
    out[:, 0] = np.arange(TREES)
    out[:, 1:] = lowest.astype("<u2").view(np.uint8)
    return out.tobytes()


def signature(shingles: np.ndarray, threshold: float) -> tuple[np.ndarray, int | None]:
    """``lowest_hashes`` of a set of 5-grams, and the longest prefix that it
    shares in any tree with a set just at the threshold, made by replacing some
    of it; None if it is too small for a different set to be so similar."""
    replaced = int(len(shingles) * (1 - threshold) / (1 + threshold) + 1e-9)
    if not replaced:
        return lowest_hashes(shingles), None
    order = np.argpartition(mixed(shingles), replaced - 1)
    gone, common = shingles[order[:replaced]], lowest_hashes(shingles[order[replaced:]])
    own, other = np.minimum(common, lowest_hashes(gone)), np.minimum(common, lowest_hashes(mixed(~gone)))
    return own, int(np.logical_and.accumulate(own == other, axis=1).sum(axis=1).max())


def prefix_length(docs: DataFrame, threshold: float, text: str = "text") -> int:
    """The longest prefix by which at least ``RECALL`` of the pairs at the
    threshold meet, measured on every different text of ``docs`` that is long enough."""
    rows = docs.select(F.lit(None).cast("long").alias("id"), F.col(text).alias("text"), F.lit(None).cast("binary").alias("digest"))
    return _sufficient_prefix(_signatures(rows, threshold).groupBy("key").agg(F.first("shared").alias("shared")))


def _sufficient_prefix(texts: DataFrame) -> int:
    pairs = {r["shared"]: r["count"] for r in texts.filter("shared IS NOT NULL").groupBy("shared").count().collect()}
    length = LONGEST_PREFIX
    while length > 1 and sum(n for shared, n in pairs.items() if shared >= length) < RECALL * sum(pairs.values()):
        length -= 1
    return length


def expected_prefix(threshold: float) -> int:
    """The longest prefix by which ``RECALL`` of the pairs at the threshold are
    expected to meet, whatever texts the corpus is made of."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** TREES < RECALL:
        length -= 1
    return length


def _signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``digest`` (of the row), ``key`` (a digest of the words), number of 5-grams, the ``paths`` in all trees, and the prefix ``shared`` at the threshold."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, signatures, prefixes = [], [], [], []
            for _, _, texts in text_slices(batch.column(1)):
                words, bounds = word_hashes(texts)
                for a, b in zip(bounds, bounds[1:]):
                    shingles = shingle_hashes(words[a:b], WORDS)
                    lowest, shared = signature(shingles, threshold)
                    keys.append(blake2b(words[a:b].tobytes(), digest_size=16).digest())
                    sizes.append(len(shingles))
                    signatures.append(paths(lowest))
                    prefixes.append(shared)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(prefixes, pa.int32())],
                ["id", "digest", "key", "shingles", "paths", "shared"],
            )

    return docs.mapInArrow(signed, "id long, digest binary, key binary, shingles long, paths binary, shared int")


def _nodes(texts: DataFrame, length: int) -> DataFrame:
    """``key`` and ``node`` of every text in every tree: its path, shortened to ``length`` hashes."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    return texts.select("key", "paths", tree.alias("tree")).select("key", F.substring("paths", F.col("tree") * PATH_BYTES + 1, F.lit(1 + 2 * length)).alias("node"))


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """``members`` (with ``group``, ``key`` and the group's number of
    ``blocks``) once for every pair of blocks that its own block is in."""
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    return members.withColumn("block", own).withColumn("pair", F.explode(pairs)).select(
        group, F.col("pair.a").alias("a"), F.col("pair.b").alias("b"), *[c for c in members.columns if c not in (group, "blocks")], "block"
    )


def _compared(group: pd.DataFrame, alike: np.ndarray) -> np.ndarray:
    """Only pairs that this pair of blocks is to compare: across the two, or within the one."""
    block = group["block"].to_numpy()
    alike &= (block[:, None] != block) | (group["a"].iloc[0] == group["b"].iloc[0])
    np.fill_diagonal(alike, False)
    return alike


def _plausible(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in whole_groups(frames, ["node", "a", "b"]):
        if len(group) < 2:
            continue
        # One byte of every hash is enough to compare by.
        signatures = np.frombuffer(b"".join(group["paths"]), dtype=np.uint8).reshape(len(group), TREES, PATH_BYTES)[:, :, 1::2].reshape(len(group), -1)
        agree = np.stack([(signatures == own).mean(axis=1) for own in signatures])
        first = labels(_compared(group, agree >= PLAUSIBLE))
        linked = np.flatnonzero(first != np.arange(len(group)))
        if len(linked):
            keys = group["key"].to_numpy()
            yield pd.DataFrame({"u": keys[linked], "v": keys[first[linked]]})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements for every pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        member = np.zeros((len(sets), min(width, int(column[-1]) + 1 - begin)), dtype=np.float32)
        member[owner[lo:hi], column[lo:hi] - begin] = 1
        common += member @ member.T
    return common


def _verifier(threshold: float):
    def verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, ["root", "a", "b"]):
            if len(group) < 2:
                continue
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["elements"]]
            size = np.array([len(s) for s in sets], dtype=np.float64)
            common = overlaps(sets)
            linked = _compared(group, common >= threshold * (size[:, None] + size - common) - 1e-9)
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                keys = group["key"].to_numpy()
                yield pd.DataFrame({
                    "key": keys[some], "first": keys[labels(linked)[some]],
                    "texts": linked.sum(axis=1)[some], "rows": (linked @ group["copies"].to_numpy())[some],
                })

    return verified


def _elements(text: Column) -> Column:
    @F.arrow_udf("binary")
    def elements(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, some in text_slices(texts):
            words, bounds = word_hashes(some)
            out += [shingle_hashes(words[a:b], WORDS).tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.array(out, pa.binary())

    return elements(text)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``class_id`` (the smallest id among the
    documents that links connect, null if none has an id), ``n_links`` (other
    documents with a similarity of at least ``threshold``, copies included) and
    ``n_texts`` (different texts among them).

    Words are compared without case and punctuation. A text of one to four
    words has one 5-gram of them all; texts without words, null or not, are
    copies of each other. Rows that repeat an id and text count as copies.
    """
    return _classified(docs, threshold, id_column, text).select(F.col("id").alias(id_column), "class_id", "n_links", "n_texts")


def _classified(docs: DataFrame, threshold: float, id_column: str, text: str) -> DataFrame:
    """``near_duplicates`` with each row's ``digest`` and that of the row that leads its class (the one with the smallest id)."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), row_digest(id_column, text).alias("digest"))
    signed = stored(_signatures(rows, threshold), "signatures")
    texts = stored(
        signed.groupBy("key").agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "digest")).alias("lead"), F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("shingles", "paths", "shared")]),
        "texts",
    )

    # A large class of near copies weighs heavily in what is measured, so the length never exceeds the expected one.
    entries = _nodes(texts.filter("shingles > 0"), min(expected_prefix(threshold), _sufficient_prefix(texts)))
    shared = entries.groupBy("node").agg(F.count("key").alias("n")).filter("n > 1").select("node", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"))
    below = _block_pairs(entries.join(shared, "node"), "node").join(texts.select("key", "paths"), "key")
    links = below.repartition("node", "a", "b").sortWithinPartitions("node", "a", "b").mapInPandas(_plausible, "u binary, v binary")
    candidates = connected_components(links)

    members = candidates.join(texts.select("key", "lead.digest", "copies", "shingles"), "key")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.count("key") / BLOCK_TEXTS), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = stored(members.join(sizes, "root").drop("shingles"), "candidates")
    # One row of each text is enough to compare it. Candidates grow with the corpus, so both sides are always shuffled.
    wanted = rows.join(members.select("digest").hint("merge"), "digest", "left_semi").dropDuplicates(["digest"])
    blocks = _block_pairs(members.join(wanted.select("digest", _elements(F.col("text")).alias("elements")), "digest").drop("digest"), "root")
    verified = stored(
        blocks.repartition("root", "a", "b").sortWithinPartitions("root", "a", "b").mapInPandas(_verifier(threshold), "key binary, first binary, texts long, rows long"),
        "verified-links",
    )

    classes = connected_components(verified.select(F.col("key").alias("u"), F.col("first").alias("v")))
    first = classes.join(texts.select("key", "lead"), "key").groupBy("root").agg(F.min("lead").alias("first"))
    counts = verified.groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("rows").alias("rows"))
    known = texts.select("key", "lead", "copies").join(classes.join(first, "root").drop("root"), "key", "left").join(counts, "key", "left")
    known = known.select(
        "key",
        F.coalesce("first", "lead").alias("first"),
        (F.coalesce("rows", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).cast("long").alias("n_texts"),
    )
    return signed.select("id", "digest", "key").join(known, "key").select(
        "id", "digest", F.col("first.id").alias("class_id"), F.col("first.digest").alias("leading"), "n_links", "n_texts"
    )


def one_per_class(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every class of near copies: that with the
    smallest id, whatever other rows share its id; rows without an id come last."""
    leading = _classified(docs, threshold, id_column, text).filter("digest = leading").select("digest")
    return keep_rows(docs, id_column, text, leading)
