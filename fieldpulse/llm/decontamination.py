"""Finding benchmark items inside documents, allowing for edits.

Texts are sequences of words. A random walk (the embedding of Chakraborty,
Goldenberg and Koucky) reads a window and writes one word per step; after each
step a random bit of the word decides whether the walk moves on. Two windows
within few edits of each other fall into step again, so their walks agree in
most places: edit distance becomes Hamming distance. Hashes of a few sampled
steps, repeated with other samples, then find windows that agree, and a
word-level edit distance verifies every candidate.

Windows are about as long as the items, in four size classes. Documents are walked
from every fourth word, items from at least four neighbouring words, so one of
these starts always meets the other. Items too short for that are looked up
unchanged, at every word.

The benchmark is a query set: it is read in blocks of bounded size, and each
block passes over all documents. Documents are neither shuffled nor cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.rows import drop_rows, row_digest
from fieldpulse.llm.textarrays import mixed, text_slices, word_hashes

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Windows in words; walks take two steps a word.
SIZES = (5, 8, 16, 32)
GRID = 4
#: Items of fewer words have no window that always meets a walk of the document.
WALKED_WORDS = SIZES[0] + GRID - 1
#: Steps per sample, and samples per window.
SAMPLED, REPEATS = 6, 10
#: Items that are shipped to the tasks at once.
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22


def walks(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words written by a walk from each start, a row per step; beyond its end a text reads as zeros."""
    padded = np.append(words, np.uint64(0))
    at, out = starts.copy(), np.empty((2 * SIZES[-1], len(starts)), dtype=np.uint64)
    for step in range(len(out)):
        word = padded[np.where(at < ends, at, len(words))]
        out[step] = word
        at += (word >> np.uint64(step) & np.uint64(1)).astype(np.int64)
    return out


def window_size(words: int) -> int:
    """The largest window that fits an item of so many words from each of its first ``GRID`` starts."""
    return max(s for s in SIZES if s + GRID - 1 <= words)


def sample_keys(walked: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """One hash per walk for every repeat; 0 where a sampled step lies beyond the text's end."""
    random = np.random.default_rng(size)
    for repeat in range(REPEATS):
        # Sorted samples from stretches of growing length: short ones survive an edit elsewhere in the window.
        stretch = max(SAMPLED, 2 * size * (1 + repeat % 4) // 4)
        begin = random.integers(0, 2 * size - stretch + 1)
        key = np.full(walked.shape[1], size * REPEATS + repeat, dtype=np.uint64)
        steps = begin + np.sort(random.choice(stretch, SAMPLED, replace=False))
        for step in steps:
            key = key * np.uint64(0x9E3779B97F4A7C15) + walked[step]
        # A walk that has reached the end stays there, so the last sample tells.
        yield np.where(walked[steps[-1]] == 0, np.uint64(0), mixed(key))


def edits_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn the item into a part of ``words``, and where that part ends."""
    column = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (words != word), out=new[1:])
        row = np.minimum.accumulate(new - column) + column
    return int(row.min()), int(row.argmin())


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place that has so many."""
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(out)]
    return mixed(out)


def matches(keys: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``sought`` and in the sorted ``keys`` with the same value."""
    lo, hi = np.searchsorted(keys, sought, "left"), np.searchsorted(keys, sought, "right")
    found = np.repeat(np.arange(len(sought)), hi - lo)
    return found, np.arange(len(found)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[found]


class ItemIndex:
    """The sampled keys of a block of benchmark items, and the hashes of short ones by their number of words."""

    def __init__(self, texts: list[str], least_words: int = 1):
        words, bounds = word_hashes(texts)
        self.items = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        keys, items, places = [], [], []
        self.short = {}
        for size in range(max(1, least_words), WALKED_WORDS):
            owner = np.flatnonzero(np.diff(bounds) == size)
            if len(owner):
                hashes = np.concatenate([run_hashes(self.items[i], size) for i in owner])
                order = np.argsort(hashes, kind="stable")
                self.short[size] = hashes[order], owner[order]
        for number, item in enumerate(self.items):
            if len(item) < max(WALKED_WORDS, least_words):
                continue
            size = window_size(len(item))
            starts = np.arange(len(item) - 2)  # late starts serve the samples that end before the item does
            walked = walks(item, starts, np.full(len(starts), len(item)))
            for key in sample_keys(walked, size):
                keys.append(key[key > 0])
                items.append(np.full(np.count_nonzero(key), number))
                places.append(starts[key > 0])
        flat = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        order = np.argsort(flat(keys, np.uint64), kind="stable")
        self.keys, self.owner, self.place = flat(keys, np.uint64)[order], flat(items, np.int64)[order], flat(places, np.int64)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[(self.keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        self.sizes = sorted({window_size(len(i)) for i in self.items if len(i) >= max(WALKED_WORDS, least_words)})

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, edits and last word of every item found, at its best place."""
        words, bounds = word_hashes(texts)
        yield from self._unchanged(words, bounds)
        counts = np.diff(bounds)
        windows = -(-counts // GRID)
        text = np.repeat(np.arange(len(texts)), windows)
        inside = GRID * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
        walked = walks(words, bounds[:-1][text] + inside, bounds[1:][text])
        candidates = []
        for size in self.sizes:
            for key in sample_keys(walked, size):
                near = np.flatnonzero(self.maybe[(key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
                found, entry = matches(self.keys, key[near])
                window = near[found]
                candidates.append(np.stack([text[window], self.owner[entry], inside[window] - self.place[entry]], axis=1))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for number, owner, start in np.unique(np.concatenate([np.zeros((0, 3), np.int64), *candidates]), axis=0).tolist():
            item = self.items[owner]
            allowed = int(EDITS * len(item))
            if best.get((number, owner), (allowed + 1,))[0] == 0:
                continue
            low = max(0, start - allowed)
            part = words[bounds[number] + low : min(bounds[number + 1], bounds[number] + start + len(item) + allowed)]
            if np.count_nonzero((item[:, None] == part).any(axis=1)) < len(item) - allowed:
                continue  # too many of its words are absent
            edits, end = edits_within(item, part)
            if edits <= allowed:
                best[number, owner] = min(best.get((number, owner), (edits, low + end)), (edits, low + end))
        for (number, owner), (edits, end) in best.items():
            yield number, owner, edits, end

    def _unchanged(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Short items at their first place in each text."""
        for size, (hashes, owner) in self.short.items():
            begin, entry = matches(hashes, run_hashes(words, size))
            text = np.searchsorted(bounds, begin, "right") - 1
            whole = begin + size <= bounds[text + 1]
            text, begin, item = text[whole], begin[whole], owner[entry[whole]]
            _, first = np.unique(np.stack([text, item]), axis=1, return_index=True)
            for i in first:
                yield int(text[i]), int(item[i]), 0, int(begin[i] - bounds[text[i]] + size)


def find_items(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", least_words: int = 1
) -> DataFrame:
    """A row for every document and item that it contains: the two ids,
    ``edits`` (words changed, missing or added) and ``last_word``, the number
    of words up to the item's end.

    At most a fifth of an item's words may differ; items of fewer than eight
    words are found unchanged only. As very short ones also occur by chance,
    ``least_words`` can leave out items of fewer words. Null texts contain and
    are nothing. Repeated rows give repeated results.

    The search is probabilistic. Of items with the most edits allowed, over
    nine in ten are found from twelve words on and about four in five below;
    of unchanged items, practically all.
    """
    named = docs.select(F.col(id_column).cast("long"), F.col(text))
    return _search(named, "long", benchmark, item_id, item_text, least_words).toDF(id_column, item_id, "edits", "last_word")


def _search(docs: DataFrame, key: str, benchmark: DataFrame, item_id: str, item_text: str, least_words: int) -> DataFrame:
    """``find_items`` for documents given as a key of type ``key`` and a text."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    blocks = items.count() // BLOCK_ITEMS + 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((rows["id"].astype(object).where(rows["id"].notna(), None).tolist(), rows["text"].tolist()))
        found.append(docs.mapInArrow(_finder(shared, least_words), f"doc {key}, item long, edits int, last_word long"))
    return reduce(DataFrame.union, found)


def _finder(shared, least_words: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = shared.value
        index = ItemIndex(items, least_words)
        for batch in batches:
            names = batch.column(0)
            rows = [
                (names[lo + number].as_py(), None if ids[item] is None else int(ids[item]), edits, end)
                for lo, _, texts in text_slices(batch.column(1))
                for number, item, edits, end in index.find(texts)
            ]
            columns = zip(*rows) if rows else [()] * 4
            types = (names.type, pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "item", "edits", "last_word"])

    return found


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", least_words: int = 1
) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item of at least
    ``least_words`` words. Each row is judged by its own text, whatever its id."""
    rows = docs.select(row_digest(id_column, text).alias("digest"), F.col(text))
    found = _search(rows, "binary", benchmark, item_id, item_text, least_words).select(F.col("doc").alias("digest"))
    return drop_rows(docs, id_column, text, found)
