"""Fixed phrases of two to four words, per language, scored by how often their
parts occur without each other.

Single words are counted first. A longer run of words can only be frequent if
its shorter ones are, so pairs and then runs of three are looked for among those
alone. Both are counted only by a hash: most of them are rare, and their texts
would be shuffled for nothing. A last pass counts the texts of the frequent ones,
and of the runs of four words that they make up. Frequent runs are recognised by
bit tables of fixed size, which every task gets: a wrong hit costs a count, never
a result.

Within a task words are ranked by frequency, and the pairs of ranks are cut into
square tiles. A well-filled tile is counted by direct address (one counter per
pair), all others by sorting their pairs. Frequent pairs are then ranked anew and
paired with the next word, and so on to four words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm.storage import stored
from fieldpulse.llm.textarrays import mixed

LEAST, TOP, LONGEST = 30, 2000, 4
#: A longer phrase that makes up at least this percentage of a shorter one takes its place.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
#: Two to this power bits tell which runs of words are frequent (8 MB).
TABLE_BITS = 26
#: Ranks along one side of a tile, and the pairs per counter from which a tile is worth its counters.
TILE, FILLED = 1024, 1 / 16
#: Rows whose texts are joined, and bytes of text that are worked on together.
ROWS, SLICE_BYTES = 1000, 1 << 21
UNKNOWN = "und"

_COUNTS = "lang string, phrase string, words int, count long"
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _byte_table(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


_ENDS_PIECE = _byte_table(b".,;:!?\n\x0b\x0c\r")
_ENDS_WORD = _ENDS_PIECE | _byte_table(b" \t")


def split_words(data: np.ndarray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The words of UTF-8 bytes, A to Z in lower case; the byte at which each
    begins; and the number of piece ends before it."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~_ENDS_WORD[data]
    step = np.diff(inside.astype(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    offsets = np.zeros(len(begin) + 1, dtype=np.int32)
    np.cumsum(end - begin, out=offsets[1:])
    words = pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words, begin, np.cumsum(_ENDS_PIECE[data])[begin]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two equally long id arrays, as ``left << 32 | right``, and how often each occurs."""
    if not len(left):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    by_rank, rank = zip(*(_ranked(ids) for ids in (left, right)))
    side = len(by_rank[1]) // TILE + 1
    tile = rank[0] // TILE * side + rank[1] // TILE
    distinct, member, size = np.unique(tile, return_inverse=True, return_counts=True)
    full = size >= TILE * TILE * FILLED
    pairs, counts = [], []
    for at in np.flatnonzero(full):
        here = member == at
        found = np.bincount(rank[0][here] % TILE * TILE + rank[1][here] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(found)
        row, column = distinct[at] // side * TILE + cells // TILE, distinct[at] % side * TILE + cells % TILE
        pairs.append(by_rank[0][row] << 32 | by_rank[1][column])
        counts.append(found[cells])
    rest = ~full[member]
    sparse, times = np.unique(left[rest].astype(np.int64) << 32 | right[rest], return_counts=True)
    return np.concatenate([*pairs, sparse]), np.concatenate([*counts, times])


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids by falling frequency, and the rank of each given one."""
    often = np.bincount(ids)
    by_rank = np.argsort(-often, kind="stable")
    rank = np.empty(len(by_rank), dtype=np.int64)
    rank[by_rank] = np.arange(len(by_rank))
    return by_rank[: np.count_nonzero(often)].astype(np.int64), rank[ids]


def _word_hashes(lang: str, words: list[str]) -> np.ndarray:
    """A hash of each word of a language, the one that ``_word_hash`` gives."""
    head = lang.encode() + b"\t"
    return np.fromiter((xxhash.xxh64_intdigest(head + w.encode(), 42) for w in words), dtype=np.uint64, count=len(words))


def _word_hash() -> Column:
    return F.xxhash64(F.concat("lang", F.lit("\t"), "phrase"))


def _run_hashes(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of runs that go on with one more word."""
    return mixed(run * _HASH_FACTOR + word)


def _known(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether the word or run of each hash may be frequent."""
    bit = hashed & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _slices(texts: list[str]) -> Iterator[tuple[pa.StringArray, np.ndarray, int]]:
    """Words and their pieces for a part of the texts at a time, and how many
    of these words begin runs that are counted now. The last words of a slice
    come again in the next one, so no run is lost or counted twice."""
    data = np.frombuffer("\n".join(texts).encode("utf-8", "replace"), dtype=np.uint8)
    begin = 0
    while begin < len(data):
        end = min(begin + SLICE_BYTES, len(data))
        while True:
            while end < len(data) and not _ENDS_WORD[data[end]]:
                end += 1
            words, at, piece = split_words(data[begin:end])
            if end == len(data) or len(words) >= LONGEST:
                break
            end = min(end + SLICE_BYTES, len(data))
        own = len(words) if end == len(data) else len(words) - LONGEST + 1
        yield words, piece, own
        begin = end if own == len(words) else begin + int(at[own])


def _frequent_words(lang: str, words: pa.StringArray, table: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words, their hashes, and for each word its place among them, or -1 if it cannot be frequent."""
    coded = words.dictionary_encode()
    names, ids = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    hashed = _word_hashes(lang, names)
    return names, hashed, np.where(_known(table, hashed)[ids], ids, -1) if len(ids) else ids


def _begins(run: np.ndarray, single: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` words begin that lie in one piece and may be frequent: the
    shorter runs (``run``, -1 where there is none) that begin here and a word later both are."""
    starts = max(0, len(single) - size + 1)
    one_piece = piece[len(single) - starts :] == piece[:starts]
    return np.flatnonzero(one_piece & (run[:starts] >= 0) & (run[1:][:starts] >= 0) & (single[len(single) - starts :] >= 0))


def _followed(lang: str, texts: list[str], shortest: int, longest: int, tables: list[np.ndarray]) -> Iterator[tuple]:
    """For each slice of the texts and each length from two to ``longest`` words: the length, the distinct words, the runs
    that may be frequent (the place of the run before the last word ``<< 32 |`` that of the word), their hashes, and from
    ``shortest`` words on the places of those that occur and how often."""
    for words, piece, own in _slices(texts):
        names, hashed, single = _frequent_words(lang, words, tables[0])
        # ``run`` holds the id of the run that begins at each word, or -1 where it cannot be frequent.
        run, run_hashed = single, hashed
        for size in range(2, longest + 1):
            at = _begins(run, single, piece, size)
            every, place = np.unique(run[at] << 32 | single[at + size - 1], return_inverse=True)
            longer = _run_hashes(run_hashed[every >> 32], hashed[every & 0xFFFFFFFF])
            if size <= len(tables):
                known = _known(tables[size - 1], longer)
                here = known[place]
                at, place, every, longer = at[here], (np.cumsum(known) - 1)[place[here]], every[known], longer[known]
            found = counts = None
            if size >= shortest:
                now = at[at < own]
                distinct, counts = count_pairs(run[now], single[now + size - 1])
                found = np.searchsorted(every, distinct)
            yield size, names, every, longer, found, counts
            run, run_hashed = np.full(len(single), -1), longer
            run[at] = place


def _runs(lang: str, texts: list[str], longest: int, tables: list[np.ndarray], shortest: int | None = None) -> Iterator[tuple[list[str], int, np.ndarray]]:
    """Phrases, their number of words and how often they occur, of ``shortest`` (else the first length that no table covers) to ``longest`` words."""
    if not tables:
        for words, _, own in _slices(texts):
            coded = words.dictionary_encode()
            yield coded.dictionary.to_pylist(), 1, np.bincount(coded.indices.to_numpy()[:own], minlength=len(coded.dictionary))
        return
    for size, names, every, _, found, counts in _followed(lang, texts, shortest or len(tables) + 1, longest, tables):
        begins = names if size == 2 else phrases
        phrases = [f"{begins[p >> 32]} {names[p & 0xFFFFFFFF]}" for p in every.tolist()]
        if found is not None:
            yield [phrases[i] for i in found.tolist()], size, counts


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
        by_lang = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        yield from by_lang.items()


def _counted(texts: DataFrame, longest: int, tables: list) -> DataFrame:
    """All words without ``tables``, else all runs of two to ``longest`` words that may be frequent."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [t.value for t in tables]
        for lang, some in _texts_by_language(batches):
            for phrases, size, counts in _runs(lang, some, longest, held, 2 if held else 1):
                n = len(phrases)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array(phrases, pa.string()), pa.array([size] * n, pa.int32()), pa.array(counts, pa.int64())],
                    ["lang", "phrase", "words", "count"],
                )

    return texts.mapInArrow(counted, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def _counted_hashes(texts: DataFrame, tables: list) -> DataFrame:
    """``hash`` and ``count`` of all runs that are one word longer than those of the last table and may be frequent."""
    size = len(tables) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [t.value for t in tables]
        for lang, some in _texts_by_language(batches):
            for _, _, _, hashed, found, counts in _followed(lang, some, size, size, held):
                if found is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(hashed[found].view(np.int64)), pa.array(counts, pa.int64())], ["hash", "count"])

    return texts.mapInArrow(counted, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def _bit_table(frequent: DataFrame):
    """The table of frequent words or runs, given by their ``hash``, sent to every task; its size does not depend on their number."""
    bit = F.col("hash").bitwiseAND(F.lit((1 << TABLE_BITS) - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(1 << TABLE_BITS - 3, dtype=np.uint8)
    for row in parts.collect():  # at most 2,048 rows of 4 KB
        begin = (row["part"] - 1) * 4096
        table[begin : begin + 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(table)


def _exact(c) -> Column:
    return F.col(c).cast("decimal(20,0)")


def _part(words: str, begin, length) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` best phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what blanks and the signs ``. , ; : ! ?`` or line ends leave;
    phrases do not reach across such signs. ``a`` is how often the phrase
    occurs, ``l`` and ``r`` how often its two parts do at the cut that makes
    ``score``, the share of 2,000,000 a / (l + r), lowest; ``n`` is the number of
    words in the language. Only phrases that occur ``least`` times count, and
    those that mostly occur within one longer phrase are left out. A null text
    counts as empty, a null language as ``und``. Without phrases there is no row.
    """
    texts = docs.filter(F.col(text) != "").select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    words = stored(_counted(texts, 1, []), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    common = F.col("count") >= least
    single = words.filter(common)
    tables = [_bit_table(single.select(_word_hash().alias("hash")))]
    while len(tables) < LONGEST - 1:
        tables.append(_bit_table(_counted_hashes(texts, tables).filter(common)))
    longer = stored(_counted(texts, LONGEST, tables).filter(common), "run-counts")
    return _best(single.unionByName(longer), totals, top)


def _best(frequent: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    found = frequent.filter("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("each"))
    left, right = (frequent.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)) for part, name in (("left", "l"), ("right", "r")))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", _part("each", F.lit(1), F.col("k")).alias("left"),
        _part("each", F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
    )
    parts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    scaled, both = _exact("a") * F.lit(SCORE_SCALE), _exact("l") + _exact("r")
    score = ((scaled - scaled % both) / both).cast("long")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Every run of words inside a longer phrase, with the most frequent phrase around it.
    inner = found.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))
    )
    around = inner.groupBy("lang", _part("each", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    alone = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (_exact("around") * 100 < _exact("a") * ABSORBED_PERCENT)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
