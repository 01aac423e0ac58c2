"""Byte-level BPE: encoding texts to token ids and decoding ids to bytes.

Pieces (words with their leading blank, numbers, runs of signs, white space,
English contractions) are found without a regular expression. Every code
point has a class, and each position a transition function on the scanner's
state: it either keeps the state or sets it. Composing such functions is
associative, so the state before every character is one running maximum over
the positions that set it. The pieces are then merged pair by pair, lowest
rank first. All new pieces of a batch merge side by side, one pair each per
round, and the merged ids are cached by two 64-bit hashes of the piece.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.llm.textarrays import CHUNK_CHARS, MARK, OTHER, SPACE, char_classes, chunks, codepoints, offsets, text_slices

#: The cache starts afresh when it holds so many pieces, or ids.
CACHED_PIECES, CACHED_IDS = 200_000, 2_000_000
#: Pieces of more bytes merge on their own.
LONG_PIECE = 512
_NEVER = 1 << 30


def piece_starts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The positions at which pieces begin, for texts that begin at ``starts``.

    The rules: a contraction ('s 't 're 've 'm 'll 'd) where a piece begins
    with its apostrophe; a run of letters, numbers or other signs, with one
    blank before it; white space, whose last character stands apart when
    something follows.
    """
    n = len(codes)
    kind = char_classes()[codes]
    kind = np.where(kind == MARK, OTHER, kind)
    cut = np.zeros(n + 3, dtype=bool)
    cut[starts] = True
    head = cut[:n].copy()
    head[1:] |= kind[1:] != kind[:-1]
    apart = kind == SPACE
    apart[:-1] &= (kind[1:] != SPACE) & ~cut[1:n]
    apart[-1:] = False
    head |= apart
    head[1:] &= ~(apart & (codes == 32))[:-1]

    at = np.flatnonzero(head & (codes == 39))
    after = np.concatenate([codes, np.zeros(2, dtype=codes.dtype)])
    one, two = after[at + 1], after[at + 2]
    letters = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for pair in ("re", "ve", "ll"):
        letters[(one == ord(pair[0])) & (two == ord(pair[1])) & ~cut[at + 2]] = 2
    letters[cut[at + 1]] = 0
    at, letters = at[letters > 0], letters[letters > 0]
    if len(at):
        # The state is the end of the contraction that was opened last.
        sets = np.zeros(n, dtype=np.int64)
        sets[at] = at + 1 + letters
        end = np.maximum.accumulate(sets)
        position = np.arange(n)
        inside = position < end
        inside[at] = False
        head = (head & ~inside) | (position == end) & (end > 0)
    return np.flatnonzero(head)


class ByteBpe:
    """An encoder and decoder for one rank file (lines of base64 bytes and rank)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begin = offsets(self.lengths)
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.of_byte = np.array([self.ranks.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        # Every way to build a token from two others, sorted by the two.
        built = sorted(
            (self.ranks[a] << 32 | self.ranks[b], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (a := token[:i]) in self.ranks and (b := token[i:]) in self.ranks
        )
        self.pairs, self.built = np.array([*built, (1 << 62, _NEVER)], dtype=np.int64).T.copy()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.place, self.count = np.zeros(CACHED_PIECES, dtype=np.int64), np.zeros(CACHED_PIECES, dtype=np.int64)
        self.ids, self.held = np.zeros(1 << 16, dtype=np.int32), 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets at which texts begin in it."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            for part in _cut(text):
                parts.append(part)
                owner.append(i)
        ids, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for lo, hi in chunks(parts):
            own, n = self._encode(parts[lo:hi])
            ids.append(own)
            counts.append(n)
            if self.held > CACHED_IDS or len(self.known) > CACHED_PIECES:
                self._forget()
        sizes = np.zeros(len(texts), dtype=np.int64)
        np.add.at(sizes, np.array(owner, dtype=np.int64), np.concatenate(counts))
        return np.concatenate(ids), offsets(sizes)

    def batches(self, texts: pa.Array):
        """Range of texts, ids and offsets, for a part of the texts at a time; null counts as empty."""
        for lo, hi, some in text_slices(texts, 2 * CHUNK_CHARS):
            yield lo, hi, *self.encode(some)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, starts = codepoints(texts)
        if not len(codes):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        heads = piece_starts(codes, starts)
        data = "".join(texts).encode("utf-8", "surrogatepass")
        width = offsets(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64))
        pieces = _binary(data, width[np.append(heads, len(codes))]).dictionary_encode()
        distinct, begins = pieces.dictionary.buffers()[2].to_pybytes(), np.frombuffer(pieces.dictionary.buffers()[1], dtype=np.int32)
        ends = begins[: len(pieces.dictionary) + 1].tolist()
        places = self._places([distinct[a:b] for a, b in zip(ends, ends[1:])])[pieces.indices.to_numpy()]
        ids, total = _gathered(self.ids, self.place[places], self.count[places])
        return ids, np.diff(total[np.searchsorted(heads, starts)])

    def _places(self, pieces: list[bytes]) -> np.ndarray:
        """The cache entry of each of these distinct pieces, new ones merged now."""
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        new = np.flatnonzero(places < 0)
        if len(new):
            merged = self._merge_all([pieces[i] for i in new.tolist()])
            places[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip((pieces[i] for i in new.tolist()), places[new].tolist()))
            ids, counts = merged
            if self.held + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), dtype=np.int32)])
            if len(self.known) > len(self.place):
                more = np.zeros(len(self.known), dtype=np.int64)
                self.place, self.count = np.concatenate([self.place, more]), np.concatenate([self.count, more])
            self.ids[self.held : self.held + len(ids)] = ids
            self.place[places[new]], self.count[places[new]] = self.held + offsets(counts)[:-1], counts
            self.held += len(ids)
        return places

    def _merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and their number per piece."""
        short = [piece if len(piece) <= LONG_PIECE else b"" for piece in pieces]
        ids, counts = self._merged(np.frombuffer(b"".join(short), dtype=np.uint8), offsets([len(piece) for piece in short]))
        if len(long := [i for i, piece in enumerate(short) if not piece]):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in long:
                parts[i] = self._merged_alone(pieces[i])
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, counts

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.built.tolist()))

    def _merged_alone(self, piece: bytes) -> np.ndarray:
        """The ids of one piece: a heap gives the next pair, and links lead from each token to its neighbours."""
        tokens = self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        end = len(tokens)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of = self._pair_ranks.get
        ranks = [rank_of(a << 32 | b, _NEVER) for a, b in zip(tokens, tokens[1:])] + [_NEVER]
        heap = [rank << 32 | at for at, rank in enumerate(ranks) if rank < _NEVER]
        heapq.heapify(heap)
        while heap:
            lowest = heapq.heappop(heap)
            rank, at = lowest >> 32, lowest & 0xFFFFFFFF
            if ranks[at] != rank:
                continue  # one of the two has merged with another since
            gone = after[at]
            tokens[at], tokens[gone], ranks[gone] = rank, -1, _NEVER
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left in (at, before[at]):
                if left >= 0:
                    right = after[left]
                    ranks[left] = rank_of(tokens[left] << 32 | tokens[right], _NEVER) if right < end else _NEVER
                    if ranks[left] < _NEVER:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return np.array([token for token in tokens if token >= 0], dtype=np.int32)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, which is also its rank."""
        pair = left << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.built[found], _NEVER)

    def _merged(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces given as bytes, and their number per piece. In
        every round each piece merges its pair of lowest rank, the leftmost of equals."""
        tokens, owner = self.of_byte[data], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        rank = np.full(len(tokens), _NEVER, dtype=np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._ranks_of(tokens[inner], tokens[inner + 1])
        done = [(owner[:0], tokens[:0])]
        while len(tokens):
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), heads)
            going = lowest >> 32 < _NEVER
            at = lowest[going] & 0xFFFFFFFF
            tokens[at] = rank[at]
            stay = np.repeat(going, np.diff(np.append(heads, len(tokens))))
            done.append((owner[~stay], tokens[~stay]))
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            tokens, owner, rank = tokens[stay], owner[stay], rank[stay]
            for left in (at, at[at > 0] - 1):
                inner = left + 1 < len(tokens)
                inner[inner] = owner[left[inner]] == owner[left[inner] + 1]
                near = left[inner]
                rank[left[~inner]] = _NEVER
                rank[near] = self._ranks_of(tokens[near], tokens[near + 1])
        owner, tokens = (np.concatenate(x) for x in zip(*done))
        return tokens[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(bounds) - 1)

    def token_offsets(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The byte of its text at which every token begins."""
        total = offsets(self.lengths[ids])
        return (total[:-1] - np.repeat(total[starts[:-1]], np.diff(starts))).astype(np.int32)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in one array, and the offsets at which texts begin in it."""
        data, ends = _gathered(self.bytes, self.begin[ids], self.lengths[ids])
        return data, ends[starts]


def _gathered(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` one after the other, and where each begins."""
    ends = offsets(length)
    return values[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])], ends


def _binary(data: np.ndarray | bytes, begins: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data)])


def _cut(text: str):
    """A very long text in parts, cut before a single blank between a letter
    and a further character, where a piece begins whatever surrounds it."""
    begin, at = 0, CHUNK_CHARS
    while (at := text.find(" ", at)) > 0:
        if text[at - 1].isalpha() and at + 1 < len(text) and not text[at + 1].isspace():
            yield text[begin:at]
            begin, at = at, at + CHUNK_CHARS
        else:
            at += 1
    yield text[begin:]


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> ByteBpe:
    """The coder of a rank file, one per worker process."""
    return ByteBpe(rank_file)


def decode_column(ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of token ids stands for; null counts as empty."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        out = [pa.array([], pa.binary())]
        for begin in range(0, len(lists), 256):
            some = lists.slice(begin, 256).fill_null([])
            starts = some.offsets.to_numpy().astype(np.int64)
            data, places = coder(rank_file).decode(some.values.to_numpy()[starts[0] : starts[-1]], starts - starts[0])
            out.append(_binary(data, places))
        return pa.concat_arrays(out)

    return decoded(ids)


def read_ranks(path: str) -> bytes:
    """A rank file, read once where the job starts and shipped with the tasks (about a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text", decoded: bool = False) -> DataFrame:
    """The rows of ``docs`` with their token ids (``ids``) and the byte of the
    text at which each token begins (``offsets``), in place of columns of
    these names. With ``decoded``, also the bytes that the ids decode to.

    Null texts count as empty. Rows leave in small batches, so memory does not
    grow with the number of rows that arrive together.
    """
    added = [("ids", "array<int>"), ("offsets", "array<int>"), ("decoded", "binary")][: 3 if decoded else 2]
    kept = docs.select(*(c for c in docs.columns if c == text or c not in dict(added)))
    place = kept.columns.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(rank_file)
        for batch in batches:
            for lo, hi, ids, starts in bpe.batches(batch.column(place)):
                begins = pa.array(starts, pa.int32())
                new = [pa.ListArray.from_arrays(begins, pa.array(x, pa.int32())) for x in (ids, bpe.token_offsets(ids, starts))]
                if decoded:
                    new.append(_binary(*bpe.decode(ids, starts)))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, *new], [*batch.schema.names, *dict(added)])

    return kept.mapInArrow(encoded, T.StructType([*kept.schema.fields, *(T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added)]))
