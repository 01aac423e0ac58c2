"""Texts as flat numpy arrays, so that per-character work runs vectorised.

A batch of texts is joined into one array of code points with the offset of
every text. Batches are cut at about a quarter of a million characters, so
working arrays stay small whatever the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)
#: Characters that are worked on together; the working arrays take about a hundred bytes for each.
CHUNK_CHARS = 1 << 18
#: Rows of an Arrow batch that are turned into strings together.
SLICE_ROWS = 512

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space, mark or other."""
    every = "".join(map(chr, range(0x110000)))
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+"), (MARK, r"\p{M}+")):
        for found in regex.finditer(pattern, every):
            table[found.start() : found.end()] = kind
    return table


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``limit`` characters each; a
    longer text has a range of its own."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def text_slices(column: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int, list[str]]]:
    """Ranges of rows with their texts, about ``limit`` characters at a time, so
    that a large Arrow batch is never held as Python strings as a whole. A null
    text counts as empty."""
    for at in range(0, len(column), SLICE_ROWS):
        texts = [text or "" for text in column.slice(at, SLICE_ROWS).to_pylist()]
        for lo, hi in chunks(texts, limit):
            yield at + lo, at + hi, texts[lo:hi]


def codepoints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, and the offsets at which texts begin (one more at the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, offsets([len(t) for t in texts])


def offsets(lengths) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values (the finaliser of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(log_size: int, inverse: bool) -> np.ndarray:
    out = np.full(1 << log_size, _PRIME_INVERSE if inverse else _PRIME, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slice_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``codes``, from one running polynomial over all of it."""
    log_size = max(20, len(codes).bit_length())
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(log_size, False)[: len(codes)], out=total[1:])
    return mixed((total[end] - total[begin]) * _powers(log_size, True)[begin])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets at which the words of each text begin.

    Words are runs of letters, marks and numbers, compared without case.
    """
    codes, starts = codepoints([t.lower() for t in texts])
    kind = char_classes()[codes]
    inside = (kind == LETTER) | (kind == NUMBER) | (kind == MARK)
    cut = np.zeros(len(codes) + 1, dtype=bool)
    cut[starts] = True
    head = inside.copy()
    head[1:] &= ~inside[:-1] | cut[1:-1]
    tail = inside.copy()
    tail[:-1] &= ~inside[1:] | cut[1:-1]
    first, last = np.flatnonzero(head), np.flatnonzero(tail)
    hashes = slice_hashes(codes, first, last + 1)
    return hashes, np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted. A shorter
    text has one shingle of all its words, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * _PRIME + words[i : i + len(out)]
    return np.unique(mixed(out))
