"""A static binary fuse filter: a set of 64-bit keys in about nine bits each.

Every key owns three cells in neighbouring segments whose exclusive-or is the
key's fingerprint. A member is always found; another key is taken for a
member once in 256 cases.
"""

from __future__ import annotations

import numpy as np

from fieldpulse.llm.textarrays import mixed


def _cells(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, and its fingerprint."""
    h = mixed(keys.astype(np.uint64) + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside = mixed(h)
    cells = np.stack([(first + np.uint64(i)) * np.uint64(segment) + ((inside >> np.uint64(18 * i)) & np.uint64(segment - 1)) for i in range(3)], axis=1)
    return cells.astype(np.int64), (inside >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> dict:
    """The filter of distinct keys, as plain values: seed, segment length, segment count and cells."""
    n = len(keys)
    segment = 1 << min(18, max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    size = (segments + 2) * segment
    for seed in range(1, 1000):
        cells, prints = _cells(keys, seed, segment, segments)
        count = np.bincount(cells.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)
        np.bitwise_xor.at(owner, cells.ravel(), np.repeat(np.arange(n), 3))
        peeled, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            ids, where = np.unique(owner[alone], return_index=True)
            peeled.append((ids, alone[where]))
            touched = cells[ids].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(owner, touched, np.repeat(ids, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(ids) for ids, _ in peeled) == n:
            table = np.zeros(size, dtype=np.uint8)
            for ids, own in reversed(peeled):
                table[own] = prints[ids] ^ np.bitwise_xor.reduce(table[cells[ids]], axis=1)
            return {"seed": seed, "segment": segment, "segments": segments, "cells": table.tobytes()}
    raise ValueError("no filter found: the keys are not distinct")


def contains(found: dict, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be in the set."""
    cells, prints = _cells(keys, found["seed"], found["segment"], found["segments"])
    return np.bitwise_xor.reduce(np.frombuffer(found["cells"], dtype=np.uint8)[cells], axis=1) == prints
