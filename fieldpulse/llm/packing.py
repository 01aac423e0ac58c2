"""Packing token sequences into rows of fixed length for training.

Documents longer than a row are split without loss into parts of a row each.
The parts are placed in order of decreasing length, each into the open row
with the least room that still holds it (best fit decreasing). A segment tree
over the possible amounts of room finds that row in logarithmic time.

Each task packs the documents it reads, block after block, so no document is
shuffled and memory is bounded by the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.byte_bpe import coder
from fieldpulse.llm.textarrays import offsets

#: Tokens that a task packs together.
BLOCK_TOKENS = 2_000_000

PACKED = (
    "doc_ids array<long>, parts array<int>, n_tokens int, input_ids binary, cu_seqlens array<int>, position_ids binary"
)


def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """The row of every part, for parts of at most ``room`` tokens."""
    leaves = 1 << int(room).bit_length()
    filled = bytearray(2 * leaves)  # whether a row with this much room exists, by range of room
    rows: list[list[int]] = [[] for _ in range(room + 1)]
    out, opened = np.zeros(len(lengths), dtype=np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for part, length in zip(order.tolist(), lengths[order].tolist()):
        # Climb until a range to the right holds a row, then descend to its smallest.
        at = leaves + length
        if not filled[at]:
            while at > 1 and (at & 1 or not filled[at + 1]):
                at >>= 1
            if at > 1:
                at += 1
                while at < leaves:
                    at = 2 * at + (not filled[2 * at])
        if at > 1:
            left = at - leaves
            row = rows[left].pop()
            if not rows[left]:
                filled[at] = 0
                while at > 1:
                    at >>= 1
                    filled[at] = filled[2 * at] | filled[2 * at + 1]
        else:
            left, row, opened = room, opened, opened + 1
        out[part] = row
        if left > length:
            rows[left - length].append(row)
            at = leaves + left - length
            while at and not filled[at]:
                filled[at] = 1
                at >>= 1
    return out


def pack(ids: np.ndarray, starts: np.ndarray, doc_ids: list, row_tokens: int, padding: int) -> dict[str, list]:
    """Pack documents that begin at ``starts`` in ``ids``, as columns of ``PACKED``."""
    lengths = np.diff(starts)
    pieces = -(-lengths // row_tokens)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    part = np.arange(len(doc)) - np.repeat(offsets(pieces)[:-1], pieces)
    begin = starts[:-1][doc] + part * row_tokens
    size = np.minimum(row_tokens, starts[1:][doc] - begin)
    row = best_fit(size, row_tokens)
    order = np.argsort(row, kind="stable")
    rows = offsets(np.bincount(row))
    out = {name.split()[0]: [] for name in PACKED.split(", ")}
    for lo, hi in zip(rows, rows[1:]):
        own = order[lo:hi]
        ends = offsets(size[own])
        line, places = np.full(row_tokens, padding, dtype=np.int32), np.zeros(row_tokens, dtype=np.int32)
        for segment, to in zip(own, ends):
            line[to : to + size[segment]] = ids[begin[segment] : begin[segment] + size[segment]]
            places[to : to + size[segment]] = np.arange(size[segment])
        for name, value in zip(out, ([doc_ids[i] for i in doc[own]], part[own], ends[-1], line.tobytes(), ends, places.tobytes())):
            out[name].append(value)
    return out


def pack_documents(
    docs: DataFrame, rank_file: bytes, row_tokens: int = 2048, end_id: int | None = None, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode and pack the texts of ``docs``.

    One row per packed sequence: ``doc_ids`` and ``parts`` (which part of its
    document each segment is, from 0), ``n_tokens`` without padding,
    ``input_ids`` and ``position_ids`` (``row_tokens`` little-endian 32-bit
    integers each; positions restart at 0 with every segment), and
    ``cu_seqlens``, where segments begin, with the end of the last one.

    Every document ends with ``end_id`` (by default the first id after the
    vocabulary), which also pads; so an empty or null text is one token.
    Repeated rows are packed as often as they occur.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(rank_file)
        end = len(bpe.lengths) if end_id is None else end_id
        held: list[np.ndarray] = []
        names: list = []

        def flushed() -> pa.RecordBatch:
            columns = pack(np.concatenate(held), offsets([len(x) for x in held]), names, row_tokens, end)
            types = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), types)], list(columns))

        size = 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for lo, hi, ids, starts in bpe.batches(batch.column(1)):
                for name, a, b in zip(doc_ids[lo:hi], starts, starts[1:]):
                    held.append(np.append(ids[a:b], np.int32(end)))
                    names.append(name)
                    size += len(held[-1])
                    if size >= BLOCK_TOKENS:
                        yield flushed()
                        held, names, size = [], [], 0
        if held:
            yield flushed()

    return docs.select(F.col(id_column).cast("long"), F.col(text)).mapInArrow(packed, PACKED)
