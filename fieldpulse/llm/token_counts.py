"""Token counts of documents in flat token files that have no index.

A token file is a sequence of little-endian 16-bit ids in which every document
ends with the end-of-document id. Files are read in blocks; in each, the ends
are found by one vectorised comparison. A document that began in an earlier
block is closed by a prefix scan over the blocks of its file, which carries the
last open beginning forward.

Documents may begin with header ids that hold their number (``ID_WORDS`` of 13
bits each, so never the end id); ``write_token_files`` writes such files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpulse.llm.byte_bpe import coder

#: Ids before a document's tokens that hold its number.
ID_WORDS = 5
#: Marks a document without a number, in place of the first id word.
NO_ID = 1 << 13
BLOCK_TOKENS = 1 << 20
#: Documents per token file at most, so that a file stays far below the two gigabytes that one row can hold.
FILE_DOCUMENTS = 100_000


def _id_words(ids: list) -> np.ndarray:
    values = np.array([x or 0 for x in ids], dtype=np.int64).astype(np.uint64)
    words = np.stack([values >> np.uint64(13 * i) & np.uint64(NO_ID - 1) for i in range(ID_WORDS)], axis=1).astype("<u2")
    words[[x is None for x in ids], 0] = NO_ID
    return words


def write_token_files(docs: DataFrame, folder: str, rank_file: bytes, end_id: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode the texts of ``docs`` (null: empty) into token files under
    ``folder``, each document headed by its number. The vocabulary and
    ``end_id`` must fit 16 bits."""

    @F.arrow_udf("binary")
    def record(numbers: pa.Array, texts: pa.Array) -> pa.Array:
        heads, out = _id_words(numbers.to_pylist()), []
        for lo, _, ids, starts in coder(rank_file).batches(texts):
            ids = ids.astype("<u2")
            out += [heads[lo + i].tobytes() + ids[a:b].tobytes() for i, (a, b) in enumerate(zip(starts, starts[1:]))]
        return pa.array(out, pa.binary())

    # The text writer puts its line separator after every value, here the two bytes of the end id.
    ends = end_id.to_bytes(2, "little").decode("latin-1")
    rows = docs.select(record(F.col(id_column).cast("long"), F.col(text)).cast("string").alias("value"))
    rows.write.options(lineSep=ends, encoding="ISO-8859-1", maxRecordsPerFile=FILE_DOCUMENTS, compression="none").text(folder)


def count_tokens(spark: SparkSession, folder: str, end_id: int, id_words: int = ID_WORDS) -> DataFrame:
    """A row per document in the token files under ``folder``: ``file``,
    ``start`` (its first token in the file), ``doc_id`` and ``n_tokens``
    without header and end.

    With ``id_words=0`` files have no headers and ``doc_id`` is null. A last
    document without an end id ends with its file. Empty files have no documents.
    Files may have any name that does not begin with a dot or an underscore. A
    file of more than two gigabytes fails the job, since it is read as one row.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"file": batch.column(0), "block": batch.column(1), "docs": [], "first_end": [], "open": []}
            for number, total, data in zip(*(batch.column(i) for i in (1, 2, 3))):
                base, total = number.as_py() * BLOCK_TOKENS, total.as_py()
                tokens = np.frombuffer(data.as_buffer(), dtype="<u2")
                own = min(BLOCK_TOKENS, total - base)
                ends = np.flatnonzero(tokens[:own] == end_id)
                if base + own == total and tokens[own - 1] != end_id:
                    ends = np.append(ends, own)
                starts = np.concatenate([[0] if base == 0 else [], ends + 1]).astype(np.int64)
                starts = starts[base + starts < total]
                heads = np.zeros(len(starts), dtype=np.uint64)
                for i in range(id_words):
                    heads |= tokens[starts + i].astype(np.uint64) << np.uint64(13 * i)
                named = tokens[starts] != NO_ID if id_words else np.zeros(len(starts), dtype=bool)
                heads = [int(h) if n else None for h, n in zip(heads.astype(np.int64), named)]
                closing = ends if base == 0 else ends[1:]
                whole = [{"start": base + a, "doc_id": h, "n_tokens": b - a - id_words} for a, b, h in zip(starts.tolist(), closing.tolist(), heads)]
                out["docs"].append(whole)
                out["first_end"].append(base + int(ends[0]) if len(ends) else None)
                out["open"].append({"start": base + int(starts[-1]), "doc_id": heads[-1]} if len(starts) > len(whole) else None)
            place = [("start", pa.int64()), ("doc_id", pa.int64())]
            types = (pa.string(), pa.int64(), pa.list_(pa.struct([*place, ("n_tokens", pa.int64())])), pa.int64(), pa.struct(place))
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(out.values(), types)], list(out))

    files = spark.read.format("binaryFile").load(folder).filter("length > 1")
    size = F.lit(2 * BLOCK_TOKENS)
    blocks = files.select("path", "content", (F.col("length") / 2).cast("long").alias("total")).select(
        "path", "total", "content", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / BLOCK_TOKENS))).alias("block")
    )
    # A header may lie beyond the end of the block in which its document begins.
    data = F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(2 * (BLOCK_TOKENS + id_words + 1)))
    found = blocks.select(F.col("path").alias("file"), "block", "total", data.alias("data")).mapInArrow(
        scanned,
        "file string, block long, docs array<struct<start:long,doc_id:long,n_tokens:long>>, first_end long, open struct<start:long,doc_id:long>",
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("open", ignorenulls=True).over(before)
    stitched = F.when(
        (F.col("block") > 0) & F.col("first_end").isNotNull() & F.col("carried").isNotNull(),
        F.array(F.struct(F.col("carried.start").alias("start"), F.col("carried.doc_id").alias("doc_id"), (F.col("first_end") - F.col("carried.start") - id_words).alias("n_tokens"))),
    )
    every = found.withColumn("carried", carried).select("file", F.explode(F.concat(F.coalesce(stitched, F.expr("slice(docs, 1, 0)")), "docs")).alias("doc"))
    return every.select("file", "doc.start", "doc.doc_id", "doc.n_tokens")
