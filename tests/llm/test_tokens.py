"""Encoding against the tiktoken library, packing and counting by round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fieldpulse.llm import byte_bpe, packing, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 50256


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.coder(ranks).ranks, special_tokens={})


def test_encoding_equals_the_library(ranks, library):
    parts = ["'", "s", "t", "re", "ll", "'ve", " ", "  ", "\n", "\t", "é", "9", "²", "--", " ", "漢字", "😀", "́", "word", "I'd"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)] + ["", "a" * 3000, "one two " * 300_000]
    bpe = byte_bpe.ByteBpe(ranks)
    ids, starts = bpe.encode(texts)
    assert all(library.encode_ordinary(t) == ids[a:b].tolist() for t, a, b in zip(texts, starts, starts[1:]))
    data, places = bpe.decode(ids, starts)
    assert all(data[a:b].tobytes() == t.encode() for t, a, b in zip(texts, places, places[1:]))


def test_long_words(ranks, library):
    # Two words whose usual polynomial hashes are equal, and words that merge on their own.
    swaps = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    draw = random.Random(2)
    texts = [swaps, swaps.translate(str.maketrans("ab", "ba")), *("".join(draw.choices("abcdeé", k=k)) for k in (511, 512, 513, 5000)), "漢" * 700]
    ids, starts = byte_bpe.ByteBpe(ranks).encode(texts + texts)
    assert all(library.encode_ordinary(t) == ids[a:b].tolist() for t, a, b in zip(texts + texts, starts, starts[1:]))


def test_the_cache_starts_afresh(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 50)
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 200)
    text = " ".join(f"word{i} {i * 7}" for i in range(3000))
    ids, _ = byte_bpe.ByteBpe(ranks).encode([text, text])
    assert ids.tolist() == library.encode_ordinary(text) * 2


def test_every_token_merges_to_itself(ranks):
    bpe = byte_bpe.coder(ranks)
    _, counts = bpe._merged(bpe.bytes, bpe.begin)
    assert (counts == 1).all()


@pytest.fixture()
def docs(spark):
    rows = [(1, "It's a test.", "x"), (2, None, "x"), (3, "", "x"), (None, "no id", "x"), (4, "long " * 900, "x"), (4, "long " * 900, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoded_columns(docs, ranks, library):
    out = byte_bpe.encode_documents(docs, ranks).withColumn("back", byte_bpe.decode_column(F.col("ids"), ranks)).collect()
    for row in out:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert [bytes(row["back"])[a:b] for a, b in zip(row["offsets"], row["offsets"][1:])] == [library.decode_single_token_bytes(i) for i in row["ids"][:-1]]
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0
    both = byte_bpe.encode_documents(docs, ranks, decoded=True)
    assert both.columns == ["doc_id", "text", "ids", "offsets", "decoded"]
    assert all(bytes(row["decoded"]).decode() == (row["text"] or "") for row in both.collect())


def test_best_fit_takes_the_fullest_row_that_has_room():
    draw = np.random.default_rng(2)
    for _ in range(30):
        room = int(draw.integers(1, 40))
        lengths = draw.integers(1, room + 1, 60)
        rows, expected = [], np.zeros(60, dtype=int)
        for part in np.argsort(-lengths, kind="stable"):
            fitting = [left for left in rows if left >= lengths[part]]
            if fitting:
                rows[rows.index(min(fitting))] -= lengths[part]
            else:
                rows.append(room - lengths[part])
            expected[part] = len(rows)
        found = packing.best_fit(lengths, room)
        assert found.max() + 1 == len(rows)
        assert np.bincount(found, lengths).max() <= room


def test_packing_loses_nothing(docs, ranks, library):
    segments = []
    for row in packing.pack_documents(docs, ranks, row_tokens=256, end_id=END).collect():
        ids, places = np.frombuffer(row["input_ids"], np.int32), np.frombuffer(row["position_ids"], np.int32)
        assert len(ids) == 256 and row["n_tokens"] == row["cu_seqlens"][-1] and (ids[row["n_tokens"]:] == END).all()
        for doc, part, a, b in zip(row["doc_ids"], row["parts"], row["cu_seqlens"], row["cu_seqlens"][1:]):
            assert places[a:b].tolist() == list(range(b - a))
            segments.append((doc or 0, part, ids[a:b].tolist()))
    whole = lambda text: library.encode_ordinary(text or "") + [END]
    parts = lambda ids: [ids[i : i + 256] for i in range(0, len(ids), 256)]
    expected = [(r["doc_id"] or 0, i, p) for r in docs.collect() for i, p in enumerate(parts(whole(r["text"])))]
    assert sorted(segments) == sorted(expected)


def test_counts_across_blocks(spark, docs, ranks, library, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 64)
    token_counts.write_token_files(docs.coalesce(1), f"{tmp_path}/tokens", ranks, END)
    got = [(r["doc_id"], r["n_tokens"]) for r in token_counts.count_tokens(spark, f"{tmp_path}/tokens", END).collect()]
    key = lambda x: (x[0] or 0, x[1])
    assert sorted(got, key=key) == sorted(((r["doc_id"], len(library.encode_ordinary(r["text"] or ""))) for r in docs.collect()), key=key)


def test_token_file_without_headers_or_last_end(spark, tmp_path):
    (tmp_path / "train.bin").write_bytes(np.array([5, 6, END, END, 7], "<u2").tobytes())
    rows = token_counts.count_tokens(spark, str(tmp_path), END, id_words=0).orderBy("start").collect()
    assert [(r["start"], r["doc_id"], r["n_tokens"]) for r in rows] == [(0, None, 2), (3, None, 0), (4, None, 1)]
