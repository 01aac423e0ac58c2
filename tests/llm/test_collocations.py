"""Phrases against a direct count in Python, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldpulse.llm import collocations


def words_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text)]


def expected(rows, least, top=2000):
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for each in words_of(text):
            words[lang or "und"] += len(each)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(each[i : i + size]) for i in range(len(each) - size + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        best = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    words = ["The", "the", "of", "état", "ÉTAT", "naïve", "q", "new", "york", "city", "hall", " x"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", ".\n", " - "]) for _ in range(rng.randrange(60)))
        rows.append((text + "in New York City Hall" * (i % 3), [None, "en", "de"][i % 3]))
    return [*rows, (None, "en"), ("", "fr"), ("a a a a a a a a", "aa"), ("...", "x")]


@pytest.mark.parametrize("filled", [1 / 16, 1e-6])
def test_runs_across_slices_and_tiles(monkeypatch, filled):
    for name, value in (("SLICE_BYTES", 40), ("TILE", 4), ("FILLED", filled)):
        monkeypatch.setattr(collocations, name, value)
    texts = [text for text, lang in made_up_texts() if lang == "en" and text]
    found, direct = Counter(), Counter()
    everything = np.full(1 << collocations.TABLE_BITS - 3, 255, dtype=np.uint8)
    for longest, tables in ((1, []), (2, [everything]), (4, [everything] * 2)):
        for phrases, _, counts in collocations._runs("en", texts, longest, tables):
            found.update(dict(zip(phrases, counts.tolist())))
    for text in texts:
        for each in words_of(text):
            direct.update(" ".join(each[i : i + size]) for size in range(1, 5) for i in range(len(each) - size + 1))
    assert +found == direct


def test_phrases_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, phrase string")
    got = collocations.phrases(docs, least=5)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)


def test_rare_runs_are_counted_by_hash_alone(spark):
    rows = [(text, lang or "und") for text, lang in made_up_texts() if text]
    texts = spark.createDataFrame([(lang, text) for text, lang in rows], "lang string, text string")
    table = spark.sparkContext.broadcast(np.full(1 << collocations.TABLE_BITS - 3, 255, dtype=np.uint8))
    counted = collocations._counted_hashes(texts, [table])
    assert dict(counted.dtypes) == {"hash": "bigint", "count": "bigint"}
    direct = Counter((lang, *pair) for text, lang in rows for each in words_of(text) for pair in zip(each, each[1:]))
    assert sorted(r["count"] for r in counted.collect()) == sorted(direct.values())
    # Only the texts of frequent pairs are counted, with what they make up.
    frequent = collocations._bit_table(counted.filter("count >= 200"))
    runs = collocations._counted(texts, 2, [table, frequent])
    assert {(r["lang"], *r["phrase"].split(" ")): r["count"] for r in runs.collect()} == {p: n for p, n in direct.items() if n >= 200} != {}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.phrases(docs).count() == 0
