"""Fuzzy search for short licence notices.

A notice that may differ in k characters is split into k + 1 seeds; by the
pigeonhole principle at least one of them occurs unchanged wherever the notice
does. Exact searches for the seeds locate candidates, and the regex library's
bounded-error matching verifies each and gives its span and number of edits.
Phrases with no edits allowed are their own single seed and need no
verification.

Texts are compared as words in lower case (A to Z), joined by single blanks.
Words are runs of letters, digits and all characters outside ASCII.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII characters that part words, as a translation to blanks; upper case becomes lower case.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, what it shows, the edits allowed, and the
    words among them that tell it from other licences and so allow none."""

    label: str
    phrase: str
    edits: int = 0
    telling: str = ""


PHRASES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

NOTICES = (
    Notice("mit", "released under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache", "licensed under the apache license version 2 0", 3),
    Notice("gpl", "licensed under the gnu general public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("cc-by-nc", "licensed under cc by nc", 1, "by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", 1, "by sa"),
    Notice("reserved", "all rights reserved", 1),
)

HIT = "struct<label:string,phrase:string,edits:int,allowed:int,first_word:long,matched:string>"


def words(text: str) -> bytes:
    """The words of a text, each with a blank before and after it."""
    return b" " + b" ".join(text.encode("utf-8", "surrogatepass").translate(_WORDS).split()) + b" "


@lru_cache(maxsize=256)
def _search(notice: Notice) -> tuple[list[tuple[int, bytes]], regex.Pattern]:
    """The seeds of a notice with their places in it, and the pattern that verifies."""
    phrase = notice.phrase.encode()
    cuts = [len(phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])], regex.compile(b"(?e)(?:%s){e<=%d}" % (regex.escape(phrase, literal_spaces=True), notice.edits))


def _places(found: bytes, text: bytes):
    at = text.find(found)
    while at >= 0:
        yield at
        at = text.find(found, at + 1)


def _spans(text: bytes, notice: Notice):
    """Start, end and edits of every place of ``notice``; places do not overlap."""
    if not notice.edits:
        for at in _places(b" %s " % notice.phrase.encode(), text):
            yield at + 1, at + 1 + len(notice.phrase.encode()), 0
        return
    seeds, pattern = _search(notice)
    near = sorted({max(0, at - begin - notice.edits) for begin, seed in seeds for at in _places(seed, text)})
    size, done = len(notice.phrase.encode()) + 2 * notice.edits, 0
    while near:
        begin = max(near[0], done)
        end = near.pop(0) + size
        while near and near[0] <= end:  # overlapping candidates are read as one stretch
            end = near.pop(0) + size
        for match in pattern.finditer(text, begin, min(end, len(text))):
            done = match.end()
            around = text[max(0, match.start() - 1) : done + 1]
            if not notice.telling or b" %s " % notice.telling.encode() in around:
                yield match.start(), done, sum(match.fuzzy_counts)


def scan(text: str, notices: tuple[Notice, ...]) -> tuple[int, list[dict]]:
    """The number of words, and every place of every notice."""
    line = words(text)
    hits = []
    for notice in notices:
        seen, at = 0, 0
        for begin, end, edits in _spans(line, notice):
            seen, at = seen + line.count(b" ", at, begin + 1), begin + 1
            hits.append({
                "label": notice.label, "phrase": notice.phrase, "edits": edits, "allowed": notice.edits,
                "first_word": seen - 1, "matched": line[begin:end].decode("utf-8", "replace").strip(),
            })
    return max(0, line.count(b" ") - 1) if line.strip() else 0, hits


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_words`` and ``hits``, one struct per place
    with label, phrase, edits found and allowed, the index of the first word
    (from 0) and the words matched. Null texts count as empty; texts without a
    notice have an empty array. Other columns are not read."""

    @F.arrow_udf(f"struct<n_words:long,hits:array<{HIT}>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("hits", pa.list_(pa.struct([
                ("label", pa.string()), ("phrase", pa.string()), ("edits", pa.int32()), ("allowed", pa.int32()),
                ("first_word", pa.int64()), ("matched", pa.string()),
            ]))),
        ])
        return pa.array([dict(zip(("n_words", "hits"), scan(t.as_py() or "", notices))) for t in texts], kind)

    return docs.select(F.col(id_column), found(F.col(text)).alias("found")).select(id_column, "found.*")


def summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The result of ``find_notices`` in one line per row: places of exact
    phrases (number, smallest and largest first word, labels), all labels, and
    a score, the best share of a phrase's characters found unchanged."""
    exact = F.filter("hits", lambda h: h["allowed"] == 0)
    starts = F.transform(exact, lambda h: h["first_word"])
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")
    return found.select(
        id_column,
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("hits")).alias("labels"),
        F.coalesce(F.array_max(F.transform("hits", lambda h: 1 - h["edits"] / F.length(h["phrase"]))), F.lit(0.0)).alias("score"),
    )
