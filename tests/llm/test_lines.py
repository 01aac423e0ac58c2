"""Shared lines against a direct count in Python, on made-up rows."""

import random

from fieldpulse.llm import line_dedup, skew

BLANKS = " \t\n\x0b\x0c\r"


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, least_documents=3, least_chars=20):
    holders = {}
    for i, (number, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            key = lowered(line).strip(BLANKS)
            if len(key) >= least_chars:
                holders.setdefault(key, {})[i] = -1 if number is None else number
    out = []
    for number, text in rows:
        lines = (text or "").split("\n")
        rank = -1 if number is None else number
        gone = lambda line: len(h := holders.get(lowered(line).strip(BLANKS), {})) >= least_documents and max(h.values()) != rank
        kept = [line for line in lines if not gone(line)]
        out.append((number, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_SHARE", 12)  # so that some keys count as common ones
    rng = random.Random(3)
    menu = ["Home | About | Contact us", "  HOME | about | Contact us\r", "ÄÖÜ geteilte Zeile mit Umlaut", "äÖÜ geteilte Zeile mit Umlaut",
            "short line", "", " All rights reserved by us ", "nineteen characters", "exactly twenty chars"]
    rows = [(i, "\n".join(rng.choices([*menu, f"a line of document {i} alone"], k=rng.randrange(1, 9)))) for i in range(60)]
    rows += [(60 + i, menu[0]) for i in range(40)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "Home | About | Contact us\n" * 3), (7, menu[0] + "\nother"), (7, menu[0] + "\nother"), (None, menu[2] + "\nx")]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, line string, n_lines int")
    found = line_dedup.drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()), key=str) == expected(rows)


def test_a_line_that_only_rows_without_an_id_hold_stays(spark):
    docs = spark.createDataFrame([(None, "a line without any document id")] * 4, "doc_id long, text string")
    assert {r["n_dropped"] for r in line_dedup.drop_shared_lines(docs).collect()} == {0}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_shared_lines(docs).count() == 0
