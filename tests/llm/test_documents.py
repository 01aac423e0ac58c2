"""Deduplication, scans and filters on small made-up rows, odd ones included."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import binary_fuse, decontamination, exact_dedup, language_id, license_scan, near_duplicates, surrogates, url_filter

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("den", "fil", "gor", "hat", "pum", "sil", "tek", "vos")]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def test_fuse_filter_finds_all_members():
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 30_000)
    for n in (1, 2, 100, 20_000):
        found = binary_fuse.build(keys[:n])
        assert binary_fuse.contains(found, keys[:n]).all()
        assert binary_fuse.contains(found, keys[20_000:]).mean() < 0.02


def test_exact_duplicates(spark):
    rows = [(1, "a"), (2, "b"), (9, "a"), (5, None), (6, ""), (7, "A"), (None, "b"), (None, "only"), (7, "A")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, sha string")
    got = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert got == sorted([
        (1, 9, 2, False), (9, 9, 2, True), (2, 2, 2, True), (None, 2, 2, False), (5, 6, 2, False), (6, 6, 2, True),
        (7, 7, 2, True), (7, 7, 2, True), (None, None, 1, True),
    ], key=str)
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(9, "a"), (2, "b"), (6, ""), (7, "A"), (None, "only")], key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_known_texts_come_from_the_screened_groups(spark, monkeypatch):
    frame = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    snapshot, batch = exact_dedup.build_snapshot(frame((1, "a"), (2, "b"))), frame((3, "a"), (4, "c"), (5, "a"))
    found = lambda: sorted((r["keep_id"], r["rows"]) for r in exact_dedup.add_batch(snapshot, batch).collect())
    assert found() == [(2, 1), (4, 1), (5, 3)]
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, *_: groups.limit(0))
    assert found() == [(1, 1), (2, 1), (4, 1), (5, 2)]


def test_near_duplicates_equal_brute_force(spark):
    texts = [" ".join(prose(i, 60)) for i in range(12)]
    for i in range(40):
        words = prose(i % 4, 60)
        for _ in range(i % 3):
            words[random.Random(i).randrange(60)] = "changed"
        texts.append(" ".join(words) + "!" * (i % 2))
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "two words"), (103, "Two words."), (None, "two words")]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int")).collect()}
    sets = {}
    for name, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        sets[name] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert set(got) == set(sets)
    for a in sets:
        linked = [b for b in sets if b != a and alike(a, b)]
        assert got[a]["n_links"] == len(linked)
        assert all(got[b]["class_id"] == got[a]["class_id"] for b in linked)
    assert got[100]["class_id"] == got[101]["class_id"] == 100 and got[103]["class_id"] == 102


def test_links_at_the_threshold_are_found(spark):
    # Pairs of 5-gram sets with a similarity of 0.80 to 0.82: of 49 words, the last five differ.
    texts = [" ".join(words) for i in range(400) for words in (prose(i, 49), [*prose(i, 44), *prose(1000 + i, 5)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.prefix_length(docs, 0.8) < near_duplicates.prefix_length(docs, 0.95)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sum(r["n_links"] == 1 and r["class_id"] == r["doc_id"] // 2 * 2 for r in rows) >= 0.98 * len(rows)


def test_prefixes_of_texts_too_short_to_differ(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "doc_id long, text string")
    assert near_duplicates.prefix_length(docs, 0.8) == near_duplicates.prefix_length(docs.limit(0), 0.8) == near_duplicates.LONGEST_PREFIX
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_prefixes_are_measured_on_every_text(spark):
    # Three thousand copies of a text whose pair shares a whole path come first.
    texts = [" ".join(prose(i, 49)) for i in range(600)]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    assert near_duplicates.prefix_length(frame(texts[:1]), 0.8) == near_duplicates.LONGEST_PREFIX
    assert near_duplicates.prefix_length(frame(texts[:1] * 3000 + texts), 0.8) == near_duplicates.prefix_length(frame(texts), 0.8) < near_duplicates.LONGEST_PREFIX


def test_large_groups_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    texts = [" ".join([*prose(1, 200), f"end{i}"]) for i in range(30)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"], r["n_texts"]) for r in rows} == {(0, 29, 29)}


def test_benchmark_items_with_edits(spark):
    items = [prose(100 + i, 30) for i in range(5)]
    edited = [*items[1][:10], "other", *items[1][12:]]
    half = items[2][:15]
    docs = [(1, " ".join(prose(1, 50) + items[0])), (2, " ".join(edited + prose(2, 20)).upper()), (3, " ".join(half + prose(3, 40))), (4, None), (5, "")]
    benchmark = spark.createDataFrame([*((i, " ".join(t), 1) for i, t in enumerate(items)), (7, None, 1), (8, "few words", 1)], "item_id long, text string, doc_id int")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in decontamination.find_items(frame, benchmark).collect()) == [(1, 0, 0, 80), (2, 1, 2, 29)]
    assert sorted(r["doc_id"] for r in decontamination.remove_contaminated(frame, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_items(frame, benchmark.limit(0)).count() == 0


def test_short_benchmark_items(spark):
    items = ["Ulm", "who wrote it", "who wrote it", "what is the capital of Peru", "one two three four five six seven"]
    texts = ["x Who wrote it? Who wrote it?", "What is the capital of Peru: Ulm", "who", "wrote it", "zero one two three four five six seven", None]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string").coalesce(1)
    find = lambda least: sorted(tuple(r) for r in decontamination.find_items(frame(texts, "doc_id"), frame(items, "item_id"), least_words=least).collect())
    found = [(0, 1, 0, 4), (0, 2, 0, 4), (1, 0, 0, 7), (1, 3, 0, 6), (4, 4, 0, 8)]
    assert find(1) == found and find(4) == found[3:]


@pytest.mark.parametrize("length", [8, 12, 16, 20, 32, 45])
def test_benchmark_search_reaches_its_recall(length):
    draw = random.Random(length)
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [draw.sample(vocabulary, length) for _ in range(150)]
    index = decontamination.ItemIndex([" ".join(i) for i in items])
    for edits in (0, length // 10, int(decontamination.EDITS * length)):
        texts = []
        for item in items:
            own = list(item)
            for place in draw.sample(range(length), edits):
                own[place] = "other"
            texts.append(" ".join(draw.choices(vocabulary, k=draw.randrange(40)) + own + draw.choices(vocabulary, k=draw.randrange(40))))
        found = {text for text, item, _, _ in index.find(texts) if text == item}
        assert len(found) >= (0.98 if not edits else 0.9 if length >= 12 else 0.75) * len(items)


def test_license_notices(spark):
    # Licence lines made up for the test, some with deliberate typing errors.
    rows = [(1, "x MIT  License, mit-license"), (2, "Relaesed under the MIT Licence"), (3, None), (4, "permit licensed"), (5, "All rights reserved.")]
    found = license_scan.summary(license_scan.find_notices(spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, hits string")))
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found.collect()}
    assert got == {
        1: (5, 2, 1, 3, "mit", "mit"), 2: (5, 0, None, None, "", ""), 3: (0, 0, None, None, "", ""),
        4: (2, 0, None, None, "", ""), 5: (3, 0, None, None, "", "reserved"),
    }
    assert [(h["label"], h["edits"]) for h in license_scan.scan("released under the mit licence", license_scan.NOTICES)[1]] == [("mit", 1)]


def test_telling_words_allow_no_edits():
    # Licence lines made up for the test.
    found = lambda text: {h["label"] for h in license_scan.scan(text, license_scan.NOTICES)[1]}
    assert found("Licensed under CC BY-ND 4.0") == found("released under the MIX license") == set()
    assert found("Licenced under CC BY-NC 4.0") == {"cc-by-nc"} and found("licensed under cc by-sa") == {"cc-by-sa"}


def test_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = language_id.held_out()
    model = language_id.fit(docs.filter(~held_out))
    got = docs.filter(held_out).join(language_id.identify(docs, model), "doc_id").select("lang", "lang_pred").dropna().collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "\u0301 1\u0301")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(odd, model).collect()} == {("und", 0.0)}
    empty = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(odd, empty).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    rows = [(i, t, None) for i, t in enumerate(["some words", "слова", None, "", "12 !"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs))
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == [None, None, "und", "und", "und"]


@pytest.mark.parametrize("languages", [2, 3, 5, 9, 40])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    assert len({tuple(c) for c in code}) == languages and (np.abs(code.sum(axis=0)) < languages).all()


def test_urls(spark):
    rows = [
        "http://Shop.example.ORG/es/1?x", "https://a.org/es/1", "http://b.com/de/2#t", "x", None, "http://example.org/en/17", "http://c.net",
        *(f"http://b.com/de/{i}" for i in range(20)), "http://d.net/de/5", "http://d.net/fr/5", *(f"http://b.com/fr/{i}" for i in range(20)),
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(rows)
    fields = lambda i: (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"])
    assert fields(0) == ("shop.example.org", "/es/1", "example.org/es/", "block")
    assert fields(1) == ("a.org", "/es/1", "org/", "allow")
    assert fields(2) == ("b.com", "/de/2", "com/de/", "block")
    assert fields(3)[:3] == fields(4)[:3] == ("", "", None)
    assert fields(5)[2:] == ("example.org/en/1", "block")
    assert (got[27]["verdict"], got[28]["verdict"]) == ("block", "allow")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_surrogates(spark):
    # Personal data made up for the test.
    rows = [
        (1, "Write to ann.lee@mail.example.com or +1 (377) 555-0271."), (2, "ann.lee@mail.example.com, 10.20.30.40"), (3, None), (4, "nothing"),
        (5, "Mrs. Anna Berg met Mr. Berg"), (6, "Mrs. Berg paid with 2390 4095 0064 8960"), (None, "10.20.30.40"),
    ]
    got = surrogates.pseudonymise(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, entity int"), "key").collect()
    text = {r["doc_id"]: r["text"] for r in got}
    assert [r["n_entities"] for r in got] == [2, 2, 0, 0, 2, 2, 1]
    assert text[3] is None and text[4] == "nothing"
    mail = re.fullmatch(r"Write to ([a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com) or \+\d \(\d{3}\) \d{3}-\d{4}\.", text[1])[1]
    assert text[2] == f"{mail}, {text[None]}" and "ann.lee" not in mail
    first, last, again = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)", text[5]).groups()
    assert first in surrogates.FIRST_NAMES["latin"]["f"].split(",") and last == again != "Berg"
    assert re.fullmatch(rf"Mrs\. {last} paid with \d{{4}} \d{{4}} \d{{4}} \d{{4}}", text[6])


def test_plain_numbers_stay_and_access_keys_go(spark):
    # Numbers, keys and names made up for the test; the card number has a right check digit.
    plain = [
        "ISBN 9783161484100", "built 20240115123045", "order 4539578763621487", "release 10.4.2.1", "Version: 10.4.2.1", "v1.2.3.4", "999.999.999.999", "1.2.3.4.5",
        "AKIA and eyJ", "Dr. who",
    ]
    keys = ["AKIA" + "Q7" * 8, "ghp_" + "aB3" * 12, "xoxb-" + "12345-" * 3 + "abc", "sk_live_" + "x9" * 12, "eyJhbGci.eyJzdWIi.c2ln-_x"]
    personal = [*keys, "4539578763621486", "Dr. Alice Brown", "10.4.2.1"]
    docs = spark.createDataFrame([(i, f"{t}, then") for i, t in enumerate(plain + personal)], "doc_id long, text string")
    got = surrogates.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert [r["text"] for r in got[: len(plain)]] == [f"{t}, then" for t in plain]
    assert [r["n_entities"] for r in got] == [0] * len(plain) + [1] * len(personal)
    text = [r["text"].removesuffix(", then") for r in got[len(plain) :]]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
    for new, old, begin in zip(text, keys, ("AKIA", "ghp_", "xoxb-", "sk_live_", "eyJ")):
        assert new != old and new.startswith(begin) and shape(new) == shape(old)
    first, last = re.fullmatch(r"Dr\. (\w+) (\w+)", text[-2]).groups()
    assert first in surrogates.FIRST_NAMES["latin"]["n"] and last != "Brown"


def test_cheap_looks_at_a_text_lose_no_entity(spark):
    # Personal data and access keys made up for the test, joined at random; some have no digit.
    parts = [
        "Mr. ", "Dr ", "Señora ", "Господин\n", "van ", "O'Brien", "Ann Lee", "Иван", "AKIA", "ASIA", "AIza", "ABCDEFGHIJKLMNOP", "QWERTYUIOPASDFGHJKLZXCVBNMQWERTYUIO", "ghp_", "github_pat_",
        "xoxb-", "sk_live_", "eyJhbGci.eyJzdWIi.abc", "a1b2c3d4" * 4, "GB29 NWBK 6016 1331", "123-45-6789", "4111 1111 1111 1111", "10.4.2.1", "+49 30 1234567", "ann@mail.example.com",
        "z" * 70, "电话", "version ", *" .,-@_:7e中",
    ]
    rng = random.Random(7)
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(5000))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    kinds = "|".join(f"(?:{p})" for p in surrogates.KINDS.values())
    got = docs.select(surrogates._matched(F.col("text")).alias("got"), F.regexp_extract_all("text", F.lit(kinds), F.lit(0)).alias("all"))
    assert got.filter("size(all) > 0").count() > 2000 and got.filter("got IS DISTINCT FROM all").count() == 0


def test_texts_without_a_sign_are_not_searched(spark):
    docs = spark.createDataFrame([(1, "nothing")], "doc_id long, text string")
    plan = surrogates.pseudonymise(docs, "key")._jdf.queryExecution().optimizedPlan().toString()
    found = re.search(r"(.{0,600})AS _found#", plan)[1]
    assert "Contains(text" in plan and "RLIKE(text" in plan, found


def test_entities_next_to_letters(spark):
    # Personal data made up for the test.
    phone, mail = "+86 138 1234 5678", "ann.lee@mail.example.com"
    entities = ["+49 30 1234567", phone, phone, "10.20.30.40", "2390 4095 0064 8960", "123-45-6789", mail, mail, "DE89 3704 0044 0532 0130 00", "0123456789abcdef" * 2]
    around = [("Tel", ""), ("电话", ""), ("电话", "谢谢"), ("地址", "是"), ("Card", "x"), ("号", "号"), ("字" * 90, ""), (phone, ""), ("账户", "是"), ("密钥", "是")]
    rows = [(i, a + e + b) for i, (e, (a, b)) in enumerate(zip(entities, around))]
    got = surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").orderBy("doc_id").collect()
    for row, entity, (before, after) in zip(got, entities, around):
        assert row["n_entities"] == 1 + (before == phone) and entity not in row["text"] and phone not in row["text"]
        assert row["text"].endswith(after) and (row["text"].startswith(before) or "@" in row["text"])


def test_whole_names_and_their_later_mentions(spark):
    # Names made up for the test.
    rows = [
        "Mr. O'Brien", "Mrs. Anna Smith-Jones", "Mr McDonald", "Señor Juan Carlos Pérez", "Mr. J. Smith", "Herr Dr. Ludwig van Berg", "Mr. de Boer",
        "Mr. Peter Holm's car. Then Holm left, Peter Holm said. Holmes stays.", "Mr Holm Mrs Berg",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    text = [r["text"] for r in surrogates.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    shapes = [
        r"Mr\. [A-Z]'[A-Z][a-z]{4,}", r"Mrs\. \w+ [A-Z][a-z]{4}-[A-Z][a-z]{4,}", r"Mr [A-Z][a-z][A-Z][a-z]{5,}", r"Señor \w+ \w+ \w+", r"Mr\. [A-Z][a-z]*\. \w+",
        r"Herr Dr\. \w+ van \w+", r"Mr\. de \w+", r"Mr\. (\w+) (\w+)'s car\. Then \2 left, \1 \2 said\. Holmes stays\.", r"Mr \w+ Mrs \w+",
    ]
    assert all(re.fullmatch(shape, t) for shape, t in zip(shapes, text)), text
    real = "Brien Anna Smith Jones Donald Juan Carlos Pérez J. Ludwig Berg Boer Peter Holm".split()
    assert not [(r, t) for t in text for r in real if re.search(rf"(?<!\w){re.escape(r)}(?!\w)", t)]


def test_first_names_stay_distinct(spark):
    # Names made up for the test, more than there are listed first names.
    rows = [(i, f"Mr {a}{b} Smith") for i, (a, b) in enumerate((a, b) for a in ("Ba", "Ke", "Lo", "Mi", "Nu") for b in ("den", "fil", "gor", "hat", "pum", "sil"))]
    got = surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len({r["text"] for r in got}) == len(rows) and len({r["text"].split()[-1] for r in got}) == 1


def test_surrogates_stay_distinct(spark):
    # Names and account numbers made up for the test; two-letter names often meet at the first attempt.
    names = [f"{a}{b}" for a in "ABCDEFGHIJ" for b in "aeiou"]
    rows = [(i, f"Mr. {n} and Mrs. Anna {n} share AB{i:02} 1234 5678 9012") for i, n in enumerate(names)]
    got = surrogates.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    found = [re.fullmatch(r"Mr\. (\w+) and Mrs\. \w+ (\w+) share ([A-Z]{2}\d\d \d{4} \d{4} \d{4})", r["text"]).groups() for r in got]
    assert all(a == b for a, b, _ in found)
    given = {a for a, _, _ in found}
    assert len(given) == len(names) and not given & set(names)
    assert len({c for _, _, c in found}) == len(names)
