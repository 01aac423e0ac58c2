"""All steps of the corpus pipeline on made-up documents with odd ids."""

import random

import corpus_pipeline
from tests.llm.test_documents import prose


def sentence(seed: int, words: int = 40) -> str:
    return " ".join(prose(seed, words))


def test_only_copies_and_benchmark_passages_go(spark, tmp_path):
    item = sentence(500, 20)
    edited = sentence(1).split()
    edited[20] = "changed"
    rows = [
        (1, sentence(1, 120)), (2, sentence(1, 120)), (3, sentence(1, 120) + " end"),  # an exact and a near copy
        (1, sentence(2)), (2, sentence(3)), (3, sentence(4)),       # unrelated texts under the same ids
        (None, sentence(5)), (None, sentence(6)), (None, sentence(6)), # no id: two texts and a copy
        (7, sentence(7) + " " + item), (7, sentence(8)), (None, item + " " + sentence(9)),  # benchmark passages
        (8, sentence(10) + " yes"), (9, None), (10, "123 !"), (11, ""),
    ]
    docs = spark.createDataFrame([(*r, None, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, item), (2, "yes"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns, name
    kept = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    clean = [(1, sentence(2)), (2, sentence(3)), (3, sentence(4)), (None, sentence(5)), (None, sentence(6)), (7, sentence(8)), (8, rows[12][1])]
    family = [row for row in kept if row not in clean]
    assert len(kept) == len(clean) + 1 and family[0] in rows[:3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept)


def test_languages_are_filled_in_and_chosen(spark):
    draw = random.Random(4)
    words = {"en": ["the", "house", "with", "garden"], "de": ["das", "haus", "mit", "garten"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), None if i % 5 == 0 else lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.with_language(spark, docs, "").collect()
    assert len(found) == len(rows)
    assert all((r["lang"] == "de") == bool(set(r["text"].split()) & {"das", "haus", "mit", "garten"}) for r in found)
    assert {r["lang"] for r in corpus_pipeline.with_language(spark, docs, "", languages=("de",)).collect()} == {"de"}


def test_unlabelled_documents_stay(spark):
    rows = [(i, t, None) for i, t in enumerate(["some words", "слова", None, "", "12 !"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in corpus_pipeline.with_language(spark, docs, "").collect()) == rows[:2]


def test_near_copies_behind_many_equal_texts(spark):
    # Of 49 words, the last five of each pair differ; three thousand copies of one other text come first.
    draw = lambda seed, words: random.Random(seed).choices([f"word{i}" for i in range(500)], k=words)
    pairs = [" ".join(words) for i in range(600) for words in (draw(i, 49), [*draw(i, 44), *draw(1000 + i, 5)])]
    docs = spark.createDataFrame(list(enumerate([" ".join(draw(5000, 49))] * 3000 + pairs)), "doc_id long, text string").coalesce(1)
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() <= 1 + 1.005 * 600


def test_near_copies_beside_a_large_class(spark):
    # Of 49 words, the last five of each pair differ; three thousand texts are near copies of one other text.
    draw = lambda seed, words: random.Random(seed).choices([f"word{i}" for i in range(500)], k=words)
    pairs = [" ".join(words) for i in range(600) for words in (draw(i, 49), [*draw(i, 44), *draw(1000 + i, 5)])]
    large = [" ".join([*draw(5000, 49), f"end{i}"]) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(large + pairs)), "doc_id long, text string")
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() <= 1 + 1.005 * 600
