"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. For each bit, a binary
classifier over letter n-grams tells the languages with plus from those with
minus. A text gets the language whose codeword loses least against all
classifiers' margins, each weighted by how well its classifier knows the
language, so a few wrong bits do no harm. A close second codeword flags the
text as ambiguous.

The classifiers are log-odds of n-gram frequencies, counted by Spark over all
training rows; a text counts alike whatever its length. What reaches the
driver is one table of languages by n-gram cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.textarrays import LETTER, MARK, char_classes, codepoints, text_slices

CELLS = 1 << 14
#: A best language whose share against the second is below this is ambiguous.
AMBIGUOUS = 0.55
UNDETERMINED = "und"


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all 2- and 3-grams that begin with a letter or end with one, and the text of each.

    Anything but letters and marks counts as a blank; marks without a letter
    before them do too.
    """
    codes, starts = codepoints([f" {t.lower()}  " for t in texts])
    kind = char_classes()[codes]
    # A mark belongs to what stands before its run of marks.
    base = np.maximum.accumulate(np.where(kind == MARK, 0, np.arange(len(kind))))
    letter = kind[base] == LETTER
    codes = np.where(letter, codes, 32).astype(np.uint32)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    pairs = a * np.uint32(0x01000193) ^ b
    cells = np.concatenate([pairs * np.uint32(0x9E3779B1), (pairs * np.uint32(0x01000193) ^ c) * np.uint32(0x85EBCA77)]) >> np.uint32(18)
    # Grams that begin in a text's last two blanks hold no letter of it.
    keep = np.flatnonzero(letter[:-2] | letter[1:-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))[keep]
    return np.concatenate([cells[: len(a)][keep], cells[len(a) :][keep]]), np.concatenate([owner, owner])


def codewords(languages: int) -> np.ndarray:
    """A row of plus and minus ones per language: all distinct splits for up
    to five languages, else the best separated of several random codes."""
    if languages <= 5:
        splits = range(1, 1 << max(0, languages - 1))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)], dtype=int).reshape(languages, len(splits))
    random = np.random.default_rng(0)
    bits = int(10 * np.log2(languages)) + 1
    best = lambda code: -((code @ code.T) - 2 * bits * np.eye(languages)).max()
    draws = [random.permuted(np.resize([1, -1], (bits, languages)), axis=1).T for _ in range(200)]
    return max(draws, key=best)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str | None], np.ndarray]:
        """Language and share of the best against the second, per text."""
        cells, owner = ngrams(texts)
        counts = np.bincount(owner, minlength=len(texts))
        if not self.languages:
            return [None if n else UNDETERMINED for n in counts], np.zeros(len(texts))
        margins = np.stack([np.bincount(owner, w[cells], minlength=len(texts)) for w in self.weights], axis=1) if len(self.weights) else np.zeros((len(texts), 0))
        margins = np.clip(margins / np.maximum(counts, 1)[:, None], -20, 20)
        loss = np.stack([(t * np.exp(-c * margins)).sum(axis=1) for c, t in zip(self.code, self.trust)], axis=1)
        order = np.argsort(loss, axis=1, kind="stable")
        best = np.take_along_axis(loss, order, axis=1)
        share = best[:, 1] / (best[:, 0] + best[:, 1]) if len(self.languages) > 1 else np.ones(len(texts))
        return [self.languages[i] if n else UNDETERMINED for i, n in zip(order[:, 0], counts)], np.where(counts > 0, share, 0.0)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Train on all rows of ``docs`` with a text and a language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for lo, hi, texts in text_slices(batch.column(0)):
                cells, owner = ngrams(texts)
                share = (1 / np.maximum(np.bincount(owner, minlength=hi - lo), 1))[owner]
                for name in set(names[lo:hi]):
                    own = (names[lo:hi] == name)[owner]
                    sums[name] = sums.get(name, 0) + np.bincount(cells[own], share[own], minlength=CELLS)
        for name, row in sums.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(row[found])], ["lang", "cell", "weight"])

    labelled = docs.select(F.col(text).alias("t"), F.col(language).alias("l")).dropna()
    rows = labelled.mapInArrow(counted, "lang string, cell int, weight double").groupBy("lang", "cell").agg(F.sum("weight")).toPandas()
    languages = sorted(rows["lang"].unique())
    share = np.zeros((len(languages), CELLS))
    share[[languages.index(x) for x in rows["lang"]], rows["cell"]] = rows.iloc[:, 2]
    share = (share + 0.01) / (share + 0.01).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.array([np.log(share[bit > 0].mean(axis=0) / share[bit < 0].mean(axis=0)) for bit in code.T]).reshape(-1, CELLS)
    expected = share @ weights.T  # the margin of each classifier on typical text of each language
    scale = np.abs(expected).mean(axis=0)
    trust = np.maximum(code * expected / scale, 0.05)
    return Model(languages, code, (weights / scale[:, None]).astype(np.float32), trust / trust.sum(axis=1, keepdims=True))


def prediction(text: str, model: Model) -> Column:
    """``lang_pred`` and ``score`` of a text, as in ``identify``."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(column: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for _, _, texts in text_slices(column):
            own, score = model.predict(texts)
            names += own
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return predicted(F.col(text))


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``lang_pred``, ``score`` and ``ambiguous``.

    A null text or one without letters is ``und`` with score 0. When the model
    knows no language, all other texts have a null ``lang_pred`` and score 0.
    """
    return docs.select(F.col(id_column), prediction(text, model).alias("found")).select(
        id_column, "found.lang_pred", "found.score", (F.col("found.score") < AMBIGUOUS).alias("ambiguous")
    )


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from training: a third of the ids, by checksum."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 3 == 1
