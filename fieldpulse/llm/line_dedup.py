"""Dropping lines that many documents share, such as menus and notices.

Every line is compared by its key: the line without blanks around it, in lower
case as far as A to Z go. The keys are hashed and the distinct documents of each
hash counted. Where a key is in enough documents, only the document with the
largest id keeps its lines; the others are put together again without them.

The text itself is shuffled once, to meet the places of its dropped lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.skew import join_common_keys
from fieldpulse.llm.storage import stored

LEAST_DOCUMENTS, LEAST_CHARS = 3, 20
BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _keys(text: Column) -> Column:
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _digest(text) -> Column:
    return F.unhex(F.md5(text))


def drop_shared_lines(
    docs: DataFrame, text: str = "text", id: str = "doc_id",
    least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """The rows of ``docs`` with ``text`` rid of shared lines, and the columns
    ``n_lines`` (before) and ``n_dropped`` in place of any of these names.

    A key of at least ``least_chars`` characters in at least ``least_documents``
    rows loses its lines everywhere but in the largest id that holds it. A null
    text counts as one empty line. Each row counts as a document, and rows of
    one id keep or lose a line together; a row without an id ranks below all
    others. A text that loses all its lines becomes empty.
    """
    own = docs.select(F.col(id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    in_documents = own.select("_id", F.explode(F.array_distinct(_keys(F.col("_text")))).alias("key"))
    shared = stored(
        in_documents.filter(F.length("key") >= least_chars)
        .groupBy(_digest("key").alias("line"))
        .agg(F.count(F.lit(1)).alias("documents"), F.max("_id").alias("keeper"))
        .filter(F.col("documents") >= least_documents),
        "shared-lines",
    )
    # Rows of one id may hold different texts, so a digest tells these apart.
    placed = (
        own.select("_id", _digest("_text").alias("_version"), F.posexplode(_keys(F.col("_text"))).alias("place", "key"))
        .filter(F.length("key") >= least_chars)
        .select("_id", "_version", "place", _digest("key").alias("line"), F.struct("_id", "place").alias("_each"))
    )
    dropped = (
        join_common_keys(placed, shared, "line", "documents", "_each")
        .filter(F.col("documents").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("_id")))
        .groupBy("_id", "_version")
        .agg(F.sort_array(F.collect_set("place")).alias("_places"))
    )
    whole = docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    met = whole.join(
        dropped, F.col("_row")[id].eqNullSafe(F.col("_id")) & (_digest("_text") == F.col("_version")), "left"
    ).select("_row", "_places", F.split("_text", "\n").alias("_lines"))
    # The lines between two dropped ones stay together as one slice.
    begins = F.concat(F.array(F.lit(-1)), "_places")
    between = F.transform(
        begins,
        lambda at, i: F.slice("_lines", at + 2, F.coalesce(F.get("_places", i), F.size("_lines")) - at - 1),
    )
    kept = F.array_join(F.when(F.col("_places").isNull(), F.col("_lines")).otherwise(F.flatten(between)), "\n")
    return met.select(
        *((kept if c == text else F.col("_row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
