"""Choosing single rows of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(id: str, text: str) -> Column:
    """What tells a row apart: a digest of its id and whole text. A null text counts as empty, a null id as none."""
    name = F.coalesce(F.col(id).cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(name, F.lit("\n"), F.coalesce(F.col(text), F.lit("")))))


def with_digest(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``row`` (all columns of ``docs`` in one) and ``digest``, so that no column's name can clash."""
    return docs.select(F.struct(*docs.columns).alias("row"), row_digest(id, text).alias("digest"))


def keep_rows(docs: DataFrame, id: str, text: str, digests: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose digest is in the column ``digest`` of ``digests``, one of each."""
    kept = with_digest(docs, id, text).join(digests, "digest", "left_semi")
    return kept.dropDuplicates(["digest"]).select("row.*")


def drop_rows(docs: DataFrame, id: str, text: str, digests: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose digest is not in the column ``digest`` of ``digests``."""
    return with_digest(docs, id, text).join(digests, "digest", "left_anti").select("row.*")
