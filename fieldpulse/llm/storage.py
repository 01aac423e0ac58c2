"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldpulse.session import output_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared checkpoint
    folder and read back: later steps neither repeat the work nor depend on
    the executors that did it, and the planner knows the table's size."""
    folder = output_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
