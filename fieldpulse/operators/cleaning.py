"""Generic table steps: dropping incomplete rows and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Rows with a value in every one of ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def ordered_preview(df: DataFrame, keys, n: int = 10, descending: bool = False) -> DataFrame:
    """The first ``n`` rows by ``keys`` (nulls last), planned as a top-k:
    each task keeps its best ``n`` rows, so only those reach the last step."""
    order = [
        (F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last()) for k in keys
    ]
    return df.orderBy(*order).limit(n)
