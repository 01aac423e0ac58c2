"""On-site time per job code against its typical duration: the exact columns
match DuckDB, and the approximate median is within its rank bound."""

import bisect
import os

import pytest

from fieldpulse.plans import workorders, workorders_sql
from tests.compare import duckdb_rows, same_rows

EXACT_SQL = f"""
WITH fact AS ({workorders_sql.FACT}),
site AS (
  SELECT job_code, (epoch_us(completed) - epoch_us(onsite_at)) / 1e6 AS s
  FROM (SELECT DISTINCT order_state_id, job_code, onsite_at, completed FROM fact)),
pos AS (SELECT * FROM site WHERE s > 0)
SELECT j.job_code_id AS job_code, j.name, j.core_description, j.typical_duration / 60.0 AS typical_minutes,
       count(*) AS jobs, avg(s) / 60.0 AS mean_site_minutes,
       avg(CASE WHEN j.typical_duration IS NOT NULL THEN CAST(s > j.typical_duration AS DOUBLE) END)
         AS over_typical_share,
       CASE WHEN j.typical_duration <> 0 THEN avg(s) / j.typical_duration END AS site_to_typical_ratio
FROM pos JOIN job_code j ON pos.job_code = j.job_code_id
GROUP BY j.job_code_id, j.name, j.core_description, j.typical_duration"""

VALUES_SQL = f"""
WITH fact AS ({workorders_sql.FACT})
SELECT job_code, (epoch_us(completed) - epoch_us(onsite_at)) / 6e7 AS m
FROM (SELECT DISTINCT order_state_id, job_code, onsite_at, completed FROM fact)
WHERE completed > onsite_at"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_duration_accuracy(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    df = workorders.job_duration_accuracy(spark, folder)
    exact_cols = [c for c in df.columns if c != "median_site_minutes"]
    cols, expected = duckdb_rows(folder, EXACT_SQL)
    assert cols == exact_cols
    rows = df.collect()
    ok, message = same_rows([tuple(r[c] for c in exact_cols) for r in rows], expected)
    assert ok, message

    _, values = duckdb_rows(folder, VALUES_SQL)
    by_code = {}
    for code, m in values:
        by_code.setdefault(code, []).append(m)
    for r in rows:
        v = sorted(by_code[r["job_code"]])
        n = len(v)
        # Rank of the returned value among the code's values, within the
        # sketch's error of n / 10000 around the middle.
        lo, hi = bisect.bisect_left(v, r["median_site_minutes"] - 1e-9), bisect.bisect_right(v, r["median_site_minutes"] + 1e-9)
        slack = n / 10_000 + 1
        assert lo <= 0.5 * n + slack and hi >= 0.5 * n - slack, (r["job_code"], n, lo, hi)
