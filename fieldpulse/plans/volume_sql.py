"""Reference SQL for the order-volume jobs, in DuckDB's dialect.

Requests use the jobs' defaults: daily grain, the whole span of the cleaned
data, and the ten busiest descriptions.
"""

ORDERS_WITH_JOB_CODE_SQL = """
SELECT o.order_id, o.order_num, o.job_code, o.priority, o.eligible, o.expires, o.dispatch_area, o.slr_zip,
       o.slr_city, o.timestamp, o.update_stamp, j.job_code_id, j.name, j.core_description, j.typical_duration,
       j.timestamp AS timestamp_job
FROM work_order o LEFT JOIN job_code j ON o.job_code = j.job_code_id"""

_CLEAN = f"""
clean AS (
  SELECT CAST(eligible AS DATE) AS d, job_code_id, core_description FROM ({ORDERS_WITH_JOB_CODE_SQL})
  WHERE eligible IS NOT NULL AND job_code_id IS NOT NULL AND core_description IS NOT NULL)"""

_COUNTS = f"""
WITH {_CLEAN},
counts AS (
  SELECT 'day' AS grain, d AS period, job_code_id, core_description, count(*) AS order_count
  FROM clean GROUP BY d, job_code_id, core_description
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', d) AS DATE), job_code_id, core_description, count(*)
  FROM clean GROUP BY CAST(date_trunc('week', d) AS DATE), job_code_id, core_description
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', d) AS DATE), job_code_id, core_description, count(*)
  FROM clean GROUP BY CAST(date_trunc('month', d) AS DATE), job_code_id, core_description)"""

ORDER_VOLUME_COUNTS_SQL = _COUNTS + """
SELECT grain, period, job_code_id, core_description, CAST(order_count AS BIGINT) AS order_count FROM counts"""

STREAMING_ORDER_VOLUME_SQL = _COUNTS + """
SELECT period, job_code_id, core_description, CAST(order_count AS BIGINT) AS order_count
FROM counts WHERE grain = 'day'"""

DATE_BOUNDS_SQL = f"WITH {_CLEAN} SELECT min(d) AS first_date, max(d) AS last_date FROM clean"


def _request(grain: str, start: str | None, end: str | None, n: int) -> str:
    lo = f"DATE '{start}'" if start else "(SELECT min(d) FROM clean)"
    hi = f"DATE '{end}'" if end else "(SELECT max(d) FROM clean)"
    return f""",
inrange AS (SELECT * FROM counts WHERE grain = '{grain}' AND period BETWEEN {lo} AND {hi}),
top AS (
  SELECT core_description, sum(order_count) AS total FROM inrange GROUP BY core_description
  ORDER BY total DESC, core_description LIMIT {n}),
trend AS (
  SELECT period, core_description, CAST(sum(order_count) AS BIGINT) AS order_count FROM inrange
  WHERE core_description IN (SELECT core_description FROM top) GROUP BY period, core_description)"""


VOLUME_TREND_SQL = _COUNTS + _request("day", None, None, 10) + "\nSELECT * FROM trend ORDER BY period, core_description"

TOP_JOB_TYPES_SQL = _COUNTS + _request("day", None, None, 10) + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, core_description) AS INTEGER) AS rank, core_description,
       CAST(total AS BIGINT) AS order_count
FROM top"""

VOLUME_SUMMARY_SQL = _COUNTS + _request("day", None, None, 10) + """
SELECT 'day' AS grain,
       CAST(datediff('day', (SELECT min(d) FROM clean), (SELECT max(d) FROM clean)) + 1 AS BIGINT) AS periods,
       CAST(coalesce(sum(order_count), 0) AS BIGINT) AS total_orders,
       coalesce(sum(order_count), 0)
         / (datediff('day', (SELECT min(d) FROM clean), (SELECT max(d) FROM clean)) + 1) AS orders_per_period
FROM trend"""


def _tagged(grain, start, end, n):
    body = _request(grain, start, end, n).replace("inrange", f"inrange_{grain}").replace(
        "top AS", f"top_{grain} AS").replace("FROM top)", f"FROM top_{grain})").replace("trend AS", f"trend_{grain} AS")
    return body


VOLUME_REPORT_SQL = (
    _COUNTS
    + _tagged("day", "2023-01-01", "2024-12-31", 3)
    + _tagged("week", "2024-01-01", "2024-12-31", 6)
    + _tagged("month", "2024-01-01", "2024-12-31", 5)
    + """
SELECT 'day' AS grain, * FROM trend_day
UNION ALL SELECT 'week', * FROM trend_week
UNION ALL SELECT 'month', * FROM trend_month"""
)

REGIONAL_DEMAND_CHANGE_SQL = f"""
WITH counts AS (
  SELECT dispatch_area, core_description, CAST(date_trunc('month', eligible) AS DATE) AS month, count(*) AS orders
  FROM ({ORDERS_WITH_JOB_CODE_SQL})
  WHERE eligible IS NOT NULL AND job_code_id IS NOT NULL AND core_description IS NOT NULL AND dispatch_area IS NOT NULL
  GROUP BY ALL),
earlier AS (SELECT * REPLACE (CAST(month + INTERVAL 1 YEAR AS DATE) AS month) FROM counts),
both_years AS (
  SELECT dispatch_area, core_description, month, coalesce(c.orders, 0) AS orders, coalesce(e.orders, 0) AS orders_year_before
  FROM counts c FULL JOIN earlier e USING (dispatch_area, core_description, month))
SELECT *, orders - orders_year_before AS change,
       CASE WHEN orders_year_before > 0 THEN (orders - orders_year_before) / orders_year_before * 100 END AS change_pct
FROM both_years
WHERE month BETWEEN (SELECT min(month) FROM earlier) AND (SELECT max(month) FROM counts)"""
