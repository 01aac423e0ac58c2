"""Response time by priority: counts and means match DuckDB, the
approximate percentiles are within their rank bound, and a hand-made case
covers copies, reversed stamps, a missing arrival and a null priority."""

import bisect
import datetime as dt
import os

import pytest

from fieldpulse.operators.response import RESPONSE_COLUMNS, priority_response_times
from fieldpulse.plans import workorders
from fieldpulse.schemas import ORDER_STATE, WORK_ORDER
from tests.compare import duckdb_rows, same_rows

TIMED = """
WITH s AS (SELECT DISTINCT order_state_id, for_order, dispatch_at, onsite_at FROM order_state)
SELECT o.priority, CAST(date_trunc('month', s.dispatch_at) AS DATE) AS month,
       (epoch_us(s.onsite_at) - epoch_us(s.dispatch_at)) / 6e7 AS m
FROM s JOIN work_order o ON s.for_order = o.order_id"""

EXACT_SQL = f"""
WITH t AS ({TIMED})
SELECT priority, month, count(*) AS dispatched, count(CASE WHEN m >= 0 THEN 1 END) AS arrived,
       count(CASE WHEN m < 0 THEN 1 END) AS arrival_before_dispatch,
       avg(CASE WHEN m >= 0 THEN m END) AS mean_response_minutes
FROM t GROUP BY priority, month"""


def _within_rank(values, got, q, n_bound):
    v = sorted(values)
    n = len(v)
    lo = bisect.bisect_left(v, got - 1e-9)
    hi = bisect.bisect_right(v, got + 1e-9)
    slack = n_bound / 10_000 + 1
    return lo <= q * n + slack and hi >= q * n - slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_priority_response_times(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    df = workorders.priority_response_times(spark, folder)
    assert tuple(df.columns) == RESPONSE_COLUMNS
    exact = list(RESPONSE_COLUMNS[:6])
    cols, expected = duckdb_rows(folder, EXACT_SQL)
    assert cols == exact
    rows = df.collect()
    ok, message = same_rows([tuple(r[c] for c in exact) for r in rows], expected)
    assert ok, message

    _, timed = duckdb_rows(folder, f"WITH t AS ({TIMED}) SELECT priority, month, m FROM t WHERE m >= 0")
    groups = {}
    for p, month, m in timed:
        groups.setdefault((p, month), []).append(m)
    for r in rows:
        values = groups.get((r["priority"], r["month"]), [])
        if not values:
            assert r["median_response_minutes"] is None
            continue
        assert _within_rank(values, r["median_response_minutes"], 0.5, len(values)), r
        assert _within_rank(values, r["p90_response_minutes"], 0.9, len(values)), r


def test_hand_made_cases(spark):
    def t(h, m=0):
        return dt.datetime(2024, 3, 4, h, m)

    # Made-up orders: 1 and 2 are P1, 3 has no priority; state 99 points at
    # no order.
    orders = [
        (1, "WO1", 10, "P1", t(7), None, "N", "92101", "C", t(7), t(7)),
        (2, "WO2", 10, "P1", t(7), None, "N", "92101", "C", t(7), t(7)),
        (3, "WO3", 10, None, t(7), None, "N", "92101", "C", t(7), t(7)),
    ]

    def state(sid, order, dispatch, onsite):
        return (sid, order, f"WO{order}", "COMPLETED", 1, "1", "1", dispatch, None, None, None, onsite, None, None,
                dispatch)

    states = [
        state(11, 1, t(8), t(8, 30)),   # 30 minutes
        state(11, 1, t(8), t(8, 30)),   # replayed copy
        state(12, 2, t(9), t(10)),      # 60 minutes
        state(13, 2, t(12), t(11)),     # arrival stamped before dispatch
        state(14, 2, t(13), None),      # never arrived
        state(21, 3, t(8), t(8, 10)),   # 10 minutes, no priority
        state(31, 99, t(8), t(9)),      # unknown order
    ]
    got = priority_response_times(
        spark.createDataFrame(states, ORDER_STATE), spark.createDataFrame(orders, WORK_ORDER)
    )
    rows = {r["priority"]: r for r in got.collect()}
    assert set(rows) == {"P1", None}
    p1 = rows["P1"]
    assert (p1["month"], p1["dispatched"], p1["arrived"], p1["arrival_before_dispatch"]) == (
        dt.date(2024, 3, 1), 4, 2, 1,
    )
    assert p1["mean_response_minutes"] == pytest.approx(45.0)
    assert p1["median_response_minutes"] == pytest.approx(30.0)
    assert p1["p90_response_minutes"] == pytest.approx(60.0)
    none = rows[None]
    assert (none["dispatched"], none["arrived"], none["median_response_minutes"]) == (1, 1, pytest.approx(10.0))
