"""Overlapping work per technician-day and per-technician hourly utilization.

The overlap sweep is checked against a brute-force count over every
elementary segment between interval ends, on small made-up jobs that cover
the awkward cases; both jobs are also compared with their DuckDB statements.
"""

import datetime as dt
import os
import random

import pytest

from fieldpulse.operators.overlap import technician_day_overlap
from fieldpulse.plans import workorders, workorders_sql
from tests.compare import duckdb_rows, same_rows

FACT_SCHEMA = "order_state_id bigint, logon_id string, enroute_at timestamp_ntz, completed timestamp_ntz"


def t(day, hm, sec=0):
    h, m = map(int, hm.split(":"))
    return dt.datetime(2024, 3, day, h, m, sec)


# Made-up jobs: (state id, logon, enroute, completed).
CASES = [
    (1, "A", t(4, "08:00"), t(4, "10:00")),    # overlaps 2 for 30 minutes
    (2, "A", t(4, "09:30"), t(4, "11:00")),
    (3, "A", t(4, "11:00"), t(4, "12:00")),    # starts as 2 ends: no overlap
    (3, "A", t(4, "11:00"), t(4, "12:00")),    # exact copy of a record
    (4, "B", t(4, "22:00"), t(5, "01:00")),    # crosses midnight
    (5, "B", t(5, "00:30"), t(5, "00:45")),    # inside the crossing job's second day
    (6, "B", t(4, "23:00"), t(4, "23:00")),    # zero length: no slice
    (7, "C", t(6, "10:00"), t(6, "09:00")),    # reversed within the day: no slice
    (8, "C", t(6, "10:00"), None),             # unfinished
    (9, "C", t(7, "10:00"), t(6, "12:00")),    # end date before start date
    (10, "D", t(8, "09:00"), t(8, "17:00")),   # three open at once
    (11, "D", t(8, "09:00"), t(8, "10:00")),
    (12, "D", t(8, "09:59", 30), t(8, "10:00", 30)),
    (13, "E", t(8, "09:00"), t(8, "10:00")),   # no overlap at all
    (14, None, t(8, "09:00"), t(8, "10:00")),  # no technician
    (15, None, t(8, "09:00"), t(8, "10:00")),
]


def brute_force(rows):
    """Per (logon, date): jobs, busy, covered, overlap minutes and peak,
    by counting the open slices over each elementary segment."""
    slices = {}
    for sid, logon, start, end in {r for r in rows}:
        if logon is None or start is None or end is None or start.date() > end.date():
            continue
        d = start.date()
        while d <= end.date():
            lo = max(start, dt.datetime.combine(d, dt.time()))
            hi = min(end, dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
            if hi > lo:
                slices.setdefault((logon, d), []).append((lo, hi))
            d += dt.timedelta(days=1)
    out = {}
    for key, spans in slices.items():
        cuts = sorted({p for s in spans for p in s})
        busy = sum((hi - lo).total_seconds() / 60 for lo, hi in spans)
        covered = overlap = 0.0
        peak = 0
        for a, b in zip(cuts, cuts[1:]):
            n = sum(1 for lo, hi in spans if lo <= a and b <= hi)
            minutes = (b - a).total_seconds() / 60
            covered += minutes if n >= 1 else 0
            overlap += minutes if n >= 2 else 0
            peak = max(peak, n)
        if peak >= 2:
            out[key] = (len(spans), busy, covered, overlap, peak)
    return out


def _spark_result(spark, rows):
    df = technician_day_overlap(spark.createDataFrame(rows, FACT_SCHEMA))
    return {
        (r["logon_id"], r["date"]): (r["jobs"], r["busy_minutes"], r["covered_minutes"], r["overlap_minutes"],
                                     r["max_concurrent"])
        for r in df.collect()
    }


def _assert_close(got, want):
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == w[0] and g[4] == w[4], (k, g, w)
        for x, y in zip(g[1:4], w[1:4]):
            assert x == pytest.approx(y, abs=1e-6), (k, g, w)


def test_overlap_hand_cases(spark):
    got = _spark_result(spark, CASES)
    want = brute_force(CASES)
    _assert_close(got, want)
    assert got[("A", dt.date(2024, 3, 4))] == (3, 270.0, 240.0, 30.0, 2)
    assert got[("D", dt.date(2024, 3, 8))][4] == 3
    assert ("E", dt.date(2024, 3, 8)) not in got
    assert ("B", dt.date(2024, 3, 5)) in got and ("B", dt.date(2024, 3, 4)) not in got


def test_overlap_random_against_brute_force(spark):
    # Made-up random jobs: one busy login with many jobs crowded into the
    # same minutes, others sparse, some crossing midnight.
    rng = random.Random(7)
    rows = []
    for sid in range(400):
        logon = "HOT" if sid % 3 else rng.choice(["P", "Q", "R"])
        day = rng.randint(1, 3)
        start = dt.datetime(2024, 3, day, rng.choice([9, 23]), rng.randint(0, 2), rng.choice([0, 15, 30]))
        end = start + dt.timedelta(seconds=rng.choice([0, 15, 30, 45, 600, 5400]))
        rows.append((sid, logon, start, end))
    _assert_close(_spark_result(spark, rows), brute_force(rows))


JOBS = [
    (workorders.technician_day_overlap, workorders_sql.TECHNICIAN_DAY_OVERLAP_SQL),
    (workorders.hourly_technician_utilization, workorders_sql.HOURLY_TECHNICIAN_UTILIZATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    ok, message = same_rows(df.collect(), expected)
    assert ok, message


def test_hourly_technician_minutes_add_up(spark, data_root):
    """With every share kept, a technician-day's hour minutes sum to the
    day's elapsed minutes from the day split."""
    folder = os.path.join(data_root, "sf0.01")
    hours = workorders.hourly_technician_utilization(spark, folder)
    per_day = hours.groupBy("logon_id", "date").sum("work_minutes").withColumnRenamed("sum(work_minutes)", "h")
    daily = workorders.daily_elapsed_utilization(spark, folder).select("logon_id", "date", "total_minutes_worked")
    rows = per_day.join(daily, ["logon_id", "date"], "full").collect()
    assert rows
    for r in rows:
        assert r["h"] == pytest.approx(r["total_minutes_worked"], rel=1e-9, abs=1e-6)
