"""Crew schedules: unplaceable jobs are named per job with the
first reason that applies, and the rest of each district is scheduled
within the rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import calendar as cal
from fieldpulse.operators import scheduling as sched
from fieldpulse.plans import scheduling
from fieldpulse.sources.extracts import parse_planning

RAW = "callid string, district string, earlystart string, duedate string, duration bigint, job_type string, priority bigint"

# Made-up planning rows for January 2023, text dates as the extract writes them.
ROWS = [
    ("C1", "D1", "2023-01-03 07:00:00", "2023-01-31 23:59:00", 3600, "T", 1),
    ("C2", "D1", "1/4/2023 7:00", "1/20/2023 17:00", 28800, "T", 2),
    ("C3", "D1", None, "2023-01-31 23:59:00", 3600, "T", 1),            # no release
    ("C4", "D1", "TBD", "2023-01-31 23:59:00", 3600, "T", 1),           # unreadable release
    ("C5", "D1", "2023-01-05 07:00:00", "2023-01-31 23:59:00", None, "T", 1),  # no duration
    ("C6", "D1", "2023-01-05 07:00:00", "2023-01-31 23:59:00", 30600, "T", 1),  # longer than a shift
    ("C7", "D1", "2023-02-02 07:00:00", "2023-03-31 23:59:00", 1800, "T", 1),  # released in February
    ("C8", "D1", "2023-01-31 07:00:00", None, 1800, "T", 1),            # no due date: never late
    ("C8", "D1", "2023-01-31 07:00:00", None, 1800, "T", 1),            # copy of a row
    ("C11", "D1", "2023-01-05 07:00:00", "2023-01-31 23:59:00", -1800, "T", 1),  # negative duration
    ("C9", "D2", None, None, None, "T", 1),                              # several reasons: the first wins
    ("C10", "D3", "2023-01-02 07:00:00", "2023-01-31 23:59:00", 1800, "T", 1),
]


@pytest.fixture(scope="module")
def planned(spark):
    jobs = sched.planned_jobs(parse_planning(spark.createDataFrame(ROWS, RAW)))
    holidays = spark.createDataFrame(
        [(dt.date(2023, 1, 2), "New Year observed"), (dt.date(2023, 1, 16), "Holiday")],
        "holiday_date date, holiday_name string",
    )
    return jobs, cal.workday_calendar(holidays, 2023, 1)


def test_unplaceable_reasons(planned):
    jobs, calendar = planned
    got = {r["callid"]: r["reason"] for r in sched.unplaceable_jobs(jobs, calendar).collect()}
    assert got == {
        "C3": "missing_release",
        "C4": "missing_release",
        "C5": "missing_duration",
        "C6": "longer_than_shift",
        "C7": "released_after_last_workday",
        "C9": "missing_release",
        "C11": "negative_duration",
    }


def test_placeable_schedule_rows_and_rules(planned):
    jobs, calendar = planned
    result = sched.crew_schedule(jobs, calendar).collect()
    by_call = {r["callid"]: r for r in result}
    assert len(result) == len(by_call) == 11
    assert {c for c, r in by_call.items() if r["schedule_status"] == "unplaceable"} == {"C3", "C4", "C5", "C6", "C7", "C9", "C11"}
    for c in ("C1", "C2", "C8", "C10"):
        r = by_call[c]
        assert r["schedule_status"] == "feasible"
        assert r["scheduleddate"] >= r["earliest_startdate"]
        assert r["scheduleddate"].weekday() < 5 and r["scheduleddate"] != dt.date(2023, 1, 16)
    assert by_call["C8"]["is_late"] is False
    assert by_call["C10"]["scheduleddate"] >= dt.date(2023, 1, 3)
    for c in ("C3", "C9"):
        assert by_call[c]["scheduleddate"] is None and by_call[c]["crew"] is None


def _expected_reason(row, last_workday):
    if row["earlystart"] is None:
        return "missing_release"
    if row["duration"] is None:
        return "missing_duration"
    if row["duration"] < 0:
        return "negative_duration"
    if row["duration"] > 28800:
        return "longer_than_shift"
    if row["earlystart"].date() > last_workday:
        return "released_after_last_workday"
    return None


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_placeable_schedule_on_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    calendar = scheduling.workday_calendar(spark, folder)
    last = calendar.agg(F.max("workday")).first()[0]
    jobs = scheduling.jobs(spark, folder).collect()
    expected = {r["callid"]: _expected_reason(r, last) for r in jobs}
    got = {r["callid"]: r["reason"] for r in scheduling.schedule_unplaceable_jobs(spark, folder).collect()}
    assert got == {c: why for c, why in expected.items() if why is not None}

    schedule = scheduling.crew_schedule(spark, folder)
    rows = schedule.collect()
    assert len(rows) == len(jobs) == len({r["callid"] for r in rows})
    for r in rows:
        assert (r["schedule_status"] == "unplaceable") == (expected[r["callid"]] is not None)
    audit = scheduling.schedule_run_audit(spark, folder).collect()
    assert audit
    for r in audit:
        if r["schedule_status"] == "feasible":
            assert r["rule_violations"] == 0
        assert r["unplaceable_jobs"] == sum(expected[j["callid"]] is not None for j in jobs if j["district"] == r["district"])
    if scale == "sf0.1":
        assert sum(r["schedule_status"] == "feasible" for r in audit) >= len(audit) - 1


def test_a_full_district_is_infeasible_and_needs_more_crews(spark, planned):
    _, calendar = planned
    # Made-up jobs: four shifts released on the last workday, and one job that takes no time.
    rows = [(f"F{i}", "FULL", "2023-01-31 07:00:00", None, 28800, "T", 1) for i in range(4)]
    rows += [("F9", "FULL", "2023-01-03 07:00:00", None, 28800, "T", 1), ("Z", "ZERO", "2023-01-10 07:00:00", None, 0, "T", 1),
             ("U", "NONE", None, None, 1, "T", 1)]
    jobs = sched.planned_jobs(parse_planning(spark.createDataFrame(rows, RAW)))
    status = {r["callid"]: r["schedule_status"] for r in sched.crew_schedule(jobs, calendar).collect()}
    assert status == {**{f"F{i}": "infeasible" for i in (0, 1, 2, 3, 9)}, "Z": "feasible", "U": "unplaceable"}
    assert {r["schedule_status"] for r in sched.crew_schedule(jobs, calendar, crews=4).collect()} == {"feasible", "unplaceable"}
    assert sorted(map(tuple, sched.crew_requirement(jobs, calendar).collect())) == [
        ("FULL", 5, 4.0, 4, dt.date(2023, 1, 31)), ("NONE", 0, 0.0, 0, None), ("ZERO", 1, 0.0, 0, dt.date(2023, 1, 3)),
    ]


def test_the_check_finds_broken_rules(spark, planned):
    jobs, calendar = planned
    schedule = sched.crew_schedule(jobs, calendar)
    checked = lambda rows: {r["district"]: r["rule_violations"] for r in sched.schedule_rule_check(rows, jobs, calendar).collect()}
    assert checked(schedule) == {"D1": 0, "D2": None, "D3": 0}
    # C2 fills a shift. All jobs on one Sunday: three off a workday, two of them before their release, and a crew-day too full.
    moved = schedule.withColumn("scheduleddate", F.when(F.col("scheduleddate").isNotNull(), F.lit("2023-01-08").cast("date"))).withColumn("crew", F.lit(0))
    assert checked(moved)["D1"] == 4
    assert checked(schedule.where("callid <> 'C1'"))["D1"] == 1


def test_placeable_variance_matches_a_direct_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    schedule = [r for r in scheduling.crew_schedule(spark, folder).collect() if r["scheduleddate"]]
    actuals = scheduling.read_actuals_csv(spark, folder).collect()
    planned, actual = {}, {}
    for r in schedule:
        planned.setdefault(r["scheduleddate"], set()).add(r["callid"])
    scheduled_calls = {r["callid"] for r in schedule}
    for a in actuals:
        if a["callid"] in scheduled_calls and a["scheduledstart"] is not None:
            d = a["scheduledstart"].date()
            actual[d] = actual.get(d, 0) + 1
    days = set(planned) | set(actual)
    first, last = min(days), max(days)
    expected = []
    d = first
    while d <= last:
        p, a = len(planned.get(d, ())), actual.get(d, 0)
        label = "Ahead" if a > p else "Extra (Planning Leftover)" if a < p else None
        expected.append((d, p, a, a - p, label))
        d += dt.timedelta(days=1)
    got = [tuple(r) for r in scheduling.placeable_schedule_variance(spark, folder).collect()]
    assert got == expected
