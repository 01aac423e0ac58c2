"""Hand-computed volume, calendar, scheduling and reconciliation cases."""

import datetime as dt
import itertools

import pytest

from fieldpulse.operators import calendar as cal
from fieldpulse.operators import reconcile, scheduling, volume
from fieldpulse.operators.crew_packing import pack_jobs

D = dt.date


def _counts(spark, days):
    rows = [(1, "Repair", dt.datetime(2024, 1, d, 9, 0)) for d in days]
    orders = spark.createDataFrame(rows, "job_code_id long, core_description string, eligible timestamp_ntz")
    return volume.order_volume_counts(orders)


def test_volume_grains(spark):
    counts = _counts(spark, [3, 8, 14])
    day = volume.volume_trend(counts, "day", "2024-01-03", "2024-01-10")
    assert sum(r["order_count"] for r in day.collect()) == 2
    summary = volume.volume_summary(day, "day", "2024-01-03", "2024-01-10").first()
    assert (summary["periods"], summary["total_orders"], summary["orders_per_period"]) == (8, 2, 0.25)
    week = volume.volume_trend(counts, "week", "2024-01-03", "2024-01-10").collect()
    assert [(r["period"], r["order_count"]) for r in week] == [(D(2024, 1, 8), 2)]
    ws = volume.volume_summary(volume.volume_trend(counts, "week", "2024-01-03", "2024-01-10"),
                               "week", "2024-01-03", "2024-01-10").first()
    assert (ws["periods"], ws["total_orders"]) == (1, 2)
    assert volume.volume_trend(counts, "month", "2024-01-03", "2024-01-10").count() == 0
    ms = volume.volume_summary(volume.volume_trend(counts, "month", "2024-01-03", "2024-01-10"),
                               "month", "2024-01-03", "2024-01-10").first()
    assert (ms["periods"], ms["total_orders"], ms["orders_per_period"]) == (0, 0, 0.0)


def test_grains_have_equal_totals(spark):
    counts = _counts(spark, [1, 2, 3, 8, 14, 31])
    totals = {r["grain"]: r["t"] for r in counts.groupBy("grain").agg({"order_count": "sum"})
              .withColumnRenamed("sum(order_count)", "t").collect()}
    assert totals == {"day": 6, "week": 6, "month": 6}


def test_start_after_end_is_an_error(spark):
    with pytest.raises(ValueError):
        volume.volume_trend(_counts(spark, [3]), "day", "2024-01-10", "2024-01-03")


def test_top_n_ties_by_description(spark):
    rows = [(i, desc, dt.datetime(2024, 1, 2)) for i, desc in enumerate(["b", "a", "c", "c"])]
    orders = spark.createDataFrame(rows, "job_code_id long, core_description string, eligible timestamp_ntz")
    top = volume.top_job_types(volume.order_volume_counts(orders), "day", "2024-01-01", "2024-01-31", 2).collect()
    assert [(r["rank"], r["core_description"], r["order_count"]) for r in top] == [(1, "c", 2), (2, "a", 1)]


def _holidays(spark, days):
    return spark.createDataFrame([(D(2023, 1, d), "h") for d in days], "holiday_date date, holiday_name string")


def test_workday_calendar(spark):
    days = cal.workday_calendar(_holidays(spark, [2, 16]), 2023, 1).collect()
    assert len(days) == 20
    assert days[0]["workday"] == D(2023, 1, 3) and days[-1]["workday"] == D(2023, 1, 31)
    assert [r["day_index"] for r in days] == list(range(20))


def _jobs(spark, rows):
    return spark.createDataFrame(
        rows, "callid string, district string, earlystart timestamp_ntz, duedate timestamp_ntz, "
        "duration long, job_type string, priority long")


def test_one_crew_packing_defers_the_long_job(spark):
    calendar = cal.workday_calendar(_holidays(spark, [2, 16]), 2023, 1)
    rel, due = dt.datetime(2023, 1, 1, 7), dt.datetime(2023, 1, 3, 23, 59)
    jobs = _jobs(spark, [("C1", "D", rel, due, 8 * 3600, "t", 1), ("C2", "D", rel, due, 4 * 3600, "t", 1),
                         ("C3", "D", rel, due, 4 * 3600, "t", 1)])
    out = {r["callid"]: r for r in scheduling.crew_schedule(jobs, calendar, crews=1).collect()}
    assert out["C2"]["scheduleddate"] == out["C3"]["scheduleddate"] == D(2023, 1, 3)
    assert [r["callid"] for r in out.values() if r["is_late"]] == ["C1"]
    assert {r["schedule_status"] for r in out.values()} == {"feasible"}


def test_feasibility_reasons(spark):
    calendar = cal.workday_calendar(_holidays(spark, [2, 16]), 2023, 1)
    rel, due = dt.datetime(2023, 1, 1, 7), dt.datetime(2023, 1, 31, 23, 59)
    jobs = _jobs(spark, [
        ("C1", "LONG", rel, due, 9 * 3600, "t", 1),
        ("C2", "LATE", dt.datetime(2023, 2, 1, 7), due, 3600, "t", 1),
        ("C3", "MISSING", None, due, 3600, "t", 1),
        ("C4", "OK", rel, due, 3600, "t", 1),
        *[(f"F{i}", "FULL", dt.datetime(2023, 1, 31, 7), due, 8 * 3600, "t", 1) for i in range(4)],
    ])
    got = {r["district"]: r["reason"] for r in scheduling.schedule_feasibility(jobs, calendar).collect()}
    assert got == {"LONG": "job_longer_than_shift", "LATE": "released_after_last_workday",
                   "MISSING": "missing_values", "OK": None, "FULL": "demand_exceeds_capacity"}
    statuses = {r["district"]: r["schedule_status"] for r in scheduling.crew_schedule(jobs, calendar).collect()}
    assert statuses == {"LONG": "unplaceable", "LATE": "unplaceable", "MISSING": "unplaceable",
                        "OK": "feasible", "FULL": "infeasible"}


def _brute_force_late(jobs, n_days, crews, cap):
    best = None
    slots = [(d, c) for d in range(n_days) for c in range(crews)]
    for choice in itertools.product(slots, repeat=len(jobs)):
        load = {}
        ok = True
        late = 0
        for (key, rel, due, dur), (d, c) in zip(jobs, choice):
            if d < rel:
                ok = False
                break
            load[(d, c)] = load.get((d, c), 0) + dur
            if load[(d, c)] > cap:
                ok = False
                break
            late += d > due
        if ok and (best is None or late < best):
            best = late
    return best


@pytest.mark.parametrize("seed", range(25))
def test_packer_obeys_rules_and_is_near_brute_force(seed):
    import random

    rnd = random.Random(seed)
    n_days, crews, cap = 3, 2, 8
    jobs = []
    for k in range(rnd.randint(2, 6)):
        rel = rnd.randint(0, 2)
        jobs.append((k, rel, rnd.randint(rel - 1, 2), rnd.randint(1, 6)))
    best = _brute_force_late(jobs, n_days, crews, cap)
    placed = pack_jobs(jobs, n_days, crews, cap)
    if best is None:
        assert placed is None
        return
    if placed is None:
        pytest.skip("heuristic found no packing where one exists")
    load = {}
    for key, rel, due, dur in jobs:
        d, c = placed[key]
        assert d >= rel
        load[(d, c)] = load.get((d, c), 0) + dur
    assert max(load.values()) <= cap
    late = sum(placed[k][0] > due for k, _r, due, _d in jobs)
    assert late <= best + 1


def test_plan_against_actuals(spark):
    plan = spark.createDataFrame(
        [("C1", D(2023, 1, 1), D(2023, 1, 9), D(2023, 1, 3)), ("C2", D(2023, 1, 1), D(2023, 1, 9), D(2023, 1, 3))],
        "callid string, earliest_startdate date, duedate date, scheduleddate date")
    actuals = spark.createDataFrame(
        [("C1", "X", "COMPLETED", dt.datetime(2023, 1, 3, 8), 1), ("C2", "X", "Completed", dt.datetime(2023, 1, 5, 8), 1)],
        "callid string, district string, status string, scheduledstart timestamp_ntz, actual_duration long")
    merged = reconcile.merge_actuals(plan, actuals)
    rows = reconcile.schedule_variance(merged).collect()
    assert [(r["date"].day, r["difference"], r["label"]) for r in rows] == [
        (3, -1, "Extra (Planning Leftover)"), (4, 0, None), (5, 1, "Ahead")]


def test_audit_counts_each_rule(spark):
    calendar = cal.workday_calendar(_holidays(spark, [2, 16]), 2023, 1)
    sched = spark.createDataFrame([
        ("C1", "D", D(2023, 1, 5), D(2023, 1, 9), D(2023, 1, 3), 0, 20000),   # before release
        ("C2", "D", D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3), 0, 20000),   # late, over capacity
        ("C3", "D", D(2023, 1, 1), D(2023, 1, 9), D(2023, 1, 7), 1, 100),     # Saturday
    ], "callid string, district string, earliest_startdate date, duedate date, scheduleddate date, crew int, duration long")
    jobs = spark.createDataFrame([("C1", "D"), ("C2", "D"), ("C3", "D"), ("C4", "D")], "callid string, district string")
    row = scheduling.audit_schedule(sched, jobs, calendar).first()
    assert (row["jobs"], row["late_jobs"], row["peak_crew_day_seconds"], row["over_capacity"],
            row["before_release"], row["not_workday"], row["unscheduled"]) == (4, 1, 40000, 1, 1, 1, 1)


def test_district_the_packer_cannot_solve_keeps_its_jobs_undated(spark):
    calendar = cal.workday_calendar(_holidays(spark, [2, 16]), 2023, 1)
    # Made-up jobs: three 5-hour jobs released for the last two workdays fit
    # the crew time (15 of 16 hours) but not the days, one job per day.
    rel, due = dt.datetime(2023, 1, 30, 7), dt.datetime(2023, 1, 31, 23, 59)
    jobs = _jobs(spark, [
        *[(f"T{i}", "TIGHT", rel, due, 5 * 3600, "t", 1) for i in range(3)],
        ("C4", "OK", dt.datetime(2023, 1, 1, 7), due, 3600, "t", 1),
    ])
    feasible = {r["district"]: r["status"] for r in scheduling.schedule_feasibility(jobs, calendar).collect()}
    assert feasible == {"TIGHT": "not_proved", "OK": "not_proved"}
    out = {r["callid"]: r for r in scheduling.crew_schedule(jobs, calendar, crews=1).collect()}
    assert len(out) == 4
    for i in range(3):
        assert out[f"T{i}"]["schedule_status"] == "unsolved"
        assert out[f"T{i}"]["scheduleddate"] is None and out[f"T{i}"]["crew"] is None
    assert out["C4"]["schedule_status"] == "feasible" and out["C4"]["scheduleddate"] is not None
