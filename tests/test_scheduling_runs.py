"""Scheduling over the planning extract: every district is decided and every
district reported feasible obeys the rules."""

import os

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import scheduling as sched
from fieldpulse.plans import scheduling


@pytest.fixture(scope="module")
def schedule(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return folder, scheduling.crew_schedule(spark, folder).cache()


def test_all_districts_but_the_overfull_one_get_a_schedule(spark, schedule):
    folder, result = schedule
    jobs = scheduling.jobs(spark, folder)
    assert result.count() == jobs.count() == result.select("callid").distinct().count()
    statuses = [r[0] for r in result.where("schedule_status <> 'unplaceable'").select("schedule_status", "district").distinct().collect()]
    assert sorted(statuses) == ["feasible"] * 15 + ["infeasible"]


def test_feasible_districts_obey_every_rule(spark, schedule):
    folder, result = schedule
    calendar = scheduling.workday_calendar(spark, folder)
    checked = sched.schedule_rule_check(result, scheduling.jobs(spark, folder), calendar).collect()
    for r in checked:
        if r["schedule_status"] == "feasible":
            assert r["rule_violations"] == 0
            assert r["late_jobs"] is not None
        else:
            assert r["rule_violations"] is None
    jobs = result.where("schedule_status = 'feasible'")
    audit = sched.audit_schedule(jobs, jobs.select("callid", "district"), calendar).collect()
    for r in audit:
        assert (r["over_capacity"], r["before_release"], r["not_workday"], r["unscheduled"]) == (0, 0, 0, 0)
        assert r["peak_crew_day_seconds"] <= 28800


def test_unsolved_districts_have_no_dates(schedule):
    _folder, result = schedule
    assert result.where("schedule_status <> 'feasible' AND scheduleddate IS NOT NULL").count() == 0
    assert result.where("schedule_status = 'feasible' AND (scheduleddate IS NULL OR crew IS NULL)").count() == 0


def test_single_district_leaves_out_what_the_month_cannot_hold(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    due_jobs = scheduling.district_due_jobs(spark, folder)
    left_out = sched.unplaceable_jobs(due_jobs, scheduling.workday_calendar(spark, folder)).count()
    single = scheduling.single_district_schedule(spark, folder).collect()
    assert single and len(single) == due_jobs.count() - left_out
    assert all(r["scheduleddate"] >= r["earliest_startdate"] for r in single)


def test_schedule_from_a_csv_file_with_own_crews(spark, tmp_path):
    # Jobs made up for the test: four hours each, all released on the first workday.
    (tmp_path / "planning.csv").write_text(
        "callid,district,earlystart,duedate,duration,job_type,priority\n"
        + "".join(f"C{i},HILL,1/3/2023 7:00,2023-01-31 17:00:00,14400,METER,1\n" for i in range(6))
    )
    spark.createDataFrame([], "holiday_date date, holiday_name string").write.parquet(f"{tmp_path}/holiday.parquet")
    got = scheduling.crew_schedule(spark, str(tmp_path), planning=f"{tmp_path}/planning.csv", crews=1, shift_seconds=4 * 3600).collect()
    assert {r["schedule_status"] for r in got} == {"feasible"} and {r["crew"] for r in got} == {got[0]["crew"]}
    assert len({r["scheduleddate"] for r in got}) == 6  # one job fills a shift of four hours
