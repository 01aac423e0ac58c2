"""Scheduling jobs over the planning and outcome extracts.

The month is January 2023 with three crews of eight hours unless given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.operators import calendar as cal
from fieldpulse.operators import reconcile
from fieldpulse.operators import scheduling as sched
from fieldpulse.session import checkpointed, output_folder
from fieldpulse.sources import read_actuals, read_holidays, read_planning, write_schedule_csv
from fieldpulse.sources.tables import table_path

YEAR, MONTH = 2023, 1
DEFAULT_DISTRICT = "HARBOR-ELECTRIC-00000"
DEFAULT_DUE = _dt.datetime(2023, 4, 30, 23, 59, 0)


class ScheduleRuleError(RuntimeError):
    """A district reported feasible breaks a scheduling rule."""


def read_planning_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_planning(spark, table_path(folder, "planning"))


def read_actuals_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_actuals(spark, table_path(folder, "actuals"))


def workday_calendar(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cal.workday_calendar(read_holidays(spark, table_path(folder, "holiday")), year, month)


def district_due_jobs(
    spark: SparkSession, folder: str, district: str = DEFAULT_DISTRICT, due=DEFAULT_DUE
) -> DataFrame:
    return sched.district_due_jobs(read_planning_csv(spark, folder), district, due)


def jobs(spark: SparkSession, folder: str, planning: str | None = None) -> DataFrame:
    """The planned jobs of ``folder``, or of the extract (CSV or Parquet) at ``planning``."""
    return sched.planned_jobs(read_planning(spark, planning or table_path(folder, "planning")))


def schedule_feasibility(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return sched.schedule_feasibility(jobs(spark, folder), workday_calendar(spark, folder, year, month))


def crew_schedule(
    spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH, target: str | None = None,
    planning: str | None = None, crews: int = sched.CREWS, shift_seconds: int = sched.SHIFT_SECONDS,
) -> DataFrame:
    """Schedule every district's placeable jobs, write the schedule CSV and
    return one row per job, those that the month can't hold marked as such.
    ``planning`` may name an extract of its own, CSV or Parquet."""
    calendar = workday_calendar(spark, folder, year, month)
    planned = checkpointed(jobs(spark, folder, planning))
    return _written_schedule(spark, planned, calendar, target, crews, shift_seconds)


def _written_schedule(
    spark: SparkSession, planned: DataFrame, calendar: DataFrame, target: str | None = None,
    crews: int = sched.CREWS, shift_seconds: int = sched.SHIFT_SECONDS,
) -> DataFrame:
    schedule = sched.crew_schedule(planned, calendar, crews, shift_seconds)
    # Materialise once: the CSV and the returned rows come from the same run
    # of the packer, and the written copy cuts the lineage.
    stored = output_folder(spark, "crew_schedule")
    schedule.write.mode("overwrite").parquet(stored)
    schedule = spark.read.parquet(stored)
    write_schedule_csv(schedule, target or output_folder(spark, "schedule_csv"))
    return schedule


def crew_requirement(
    spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH, shift_seconds: int = sched.SHIFT_SECONDS
) -> DataFrame:
    """Per district the fewest crews that its planned jobs need in the month."""
    return sched.crew_requirement(jobs(spark, folder), workday_calendar(spark, folder, year, month), shift_seconds)


def schedule_unplaceable_jobs(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Per planned job that no schedule of the month can place, the reason."""
    return sched.unplaceable_jobs(jobs(spark, folder), workday_calendar(spark, folder, year, month))


def placeable_schedule_variance(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Planned against actual work per date for the crew schedule: scheduled
    calls per date next to outcome rows per actual start date, with the
    difference and its label."""
    schedule = crew_schedule(spark, folder, year, month)
    merged = reconcile.merge_actuals(schedule.where("scheduleddate IS NOT NULL"), read_actuals_csv(spark, folder))
    return reconcile.schedule_variance(merged)


def schedule_run_audit(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Schedule every district, write the CSV, and check every rule per
    district against the planned jobs; fails when a district reported feasible
    breaks a rule."""
    calendar = workday_calendar(spark, folder, year, month)
    planned = checkpointed(jobs(spark, folder))
    schedule = _written_schedule(spark, planned, calendar)
    return _raise_on_broken(spark, sched.schedule_rule_check(schedule, planned, calendar), "schedule_run_audit")


def _raise_on_broken(spark: SparkSession, checked: DataFrame, label: str) -> DataFrame:
    """Store a rule check, fail if a feasible district breaks a rule, and
    return the stored check."""
    stored = output_folder(spark, label)
    checked.write.mode("overwrite").parquet(stored)
    checked = spark.read.parquet(stored)
    broken = checked.where("schedule_status = 'feasible' AND rule_violations > 0").limit(5).collect()
    if broken:
        raise ScheduleRuleError(f"feasible districts break scheduling rules: {[r['district'] for r in broken]}")
    return checked


def single_district_schedule(
    spark: SparkSession,
    folder: str,
    district: str = DEFAULT_DISTRICT,
    due=DEFAULT_DUE,
    year: int = YEAR,
    month: int = MONTH,
    target: str | None = None,
) -> DataFrame:
    """Schedule one district's jobs of one due timestamp and write the CSV
    (only when a schedule is found). Jobs that the month can't hold are left
    out and written, with the reason, beside it."""
    calendar = workday_calendar(spark, folder, year, month)
    due_jobs = district_due_jobs(spark, folder, district, due)
    sched.unplaceable_jobs(due_jobs, calendar).write.parquet(output_folder(spark, "single_schedule_left_out"))
    result = sched.single_district_schedule(due_jobs, calendar)
    stored = output_folder(spark, "single_district_schedule")
    result.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    if result.limit(1).count() > 0:
        write_schedule_csv(result, target or output_folder(spark, "single_schedule_csv"))
    return result


def actuals_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.actuals_status_summary(read_planning_csv(spark, folder), read_actuals_csv(spark, folder))
