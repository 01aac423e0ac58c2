"""Crew scheduling for every district at once, with feasibility proofs and
rule checks expressed as relational queries.

Rules: each job gets exactly one workday of the month and one crew; the day
is on or after the job's release date; a crew-day holds at most
``shift_seconds`` of work; a job is late when its day is after its due date,
and the aim is few late jobs (the minimum is not promised).

Scale: jobs are grouped by district. A district is only handed to the Python
packer when its demand fits the month's capacity, so a group's work can never be
larger than that; districts proved infeasible are answered without leaving the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.operators.crew_packing import assign_district

CREWS = 3
SHIFT_SECONDS = 8 * 3600

SCHEDULE_COLUMNS = (
    "callid", "district", "earliest_startdate", "duedate", "scheduleddate", "crew", "duration",
    "is_late", "schedule_status",
)


def planned_jobs(planning: DataFrame) -> DataFrame:
    """Parsed planning rows with repeated callids once (repeats are copies)."""
    return planning.dropDuplicates(["callid"])


def district_due_jobs(planning: DataFrame, district: str, due) -> DataFrame:
    """Planning rows of one district with one exact due timestamp (to the second)."""
    # Passed as text, so the wall-clock time does not depend on the driver's time zone.
    due = due if isinstance(due, str) else due.isoformat(sep=" ")
    return planning.where(
        (F.col("district") == F.lit(district)) & (F.col("duedate") == F.lit(due).cast("timestamp_ntz"))
    )


def _workdays(calendar: DataFrame) -> list[_dt.date]:
    # A month's calendar has at most 23 rows.
    return [r["workday"] for r in calendar.orderBy("workday").collect()]


def _day_indices(jobs: DataFrame, workdays: list[_dt.date]) -> DataFrame:
    """Add ``release_idx`` (first workday on or after the release date) and
    ``due_idx`` (last workday on or before the due date; the last workday
    when there is no due date)."""
    days = F.array(*[F.lit(d) for d in workdays]) if workdays else F.array().cast("array<date>")
    release = F.to_date("earlystart")
    due = F.to_date("duedate")
    return jobs.withColumns({
        "earliest_startdate": release,
        "due_day": due,
        "release_idx": F.size(F.filter(days, lambda w: w < release)),
        "due_idx": F.when(due.isNull(), F.lit(len(workdays) - 1)).otherwise(
            F.size(F.filter(days, lambda w: w <= due)) - 1
        ),
    })


UNPLACEABLE_REASONS = (
    "missing_release", "missing_duration", "negative_duration", "longer_than_shift", "released_after_last_workday",
)


def _judged_jobs(jobs: DataFrame, workdays: list[_dt.date], shift_seconds: int) -> DataFrame:
    """Jobs with their day indices and ``reason``: the first reason why no
    schedule of the month can place them, null for placeable ones."""
    duration = F.col("duration")
    found = (
        F.col("earlystart").isNull(), duration.isNull(), duration < 0, duration > shift_seconds,
        F.col("release_idx") >= len(workdays),
    )
    reasons = F.array(*(F.when(f, F.lit(name)) for f, name in zip(found, UNPLACEABLE_REASONS)))
    return _day_indices(jobs, workdays).withColumn("reason", F.get(F.array_compact(reasons), F.lit(0)))


def _demand_from_day(rows: DataFrame) -> DataFrame:
    """Per district and first possible workday, ``after``: the seconds of all
    jobs that can't start before it (at most one row per workday)."""
    suffix = Window.partitionBy("district").orderBy(F.desc("release_idx")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_day = rows.groupBy("district", "release_idx").agg(F.sum("duration").alias("demand"))
    return by_day.withColumn("after", F.sum("demand").over(suffix))


def _overloaded_districts(rows: DataFrame, n_days: int, day_capacity: int) -> DataFrame:
    """Per district 1 in ``overloaded`` if the jobs that can't start before some
    workday need more than the crew time left from it, else 0."""
    room = (F.lit(n_days) - F.col("release_idx")) * F.lit(day_capacity)
    return _demand_from_day(rows).groupBy("district").agg(F.max((F.col("after") > room).cast("int")).alias("overloaded"))


def schedule_feasibility(
    jobs: DataFrame, calendar: DataFrame, crews: int = CREWS, shift_seconds: int = SHIFT_SECONDS
) -> DataFrame:
    """Per district: jobs, demand and capacity hours, and the first reason
    no schedule can exist (``status`` ``infeasible``), else ``not_proved``.

    Reasons in order: ``missing_values``, ``job_longer_than_shift``,
    ``released_after_last_workday``, ``demand_exceeds_capacity`` (the work
    released on or after some workday exceeds the crew time left from it).
    Passing every check does not prove a schedule exists.
    """
    workdays = _workdays(calendar)
    n_days = len(workdays)
    day_capacity = crews * shift_seconds
    rows = _day_indices(jobs, workdays)
    missing = F.col("earlystart").isNull() | F.col("duration").isNull()
    per_job = rows.select(
        "district", "duration", "release_idx",
        missing.alias("missing"),
        (F.col("duration") > shift_seconds).alias("too_long"),
        (F.col("release_idx") >= n_days).alias("late_release"),
    )
    overload = _overloaded_districts(
        per_job.where(~F.col("missing") & (F.col("release_idx") < n_days)), n_days, day_capacity
    )
    summary = per_job.groupBy("district").agg(
        F.count(F.lit(1)).alias("jobs"),
        (F.coalesce(F.sum("duration"), F.lit(0)) / F.lit(3600.0)).alias("demand_hours"),
        F.max(F.col("missing").cast("int")).alias("any_missing"),
        F.max(F.col("too_long").cast("int")).alias("any_too_long"),
        F.max(F.col("late_release").cast("int")).alias("any_late_release"),
    )
    reason = (
        F.when(F.col("any_missing") == 1, F.lit("missing_values"))
        .when(F.col("any_too_long") == 1, F.lit("job_longer_than_shift"))
        .when(F.col("any_late_release") == 1, F.lit("released_after_last_workday"))
        .when(F.col("overloaded") == 1, F.lit("demand_exceeds_capacity"))
    )
    return summary.join(overload, "district", "left").select(
        "district",
        F.col("jobs").cast("long"),
        F.col("demand_hours").cast("double"),
        F.lit(n_days * day_capacity / 3600.0).alias("capacity_hours"),
        F.when(reason.isNotNull(), F.lit("infeasible")).otherwise(F.lit("not_proved")).alias("status"),
        reason.alias("reason"),
    )


def _pack(rows: DataFrame, group: str, carry, n_days: int, crews: int, shift_seconds: int) -> DataFrame:
    """Run the packer once per ``group``; returns ``carry`` + day and crew."""
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType(
        [T.StructField(c, fields[c].dataType) for c in carry]
        + [T.StructField("day_index", T.LongType()), T.StructField("crew", T.LongType())]
    )
    carried = tuple(carry)

    def body(pdf):
        return assign_district(pdf, n_days=n_days, crews=crews, capacity=shift_seconds, carry=carried)

    needed = list(dict.fromkeys([group, "callid", "release_idx", "due_idx", "duration", *carry]))
    return rows.select(*needed).groupBy(group).applyInPandas(body, schema)


def _date_of(workdays, index_col: str):
    days = F.array(*[F.lit(d) for d in workdays]) if workdays else F.array().cast("array<date>")
    index = F.col(index_col)
    return F.when(index.isNotNull(), F.element_at(days, index.cast("int") + 1))


def _is_late(day, due):
    return F.when(day.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(day > due, F.lit(False))
    )


def crew_schedule(
    jobs: DataFrame, calendar: DataFrame, crews: int = CREWS, shift_seconds: int = SHIFT_SECONDS
) -> DataFrame:
    """One row per job with its workday and crew.

    Jobs that no schedule of the month can place are ``unplaceable``. A
    district's other jobs are placed all or none: ``feasible``, ``infeasible``
    when their demand provably exceeds the crew time, or ``unsolved`` when the
    packer found no schedule. Only feasible rows have a date and a crew.

    ``jobs`` are parsed planning rows with one row per callid; they are read
    several times.
    """
    workdays = _workdays(calendar)
    n_days = len(workdays)
    judged = _judged_jobs(jobs, workdays, shift_seconds)
    overloaded = _overloaded_districts(judged.where(F.col("reason").isNull()), n_days, crews * shift_seconds)
    status = F.when(F.col("reason").isNotNull(), F.lit("unplaceable")).when(F.col("overloaded") == 1, F.lit("infeasible"))
    rows = judged.join(overloaded, "district", "left").withColumn("schedule_status", status)
    carry = ["callid", "district", "earliest_startdate", "due_day", "duration"]
    # The packer returns every job of a district it was given, without a day
    # when it found no schedule.
    packed = _pack(rows.where(F.col("schedule_status").isNull()), "district", carry, n_days, crews, shift_seconds).select(
        *carry,
        _date_of(workdays, "day_index").alias("scheduleddate"),
        F.col("crew").cast("int").alias("crew"),
        F.when(F.col("day_index").isNotNull(), F.lit("feasible")).otherwise(F.lit("unsolved")).alias("schedule_status"),
    )
    decided = rows.where(F.col("schedule_status").isNotNull()).select(
        *carry, F.lit(None).cast("date").alias("scheduleddate"), F.lit(None).cast("int").alias("crew"), "schedule_status"
    )
    return packed.unionByName(decided).select(
        "callid", "district", "earliest_startdate", F.col("due_day").alias("duedate"),
        "scheduleddate", "crew", "duration",
        _is_late(F.col("scheduleddate"), F.col("due_day")).alias("is_late"),
        "schedule_status",
    )


UNPLACEABLE_COLUMNS = ("callid", "district", "earliest_startdate", "duedate", "duration", "reason")


def unplaceable_jobs(jobs: DataFrame, calendar: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Jobs that no schedule of the month can place, whatever else is planned,
    with the first of ``UNPLACEABLE_REASONS`` that applies."""
    judged = _judged_jobs(jobs, _workdays(calendar), shift_seconds).where(F.col("reason").isNotNull())
    return judged.withColumn("duedate", F.col("due_day")).select(*UNPLACEABLE_COLUMNS)


def crew_requirement(jobs: DataFrame, calendar: DataFrame, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Per district the fewest crews whose hours cover its placeable jobs.

    For each workday, the jobs that can't start before it are divided by one
    crew's time from that day on; ``crew_load`` is the greatest such quotient and
    ``tightest_from`` the earliest day with it. Whether the jobs also pack into
    whole shifts isn't tested. ``jobs`` are read twice.
    """
    workdays = _workdays(calendar)
    judged = _judged_jobs(jobs, workdays, shift_seconds)
    counted = judged.groupBy("district").agg(F.count_if(F.col("reason").isNull()).alias("jobs"))
    # The quotient is greatest on a day that some job waits for; the first
    # workday stands in where no job takes any time.
    capacity = (F.lit(len(workdays)) - F.col("release_idx")) * F.lit(shift_seconds)
    day = F.when(F.col("after") > 0, F.col("release_idx")).otherwise(F.lit(0))
    need = F.struct(
        (F.col("after") / capacity).alias("crew_load"),
        (-day).alias("earliest"),
        F.expr("after div capacity + if(after % capacity > 0, 1, 0)").alias("crews"),
    )
    tightest = _demand_from_day(judged.where(F.col("reason").isNull())).withColumn("capacity", capacity).groupBy("district").agg(
        F.max(need).alias("need")
    ).withColumn("index", -F.col("need.earliest"))
    return counted.join(tightest, "district", "left").select(
        "district",
        "jobs",
        F.coalesce("need.crew_load", F.lit(0.0)).alias("crew_load"),
        F.coalesce("need.crews", F.lit(0)).cast("long").alias("crews_needed"),
        _date_of(workdays, "index").alias("tightest_from"),
    )


def single_district_schedule(
    jobs: DataFrame, calendar: DataFrame, crews: int = CREWS, shift_seconds: int = SHIFT_SECONDS
) -> DataFrame:
    """Schedule one set of jobs (every row a job, repeats included) without those
    that the month can't hold (``unplaceable_jobs`` lists them).

    Returns ``callid, earliest_startdate, duedate, scheduleddate``; no rows when
    no schedule is found.
    """
    workdays = _workdays(calendar)
    n_days = len(workdays)
    placeable = _judged_jobs(jobs, workdays, shift_seconds).where(F.col("reason").isNull())
    # Demand within the month's crew time also bounds what the one packing task receives.
    demand = placeable.agg(F.coalesce(F.sum("duration"), F.lit(0))).first()[0]
    rows = placeable.where(F.lit(demand <= n_days * crews * shift_seconds)).withColumn("_set", F.lit(0))
    packed = _pack(rows, "_set", ["callid", "earliest_startdate", "due_day"], n_days, crews, shift_seconds)
    # An unsolved set comes back whole, without days.
    return packed.where(F.col("day_index").isNotNull()).select(
        "callid", "earliest_startdate", F.col("due_day").alias("duedate"),
        _date_of(workdays, "day_index").alias("scheduleddate"),
    )


def audit_schedule(
    schedule: DataFrame, jobs: DataFrame, calendar: DataFrame, shift_seconds: int = SHIFT_SECONDS
) -> DataFrame:
    """Per district: jobs, late jobs, peak crew-day load and rule violations.

    ``schedule`` has ``callid, district, earliest_startdate, duedate,
    scheduleddate, crew, duration`` (rows without a date are ignored);
    ``jobs`` has one row per planned ``callid`` with its ``district``.
    """
    sched = schedule.where(F.col("scheduleddate").isNotNull())
    workdays = calendar.select(F.col("workday").alias("scheduleddate"), F.lit(True).alias("__workday"))
    per_job = sched.join(F.broadcast(workdays), "scheduleddate", "left").groupBy("district").agg(
        F.count_if(F.col("scheduleddate") > F.col("duedate")).alias("late_jobs"),
        F.count_if(F.col("scheduleddate") < F.col("earliest_startdate")).alias("before_release"),
        F.count_if(F.col("__workday").isNull()).alias("not_workday"),
    )
    loads = sched.groupBy("district", "scheduleddate", "crew").agg(F.sum("duration").alias("load"))
    per_slot = loads.groupBy("district").agg(
        F.max("load").cast("long").alias("peak_crew_day_seconds"),
        F.count_if(F.col("load") > shift_seconds).alias("over_capacity"),
    )
    job_keys = jobs.select("callid", "district")
    unscheduled = (
        job_keys.join(sched.select("callid"), "callid", "left_anti")
        .groupBy("district").agg(F.count(F.lit(1)).alias("unscheduled"))
    )
    job_counts = job_keys.groupBy("district").agg(F.count(F.lit(1)).alias("jobs"))
    out = (
        job_counts.join(per_job, "district", "full")
        .join(per_slot, "district", "full")
        .join(unscheduled, "district", "full")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "district",
        F.coalesce(F.col("jobs").cast("long"), zero).alias("jobs"),
        F.coalesce(F.col("late_jobs").cast("long"), zero).alias("late_jobs"),
        "peak_crew_day_seconds",
        F.coalesce(F.col("over_capacity").cast("long"), zero).alias("over_capacity"),
        F.coalesce(F.col("before_release").cast("long"), zero).alias("before_release"),
        F.coalesce(F.col("not_workday").cast("long"), zero).alias("not_workday"),
        F.coalesce(F.col("unscheduled").cast("long"), zero).alias("unscheduled"),
    )


def schedule_rule_check(
    schedule: DataFrame, jobs: DataFrame, calendar: DataFrame, shift_seconds: int = SHIFT_SECONDS
) -> DataFrame:
    """A ``crew_schedule`` result checked against the planned ``jobs``, per district.

    ``rule_violations`` counts placeable jobs assigned other than once, jobs
    before their release or off a workday, and crew-days over capacity. It and
    ``late_jobs`` are null unless the district's placeable jobs are ``feasible``.
    """
    workdays = calendar.select(F.col("workday").alias("scheduleddate"), F.lit(True).alias("on_workday"))
    assigned = (
        schedule.join(F.broadcast(workdays), "scheduleddate", "left")
        .groupBy("callid")
        .agg(
            F.count("scheduleddate").alias("times"),
            F.min("scheduleddate").alias("first_day"),
            F.count_if(F.col("scheduleddate").isNotNull() & F.col("on_workday").isNull()).alias("off"),
            F.max(F.col("is_late").cast("int")).alias("late"),
            F.max("schedule_status").alias("status"),
        )
    )
    release = F.to_date("earlystart")
    placeable = F.coalesce(F.col("status") != "unplaceable", F.lit(True))
    per_district = jobs.select("callid", "district", "earlystart").join(assigned, "callid", "left").groupBy("district").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(~placeable).alias("unplaceable_jobs"),
        F.max(F.when(placeable, F.col("status"))).alias("schedule_status"),
        F.coalesce(F.sum("late"), F.lit(0)).alias("late_jobs"),
        F.count_if(placeable & (F.coalesce("times", F.lit(0)) != 1)).alias("not_once"),
        F.count_if((F.col("first_day") < release) | (F.col("off") > 0)).alias("misplaced"),
    )
    # Crew-days are weighed with the planned durations.
    loads = (
        schedule.where(F.col("scheduleddate").isNotNull()).select("callid", "scheduleddate", "crew")
        .join(jobs.select("callid", "district", "duration"), "callid")
        .groupBy("district", "scheduleddate", "crew").agg(F.sum("duration").alias("load"))
        .groupBy("district").agg(F.count_if(F.col("load") > shift_seconds).alias("over"))
    )
    feasible = F.col("schedule_status") == "feasible"
    violations = F.col("not_once") + F.col("misplaced") + F.coalesce(F.col("over"), F.lit(0))
    return per_district.join(loads, "district", "left").select(
        "district",
        "jobs",
        "unplaceable_jobs",
        "schedule_status",
        F.when(feasible, F.col("late_jobs")).cast("long").alias("late_jobs"),
        F.when(feasible, violations).cast("long").alias("rule_violations"),
    )
