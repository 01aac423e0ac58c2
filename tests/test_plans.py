"""Physical plans: scans read only the columns a job needs with its filters
pushed into them, no job evaluates Python row by row or forms a cartesian
product, and Python runs in tasks only in the per-district crew packer."""

import contextlib
import io
import os
import re

import pytest

from fieldpulse.operators import scheduling as sched
from fieldpulse.operators.fact import work_order_fact_by_order
from fieldpulse.plans import quality, scheduling, volume, workorders
from fieldpulse.sources import read_work_order_tables
from fieldpulse.sources.order_store import write_order_store

JOBS = [
    (workorders, "technician_utilization"),
    (workorders, "daily_utilization"),
    (workorders, "technician_utilization_reported"),
    (workorders, "dispatch_area_utilization"),
    (workorders, "zip_utilization"),
    (workorders, "zip_utilization_complete"),
    (workorders, "zip_utilization_geo"),
    (workorders, "work_order_fact_left"),
    (workorders, "jobs_per_technician"),
    (workorders, "busiest_technicians"),
    (workorders, "lowest_utilization"),
    (workorders, "utilization_definitions_compare"),
    (workorders, "daily_elapsed_utilization"),
    (workorders, "sector_daily_utilization"),
    (workorders, "utilization_by_job_count"),
    (workorders, "utilization_by_weekday"),
    (workorders, "approx_utilization_quantiles"),
    (workorders, "lifecycle_durations"),
    (workorders, "lifecycle_stage_means"),
    (workorders, "hourly_activity_report"),
    (workorders, "hourly_extremes"),
    (workorders, "approx_hourly_technicians"),
    (workorders, "hourly_technician_utilization"),
    (workorders, "technician_day_overlap"),
    (workorders, "job_duration_accuracy"),
    (workorders, "priority_response_times"),
    (workorders, "sector_density"),
    (workorders, "technician_idle_gaps"),
    (workorders, "utilization_restatement"),
    (workorders, "order_backlog_daily"),
    (workorders, "reassignment_rate"),
    (volume, "regional_demand_change"),
    (scheduling, "crew_requirement"),
    (volume, "orders_with_job_code"),
    (volume, "order_volume_counts"),
    (quality, "null_profile"),
    (quality, "order_state_fanout"),
    (scheduling, "schedule_feasibility"),
    (scheduling, "schedule_unplaceable_jobs"),
    (scheduling, "actuals_status_summary"),
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> dict:
    """Table name -> set of columns its scans read."""
    found = {}
    for m in re.finditer(r"Location: \S+ \[file:[^\]]*/(\w+)\.parquet\]\n(?:.*\n){0,3}?ReadSchema: struct<([^\n]*)>", text):
        cols = {c.split(":")[0] for c in re.findall(r"(?:^|,)(\w+):", m.group(2))}
        found.setdefault(m.group(1), set()).update(cols)
    return found


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _m, n in JOBS])
def test_no_python_and_no_pairs(spark, folder, module, name):
    text = plan_text(getattr(module, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name
    assert not any(node in text for node in PAIR_NODES), name


def test_python_only_in_the_crew_packer(spark, folder):
    calendar = scheduling.workday_calendar(spark, folder)
    text = plan_text(sched.crew_schedule(scheduling.jobs(spark, folder), calendar))
    # The packer runs once per district: one grouped-map node in the plan.
    assert text.count("FlatMapGroupsInPandas (") == 1
    assert not any(node in text for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))
    assert not any(node in text for node in PAIR_NODES)


def test_flagship_scans_are_pruned_and_filtered(spark, folder):
    text = plan_text(workorders.technician_utilization(spark, folder))
    assert read_schemas(text) == {
        "work_order": {"order_id", "job_code"},
        "job_code": {"job_code_id"},
        "order_state": {"for_order", "latest_assignment", "enroute_at", "onsite_at", "completed"},
        "assignment": {"assignment_id", "for_resource"},
        "resource": {"resource_id", "for_user"},
        "tech_user": {"user_id", "logon_id"},
    }
    assert "PushedFilters: [IsNotNull(latest_assignment), IsNotNull(for_order)]" in text


def test_response_times_share_one_shuffle_of_the_state_side(spark, folder):
    text = plan_text(workorders.priority_response_times(spark, folder))
    assert read_schemas(text) == {
        "order_state": {"order_state_id", "for_order", "dispatch_at", "onsite_at"},
        "work_order": {"order_id", "priority"},
    }
    # The copy removal reuses the partitioning by order id: the only
    # exchange on the state side is the one by ``for_order``.
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    by_order = [e for e in exchanges if e.startswith("for_order#")]
    assert len(by_order) == 1
    assert not any("order_state_id#" in e for e in exchanges)


@pytest.mark.parametrize(
    "name",
    ["technician_workload", "busiest_technicians", "utilization_vs_jobs", "utilization_definitions_compare"],
)
def test_fact_is_built_once(spark, folder, name):
    text = plan_text(getattr(workorders, name)(spark, folder))
    # One scan of the state records means one six-table join.
    assert len(re.findall(r"Location: \S+ \[file:[^\]]*/order_state\.parquet\]", text)) == 1


def test_stored_orders_and_states_meet_without_a_shuffle(spark, folder, tmp_path):
    tables = write_order_store(read_work_order_tables(spark, folder), str(tmp_path), 4, "plan_test")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan_text(work_order_fact_by_order(tables)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert exchanges and not any(e.startswith(("order_id#", "for_order#")) for e in exchanges)
    # A second run replaces the tables.
    again = write_order_store(read_work_order_tables(spark, folder), str(tmp_path), 4, "plan_test")
    assert again.work_order.count() == read_work_order_tables(spark, folder).work_order.count()
