"""Every job with a reference SQL statement gives the same rows as DuckDB
running that statement over the same tables (sf0.01 and the odd-rows copy)."""

import os

import pytest

from fieldpulse.plans import incremental, quality, quality_sql, reports, reports_sql, scheduling, scheduling_sql
from fieldpulse.plans import volume, volume_sql, workorders, workorders_sql
from tests.compare import duckdb_rows, same_rows

CASES = [
    (workorders.work_order_fact_left, workorders_sql.WORK_ORDER_FACT_LEFT_SQL),
    (workorders.work_durations, workorders_sql.WORK_DURATIONS_SQL),
    (workorders.work_day_slices, workorders_sql.WORK_DAY_SLICES_SQL),
    (workorders.daily_utilization, workorders_sql.DAILY_UTILIZATION_SQL),
    (workorders.technician_utilization, workorders_sql.TECHNICIAN_UTILIZATION_SQL),
    (workorders.technician_utilization_reported, workorders_sql.TECHNICIAN_UTILIZATION_REPORTED_SQL),
    (workorders.dispatch_area_utilization, workorders_sql.DISPATCH_AREA_UTILIZATION_SQL),
    (workorders.zip_utilization, workorders_sql.ZIP_UTILIZATION_SQL),
    (workorders.zip_utilization_complete, workorders_sql.ZIP_UTILIZATION_COMPLETE_SQL),
    (workorders.zip_utilization_geo, workorders_sql.ZIP_UTILIZATION_GEO_SQL),
    (workorders.read_zip_boundaries_table, workorders_sql.READ_ZIP_BOUNDARIES_SQL),
    (workorders.jobs_per_technician, workorders_sql.JOBS_PER_TECHNICIAN_SQL),
    (workorders.technician_workload, workorders_sql.TECHNICIAN_WORKLOAD_SQL),
    (workorders.utilization_vs_jobs, workorders_sql.UTILIZATION_VS_JOBS_SQL),
    (workorders.lowest_utilization, workorders_sql.LOWEST_UTILIZATION_SQL),
    (workorders.busiest_technicians, workorders_sql.BUSIEST_TECHNICIANS_SQL),
    (workorders.utilization_definitions_compare, workorders_sql.UTILIZATION_DEFINITIONS_COMPARE_SQL),
    (workorders.daily_elapsed_utilization, workorders_sql.DAILY_ELAPSED_UTILIZATION_SQL),
    (workorders.sector_daily_utilization, workorders_sql.SECTOR_DAILY_UTILIZATION_SQL),
    (workorders.utilization_by_job_count, workorders_sql.UTILIZATION_BY_JOB_COUNT_SQL),
    (workorders.utilization_by_weekday, workorders_sql.UTILIZATION_BY_WEEKDAY_SQL),
    (workorders.lifecycle_durations, workorders_sql.LIFECYCLE_DURATIONS_SQL),
    (workorders.lifecycle_stage_means, workorders_sql.LIFECYCLE_STAGE_MEANS_SQL),
    (workorders.hourly_activity, workorders_sql.HOURLY_ACTIVITY_SQL),
    (workorders.hourly_activity_report, workorders_sql.HOURLY_ACTIVITY_REPORT_SQL),
    (workorders.hourly_extremes, workorders_sql.HOURLY_EXTREMES_SQL),
    (workorders.technician_histogram, workorders_sql.TECHNICIAN_HISTOGRAM_SQL),
    (workorders.daily_distribution, workorders_sql.DAILY_DISTRIBUTION_SQL),
    (workorders.sector_histogram, workorders_sql.SECTOR_HISTOGRAM_SQL),
    (workorders.sector_density, workorders_sql.SECTOR_DENSITY_SQL),
    (workorders.work_order_fact, workorders_sql.WORK_ORDER_FACT_SQL),
    (workorders.technician_idle_gaps, workorders_sql.TECHNICIAN_IDLE_GAPS_SQL),
    (workorders.utilization_restatement, workorders_sql.UTILIZATION_RESTATEMENT_SQL),
    (workorders.order_backlog_daily, workorders_sql.ORDER_BACKLOG_DAILY_SQL),
    (workorders.reassignment_rate, workorders_sql.REASSIGNMENT_RATE_SQL),
    (workorders.work_order_store, workorders_sql.WORK_ORDER_STORE_SQL),
    (incremental.fact_incremental_merge, workorders_sql.FACT_INCREMENTAL_MERGE_SQL),
    (reports.utilization_report, reports_sql.UTILIZATION_REPORT_SQL),
    (quality.null_profile, quality_sql.NULL_PROFILE_SQL),
    (quality.reference_integrity, quality_sql.REFERENCE_INTEGRITY_SQL),
    (quality.order_state_fanout, quality_sql.ORDER_STATE_FANOUT_SQL),
    (quality.state_record_quarantine, quality_sql.STATE_RECORD_QUARANTINE_SQL),
    (volume.regional_demand_change, volume_sql.REGIONAL_DEMAND_CHANGE_SQL),
    (volume.orders_with_job_code, volume_sql.ORDERS_WITH_JOB_CODE_SQL),
    (volume.order_volume_counts, volume_sql.ORDER_VOLUME_COUNTS_SQL),
    (volume.date_bounds, volume_sql.DATE_BOUNDS_SQL),
    (volume.volume_trend, volume_sql.VOLUME_TREND_SQL),
    (volume.top_job_types, volume_sql.TOP_JOB_TYPES_SQL),
    (volume.volume_summary, volume_sql.VOLUME_SUMMARY_SQL),
    (volume.volume_report, volume_sql.VOLUME_REPORT_SQL),
    (scheduling.read_planning_csv, scheduling_sql.READ_PLANNING_CSV_SQL),
    (scheduling.read_actuals_csv, scheduling_sql.READ_ACTUALS_CSV_SQL),
    (scheduling.workday_calendar, scheduling_sql.WORKDAY_CALENDAR_SQL),
    (scheduling.district_due_jobs, scheduling_sql.DISTRICT_DUE_JOBS_SQL),
    (scheduling.schedule_feasibility, scheduling_sql.SCHEDULE_FEASIBILITY_SQL),
    (scheduling.schedule_unplaceable_jobs, scheduling_sql.SCHEDULE_UNPLACEABLE_JOBS_SQL),
    (scheduling.crew_requirement, scheduling_sql.CREW_REQUIREMENT_SQL),
    (scheduling.actuals_status_summary, scheduling_sql.ACTUALS_STATUS_SUMMARY_SQL),
]

# The full list runs on sf0.01; the odd-rows copy runs the ones most exposed
# to nulls, repeats and text quirks.
ODD = {
    "work_order_fact_left", "work_day_slices", "technician_utilization", "zip_utilization",
    "dispatch_area_utilization", "sector_daily_utilization", "hourly_activity", "null_profile",
    "reference_integrity", "order_state_fanout", "volume_trend", "read_planning_csv",
    "schedule_feasibility", "actuals_status_summary", "lifecycle_stage_means", "schedule_unplaceable_jobs",
    "work_order_store", "technician_idle_gaps", "utilization_restatement", "order_backlog_daily", "reassignment_rate",
    "state_record_quarantine", "regional_demand_change", "crew_requirement",
}


def _check(spark, folder, job, sql):
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    ok, message = same_rows(df.collect(), expected)
    assert ok, message


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_root, job, sql):
    _check(spark, os.path.join(data_root, "sf0.01"), job, sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in ODD],
                         ids=[j.__name__ for j, _ in CASES if j.__name__ in ODD])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy beside the scale folders")
    _check(spark, odd, job, sql)
