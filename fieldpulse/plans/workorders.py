"""Jobs over the work-order tables: the fact, utilization under its four
definitions, lifecycle, hourly activity and the distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.operators import distributions as dist
from fieldpulse.operators import backlog, durations, elapsed, hourly, idle, intervals, lifecycle, overlap, reassignment
from fieldpulse.operators import response, restatement
from fieldpulse.operators import utilization as util
from fieldpulse.operators.fact import work_order_fact as build_fact
from fieldpulse.operators.fact import work_order_fact_by_order
from fieldpulse.operators.fact import work_order_fact_left as build_fact_left
from fieldpulse.operators.geo import zip_map_layer as add_to_features
from fieldpulse.operators.geo import zip_utilization_geo as match_geo
from fieldpulse.session import checkpoint_root, checkpointed, output_folder
from fieldpulse.sources import read_map_features, read_table, read_work_order_tables, read_zip_boundaries, write_map_features, write_table
from fieldpulse.sources.order_store import default_buckets, write_order_store
from fieldpulse.sources.tables import table_path


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The inner-joined work-order fact of the tables in ``folder``."""
    return build_fact(read_work_order_tables(spark, folder))


def left_fact(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact_left(read_work_order_tables(spark, folder))


def work_order_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the fact, write it as a Parquet table and return the written table."""
    target = target or output_folder(spark, "work_order_fact")
    fact(spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def work_order_fact_left(spark: SparkSession, folder: str) -> DataFrame:
    return left_fact(spark, folder)


def work_durations(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.work_durations(fact(spark, folder))


def work_day_slices(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.work_day_slices(fact(spark, folder))


def daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return util.daily_utilization(fact(spark, folder))


def technician_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily share of a 7-hour shift per technician, from lifecycle stamps."""
    return util.technician_utilization(fact(spark, folder))


def technician_utilization_reported(spark: SparkSession, folder: str) -> DataFrame:
    return util.technician_utilization_reported(fact(spark, folder))


def dispatch_area_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return util.dispatch_area_utilization(fact(spark, folder))


def zip_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return util.zip_utilization(fact(spark, folder))


def zip_utilization_complete(spark: SparkSession, folder: str) -> DataFrame:
    return util.zip_utilization(fact(spark, folder), complete_rows_only=True)


def zip_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_zip_boundaries(spark, table_path(folder, "zip_boundary"))


def zip_utilization_geo(spark: SparkSession, folder: str, boundaries: str | None = None) -> DataFrame:
    """Utilization per ZIP with its boundary, from the folder's boundary table
    or from the Parquet or GeoJSON file at ``boundaries``."""
    shapes = read_zip_boundaries(spark, boundaries) if boundaries else zip_boundaries(spark, folder)
    return match_geo(zip_utilization(spark, folder), shapes)


def zip_map_layer(spark: SparkSession, folder: str, boundaries: str, target: str | None = None) -> DataFrame:
    """Utilization per ZIP added to the GeoJSON Features at ``boundaries`` and
    written as a map layer, one Feature per line."""
    # The layer is written and returned, so its figures are computed once.
    layer = checkpointed(add_to_features(zip_utilization(spark, folder), read_map_features(spark, boundaries)))
    write_map_features(layer, target or output_folder(spark, "zip-map-layer") + ".geojsonl")
    return layer


def jobs_per_technician(spark: SparkSession, folder: str) -> DataFrame:
    return util.jobs_per_technician(fact(spark, folder))


def _workload(spark: SparkSession, folder: str) -> DataFrame:
    return util.technician_workload_from_fact(fact(spark, folder))


def technician_workload(spark: SparkSession, folder: str) -> DataFrame:
    return _workload(spark, folder)


def utilization_vs_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return util.utilization_vs_jobs(_workload(spark, folder))


def lowest_utilization(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return util.lowest_utilization(util.technician_utilization_reported(fact(spark, folder)), n)


def busiest_technicians(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return util.busiest_technicians(_workload(spark, folder), n)


def utilization_definitions_compare(spark: SparkSession, folder: str) -> DataFrame:
    return util.utilization_definitions_compare(fact(spark, folder))


def daily_elapsed_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return elapsed.daily_elapsed_utilization(fact(spark, folder))


def sector_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    # A slice needs a technician and a job code name, so the inner fact has all its rows.
    return elapsed.sector_daily_utilization(fact(spark, folder))


def utilization_by_job_count(spark: SparkSession, folder: str) -> DataFrame:
    return elapsed.utilization_by_job_count(daily_elapsed_utilization(spark, folder))


def utilization_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return elapsed.utilization_by_weekday(daily_elapsed_utilization(spark, folder))


def approx_utilization_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return elapsed.approx_utilization_quantiles(daily_elapsed_utilization(spark, folder))


def lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.lifecycle_durations(fact(spark, folder))


def lifecycle_stage_means(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.lifecycle_stage_means(lifecycle_durations(spark, folder))


def technician_day_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Technician-days whose jobs overlap in time, with the overlap measured.

    The sweep reads its event table twice; the table is checkpointed once so
    the six-table fact is built a single time.
    """
    return overlap.overlap_from_events(checkpointed(overlap.sweep_events(fact(spark, folder))))


def job_duration_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per job code, on-site minutes of its jobs against its typical duration."""
    return durations.job_duration_accuracy(fact(spark, folder), read_table(spark, folder, "job_code"))


def priority_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per order priority and dispatch month, minutes from dispatch to arrival on site."""
    return response.priority_response_times(
        read_table(spark, folder, "order_state"), read_table(spark, folder, "work_order")
    )


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.hourly_activity(fact(spark, folder))


def hourly_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.hourly_activity_report(hourly_activity(spark, folder))


def hourly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.hourly_extremes(hourly_activity_report(spark, folder))


def hourly_technician_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization per technician, date and clock hour, slices of one hour summed first."""
    return hourly.hourly_technician_utilization(fact(spark, folder))


def technician_sketches(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the technicians at work in each hour as small sketches, and return them."""
    target = write_table(hourly.technician_sketches(hourly_activity(spark, folder)), target or output_folder(spark, "technician-sketches"))
    return spark.read.parquet(target)


def approx_hourly_technicians(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.approx_hourly_technicians(technician_sketches(spark, folder))


def active_technicians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate technicians at work per day, week and month, from the stored sketches."""
    return hourly.active_technicians(technician_sketches(spark, folder))


def work_order_store(spark: SparkSession, folder: str, target: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store orders and state records by order id, build the fact from them, and
    return the rows and distinct orders of all three tables."""
    target = target or f"{checkpoint_root(spark)}/fieldpulse/order-store"
    tables = write_order_store(read_work_order_tables(spark, folder), target, buckets or default_buckets(spark))
    counted = ((tables.work_order, "work_order", "order_id"), (tables.order_state, "order_state", "for_order"),
               (work_order_fact_by_order(tables), "work_order_fact", "order_id"))
    sizes = [
        table.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("orders")).select(F.lit(name).alias("table_name"), "*")
        for table, name, key in counted
    ]
    return sizes[0].unionByName(sizes[1]).unionByName(sizes[2])


def technician_histogram(spark: SparkSession, folder: str, measure: str = "timestamp") -> DataFrame:
    """Technicians per 20 bins of utilization percent (``timestamp`` or ``reported``)."""
    f = fact(spark, folder)
    if measure == "timestamp":
        values = util.technician_utilization(f)
    elif measure == "reported":
        values = util.technician_utilization_reported(f)
    else:
        raise ValueError("measure must be 'timestamp' or 'reported'")
    # The value range is read before binning; checkpointing the values
    # keeps the fact from being built twice.
    return dist.technician_histogram(checkpointed(values))


def daily_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dist.daily_distribution(checkpointed(daily_elapsed_utilization(spark, folder)))


def sector_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dist.sector_histogram(checkpointed(sector_daily_utilization(spark, folder)))


def sector_density(spark: SparkSession, folder: str) -> DataFrame:
    # The density reads the daily rates twice (bandwidth, then weights); the
    # checkpoint keeps the fact from being built twice.
    return dist.sector_density(checkpointed(sector_daily_utilization(spark, folder)))


def read_zip_boundaries_table(spark: SparkSession, folder: str) -> DataFrame:
    return zip_boundaries(spark, folder)


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday")


def technician_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches between two jobs of a technician's day with no work open."""
    return idle.idle_gaps(checkpointed(idle.work_starts(fact(spark, folder))))


def utilization_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Per technician and month, utilization at the month's close and now."""
    return restatement.utilization_restatement(build_fact(read_work_order_tables(spark, folder), carry=("timestamp",)))


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per dispatch area and day, orders opened, finished, open and overdue."""
    changes = backlog.backlog_changes(read_table(spark, folder, "work_order"), read_table(spark, folder, "order_state"))
    return backlog.order_backlog_daily(checkpointed(changes))


def reassignment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per dispatch area and job code, how often orders change technicians."""
    return reassignment.reassignment_rate(read_work_order_tables(spark, folder))
