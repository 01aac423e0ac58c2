"""Keep the work-order fact current batch by batch.

Order-state records arrive in daily batches (the calendar date of their
load ``timestamp``; records without one form a batch of their own, the
oldest). Each batch is joined to the other five tables exactly as the fact
is, and merged by ``order_state_id``: a new id is inserted and a known id
replaces its row.

Layout under ``target``:

* ``rows/<run>/`` -- the fact rows of one run's batches, written once;
* ``_committed/`` -- a JSON log: per committed batch its run and folder.

Nothing that was written is changed later. A run writes its rows to a new
folder and then adds its batches to the log, in one file. Readers see only
folders in the log, so a run that stops half-way leaves no trace in the
table and its batches stay pending. A committed batch is never applied again.
The table is the row of the latest batch per id. When many runs have gathered,
``compact`` writes that table as a new run; the folders that it replaces are no
longer read and may be deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.operators.fact import FACT_COLUMNS, work_order_fact
from fieldpulse.session import output_folder
from fieldpulse.sources import read_work_order_tables
from fieldpulse.sources.tables import WorkOrderTables

MERGED_COLUMNS = ("order_state_id", *[c for c in FACT_COLUMNS if c != "order_state_id"])

#: The batch of records without a load time.
UNDATED = _dt.date(1900, 1, 1)
#: Daily batches that one run applies; a first load of several years commits year by year.
BATCHES_PER_RUN = 366
#: Runs that are read together before they are compacted.
MOST_RUNS = 30


def committed_batches(spark: SparkSession, target: str) -> dict[_dt.date, tuple[int, str]]:
    """Per committed batch date, the run and folder that hold its rows now (one entry per calendar date)."""
    try:
        log = spark.read.schema("batch_date date, run bigint, folder string").json(f"{target}/_committed")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return {}
        raise
    latest = log.groupBy("batch_date").agg(F.max(F.struct("run", "folder")).alias("now"))
    return {r["batch_date"]: (r["now"]["run"], r["now"]["folder"]) for r in latest.collect()}


def _latest(rows: DataFrame) -> DataFrame:
    """Per id the row of its latest batch. Exact copies of a record are equal
    structs, so the same aggregate removes them."""
    values = [c for c in MERGED_COLUMNS if c != "order_state_id"]
    return rows.groupBy("order_state_id").agg(F.max(F.struct("batch_date", *values)).alias("r")).select("order_state_id", "r.*")


def _write(rows: DataFrame, target: str, run: int) -> str:
    folder = f"{run}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{target}/rows/{folder}")
    return folder


def _commit(spark: SparkSession, target: str, dates: list, run: int, folder: str) -> None:
    entries = spark.createDataFrame([(d, run, folder) for d in dates], "batch_date date, run bigint, folder string")
    entries.coalesce(1).write.mode("append").json(f"{target}/_committed")


def _batch_rows(spark: SparkSession, tables: WorkOrderTables, dates: list) -> DataFrame:
    """The fact rows of some batches; ``dates`` are in order."""
    loaded = F.col("timestamp")
    day = lambda d: F.lit(d.isoformat()).cast("timestamp_ntz")
    # The range reaches the scan; the exact dates are then chosen by join.
    near = (loaded >= day(dates[0])) & (loaded < day(dates[-1] + _dt.timedelta(days=1)))
    if dates[0] == UNDATED:
        near |= loaded.isNull()
    chosen = F.broadcast(spark.createDataFrame([(d,) for d in dates], "batch_date date"))
    states = tables.order_state.where(near).withColumn("batch_date", _batch_date()).join(chosen, "batch_date", "left_semi")
    return _latest(work_order_fact(tables.replace(order_state=states), carry=("batch_date",)))


def _batch_date():
    return F.coalesce(F.to_date("timestamp"), F.lit(UNDATED))


def merge_batches(spark: SparkSession, tables: WorkOrderTables, target: str, batches_per_run: int = BATCHES_PER_RUN) -> list:
    """Apply all batches that are not committed, oldest first; returns their dates."""
    done = committed_batches(spark, target)
    found = tables.order_state.select(_batch_date().alias("batch_date")).distinct().collect()
    pending = sorted({r["batch_date"] for r in found} - set(done))
    run = max((r for r, _folder in done.values()), default=0)
    for first in range(0, len(pending), batches_per_run):
        dates = pending[first:first + batches_per_run]
        run += 1
        _commit(spark, target, dates, run, _write(_batch_rows(spark, tables, dates), target, run))
    return pending


def _current(spark: SparkSession, target: str, done: dict) -> DataFrame:
    folders = sorted({folder for _run, folder in done.values()})
    rows = spark.read.parquet(*(f"{target}/rows/{folder}" for folder in folders))
    # One run holds every id once.
    return _latest(rows) if len(folders) > 1 else rows


def read_merged_fact(spark: SparkSession, target: str) -> DataFrame:
    """The merged fact table, its key ``order_state_id`` first."""
    return _current(spark, target, committed_batches(spark, target)).select(*MERGED_COLUMNS)


def compact(spark: SparkSession, target: str) -> None:
    """Write the merged table as one run that takes the place of all earlier ones."""
    done = committed_batches(spark, target)
    run = max(r for r, _folder in done.values()) + 1
    _commit(spark, target, sorted(done), run, _write(_current(spark, target, done), target, run))


def fact_incremental_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every uncommitted order-state batch into the fact table at
    ``target`` and return the merged table."""
    target = (target or output_folder(spark, "fact_incremental_merge")).rstrip("/")
    tables = read_work_order_tables(spark, folder)
    merge_batches(spark, tables, target)
    done = committed_batches(spark, target)
    if not done:  # without a state record there is no fact row
        return work_order_fact(tables).select(*MERGED_COLUMNS)
    if len({f for _run, f in done.values()}) > MOST_RUNS:
        compact(spark, target)
    return read_merged_fact(spark, target)
