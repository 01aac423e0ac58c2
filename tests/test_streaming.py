"""The stream jobs on small hand-made tables: records land as files in two
steps, the job is stopped and restarted from its checkpoint in between, and
the result must equal the batch answer over the distinct records."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators.fact import work_order_fact
from fieldpulse.operators.utilization import daily_utilization
from fieldpulse.operators.volume import daily_order_counts
from fieldpulse.schemas import ORDER_STATE
from fieldpulse.streaming.daily_utilization import current_daily_utilization, start_daily_utilization_stream
from fieldpulse.streaming.order_state_ingest import start_order_state_ingest
from fieldpulse.streaming.order_volume import current_order_volume, start_order_volume_stream
from fieldpulse.streaming.work_order_fact import STREAMED_TABLES, _arrived, current_work_order_fact, start_work_order_fact_stream
from tests.builders import seven_order_tables


def _rows(df, digits=9):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _run_in_two_steps(start, first, second):
    """Land ``first``, run the stream to the end of its input, stop; then
    land ``second`` and restart from the same checkpoint."""
    work = tempfile.mkdtemp(prefix="fieldpulse-stream-")
    landing, target, checkpoint = f"{work}/landing", f"{work}/target", f"{work}/checkpoint"
    for part in (first, second):
        part.write.mode("append").parquet(landing)
        query = start(landing, target, checkpoint)
        query.awaitTermination()
        query.stop()
    return target


def _replayed_states(spark):
    """The seven state records plus replayed copies: one copy lands with its
    original, one lands in the later step (a replay of an old load)."""
    states = seven_order_tables(spark).order_state
    first = states.where(F.col("order_state_id") <= 104)
    copy_now = states.where(F.col("order_state_id") == 102)
    second = states.where(F.col("order_state_id") > 104)
    copy_later = states.where(F.col("order_state_id").isin(101, 105))
    return states, first.unionByName(copy_now), second.unionByName(copy_later)


def test_ingest_keeps_each_record_once_across_a_restart(spark):
    states, first, second = _replayed_states(spark)
    assert first.count() + second.count() == 10
    target = _run_in_two_steps(
        lambda src, tgt, ck: start_order_state_ingest(spark, src, tgt, ck, max_files_per_trigger=1),
        first, second,
    )
    got = spark.read.schema(ORDER_STATE).parquet(target)
    assert _rows(got) == _rows(states)


def test_daily_utilization_stream_equals_the_batch_answer(spark):
    tables = seven_order_tables(spark)
    states, first, second = _replayed_states(spark)
    target = _run_in_two_steps(
        lambda src, tgt, ck: start_daily_utilization_stream(spark, src, tables, tgt, ck, max_files_per_trigger=1),
        first, second,
    )
    streamed = current_daily_utilization(spark, target)
    batch = daily_utilization(work_order_fact(tables.replace(order_state=states)))
    assert streamed.columns == batch.columns
    assert _rows(streamed) == _rows(batch)
    # Technician A's job 3 crosses midnight, so two dates share its time.
    a_days = {r["date"] for r in streamed.where("logon_id = 'A'").collect()}
    assert {dt.date(2024, 1, 2), dt.date(2024, 1, 3)} <= a_days


def test_daily_utilization_stream_reads_static_tables_once_for_many_files(spark):
    tables = seven_order_tables(spark)
    states, *steps = _replayed_states(spark)
    work = tempfile.mkdtemp(prefix="fieldpulse-stream-")
    for step in steps:
        step.repartition(4, "order_state_id").write.option("maxRecordsPerFile", 1).mode("append").parquet(f"{work}/landing")
        query = start_daily_utilization_stream(spark, f"{work}/landing", tables, f"{work}/target", f"{work}/checkpoint", max_files_per_trigger=1)
        query.awaitTermination()
        assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [step.count()]
    assert _rows(current_daily_utilization(spark, f"{work}/target")) == _rows(daily_utilization(work_order_fact(tables.replace(order_state=states))))


def test_fact_stream_joins_parts_in_any_order(spark):
    tables = seven_order_tables(spark)
    _, first, second = _replayed_states(spark)
    early = F.col("assignment_id") % 2 == 0
    steps = [
        {"order_state": first, "assignment": tables.assignment.where(early)},
        {"work_order": tables.work_order},
        {"order_state": second},
        {"assignment": tables.assignment.where(~early)},
    ]
    work = tempfile.mkdtemp(prefix="fieldpulse-stream-")
    landings = {name: f"{work}/{name}" for name in STREAMED_TABLES}
    for step in steps:
        for name, landing in landings.items():
            step.get(name, getattr(tables, name).limit(0)).write.mode("append").parquet(landing)
        query = start_work_order_fact_stream(spark, landings, tables, f"{work}/target", f"{work}/checkpoint")
        query.awaitTermination()
        arrived = {name: spark.read.parquet(landing).distinct() for name, landing in landings.items()}
        assert _rows(current_work_order_fact(spark, f"{work}/target")) == _rows(work_order_fact(tables.replace(**arrived)))
        # Only the ids of state records stay in the stream's own state, whatever has arrived.
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]
    assert current_work_order_fact(spark, f"{work}/target").count() == work_order_fact(tables).count() > 0


def test_fact_stream_reads_no_row_to_tell_what_has_arrived(spark):
    arrived = tempfile.mkdtemp(prefix="fieldpulse-arrived-")
    for batch, names in enumerate((["work_order", "assignment"], [], ["order_state", "order_state"])):
        rows = spark.createDataFrame([(1, name) for name in names], "order_id long, table string")
        rows.write.partitionBy("table").parquet(f"{arrived}/batch_id={batch}")
    kept = spark.read.schema("order_id long, table string, batch_id long").parquet(arrived)
    spark.sparkContext.setJobGroup("arrived tables", "")
    try:
        assert _arrived(kept) == {("work_order", 0), ("assignment", 0), ("order_state", 2)}
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("arrived tables")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("late_code", [1, 99])
def test_order_volume_stream_counts_late_orders_into_their_day(spark, late_code):
    tables = seven_order_tables(spark)
    orders = tables.work_order
    # Made-up late order: created weeks after the day it belongs to, it lands
    # in the second step and must raise that earlier day's count (or, for an
    # unknown job code, change nothing).
    late = spark.createDataFrame(
        [(8, "WO8", late_code, "P2", dt.datetime(2024, 1, 1, 9, 0), None, "N", "92101", "CITY",
          dt.datetime(2024, 2, 20), dt.datetime(2024, 2, 20))],
        orders.schema,
    )
    first = orders.where(F.col("order_id") <= 4)
    second = orders.where(F.col("order_id") > 4).unionByName(late)
    target = _run_in_two_steps(
        lambda src, tgt, ck: start_order_volume_stream(spark, src, tables.job_code, tgt, ck),
        first, second,
    )
    streamed = current_order_volume(spark, target)
    codes = tables.job_code.select("job_code_id", "name", "core_description")
    joined = orders.unionByName(late).join(codes, F.col("job_code") == F.col("job_code_id"), "left")
    batch = daily_order_counts(joined).select("period", "job_code_id", "core_description", "order_count")
    assert _rows(streamed) == _rows(batch)
    # Orders 1 and 3 are code 1 on 1 January; the late order makes three.
    jan1 = streamed.where("period = DATE'2024-01-01' AND job_code_id = 1").collect()
    assert jan1[0]["order_count"] == (3 if late_code == 1 else 2)
