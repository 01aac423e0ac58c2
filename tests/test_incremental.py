"""The batch-by-batch fact merge: final table, replaced rows, rerun, resume and compaction."""

import os

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators.fact import work_order_fact
from fieldpulse.plans import incremental
from fieldpulse.sources import read_work_order_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_work_order_tables(spark, os.path.join(data_root, "sf0.001"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _fact(tables):
    return _rows(work_order_fact(tables).select(*incremental.MERGED_COLUMNS).distinct())


def test_merge_equals_distinct_fact_and_reruns_change_nothing(spark, tables, tmp_path):
    target = str(tmp_path)
    applied = incremental.merge_batches(spark, tables, target, batches_per_run=300)
    assert applied == sorted(applied) and len(list((tmp_path / "rows").iterdir())) > 1
    first = _rows(incremental.read_merged_fact(spark, target))
    assert first == _fact(tables)
    assert len({r[0] for r in first}) == len(first)  # one row per order_state_id
    assert incremental.merge_batches(spark, tables, target) == []


def test_later_batch_replaces_every_row_of_an_older_day(spark, tables, tmp_path):
    target, states = str(tmp_path), tables.order_state
    day, last = states.select(F.min(F.to_date("timestamp")), F.max("timestamp")).first()
    older = F.to_date("timestamp") == F.lit(day)
    # Made up for the test: the oldest day's records come again a day after the last load, changed.
    again = states.where(older).withColumn("timestamp", F.lit(str(last)).cast("timestamp_ntz") + F.expr("interval 1 day")).withColumn("closed", F.col("timestamp"))
    incremental.merge_batches(spark, tables, target)
    assert len(incremental.merge_batches(spark, tables.replace(order_state=states.union(again)), target)) == 1
    expected = _fact(tables.replace(order_state=states.where(~older).union(again)))
    assert _rows(incremental.read_merged_fact(spark, target)) == expected != _fact(tables)
    # The old batch is committed, so running it again does not bring its values back.
    assert incremental.merge_batches(spark, tables, target) == []
    assert _rows(incremental.read_merged_fact(spark, target)) == expected
    incremental.compact(spark, target)
    assert len({f for _r, f in incremental.committed_batches(spark, target).values()}) == 1
    assert _rows(incremental.read_merged_fact(spark, target)) == expected


def test_stop_between_write_and_commit(spark, tables, tmp_path, monkeypatch):
    target = str(tmp_path)
    commit, calls = incremental._commit, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        commit(*args)

    monkeypatch.setattr(incremental, "_commit", stops)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_batches(spark, tables, target, batches_per_run=300)
    assert len(incremental.committed_batches(spark, target)) == 300
    incremental.merge_batches(spark, tables, target)
    assert _rows(incremental.read_merged_fact(spark, target)) == _fact(tables)


def test_records_without_a_load_time(spark, tables, tmp_path):
    undated = tables.replace(order_state=tables.order_state.limit(20).withColumn("timestamp", F.lit(None).cast("timestamp_ntz")))
    assert incremental.merge_batches(spark, undated, str(tmp_path)) == [incremental.UNDATED]
    assert _rows(incremental.read_merged_fact(spark, str(tmp_path))) == _fact(undated)
