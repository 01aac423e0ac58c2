"""Properties over generated intervals: the day split keeps every total, the
hour split keeps them when asked to conserve, histogram bins hold every
value once, and results do not depend on how the input is partitioned."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldpulse.operators.distributions import equal_width_histogram
from fieldpulse.operators.hourly import split_by_hour
from fieldpulse.operators.intervals import split_over_days

BASE = dt.datetime(2024, 1, 1)

# A job: start offset and length in minutes (negative lengths are reversed
# stamps), or no end at all.
jobs = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=10 * 24 * 60),
        st.one_of(st.none(), st.integers(min_value=-2 * 24 * 60, max_value=4 * 24 * 60)),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, generated):
    rows = []
    for i, (start, length) in enumerate(generated):
        s = BASE + dt.timedelta(minutes=start)
        e = None if length is None else s + dt.timedelta(minutes=length)
        minutes = None if length is None else float(length)
        rows.append((i, s, e, minutes))
    return spark.createDataFrame(rows, "id long, enroute_at timestamp_ntz, completed timestamp_ntz, elapsed_minutes double")


@SETTINGS
@given(generated=jobs)
def test_day_split_keeps_totals(spark, generated):
    df = _frame(spark, generated)
    got = {
        r["id"]: (r["n"], r["total"])
        for r in split_over_days(df, ["elapsed_minutes"]).groupBy("id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("elapsed_minutes").alias("total")
        ).collect()
    }
    for i, (start, length) in enumerate(generated):
        s = BASE + dt.timedelta(minutes=start)
        if length is None or (s + dt.timedelta(minutes=length)).date() < s.date():
            assert i not in got
            continue
        e = s + dt.timedelta(minutes=length)
        n, total = got[i]
        assert n == (e.date() - s.date()).days + 1
        assert total == pytest.approx(float(length), abs=1e-6)


@SETTINGS
@given(generated=jobs)
def test_conserving_hour_split_keeps_minutes_and_orders(spark, generated):
    df = _frame(spark, generated).where(F.col("completed").isNotNull())
    per_slice = split_by_hour(df, conserve=True).groupBy("id").agg(
        F.sum("work_minutes").alias("minutes"), F.sum("order_count").alias("orders"),
        F.count(F.lit(1)).alias("hours"),
    )
    for r in per_slice.collect():
        start, length = generated[r["id"]]
        assert r["minutes"] == pytest.approx(float(length), abs=1e-6)
        assert r["orders"] == pytest.approx(1.0)
        assert 1 <= r["hours"] <= 24


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(min_value=-5, max_value=500, allow_nan=False)), min_size=1, max_size=60),
       bins=st.integers(min_value=1, max_value=30))
def test_histogram_bins_hold_every_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    present = [v for v in values if v is not None]
    rows = equal_width_histogram(df, "v", bins).collect()
    if not present:
        assert rows == []
        return
    assert [r["bin"] for r in rows] == list(range(1, bins + 1))
    assert sum(r["count"] for r in rows) == len(present)
    for v in present:
        holders = [r for r in rows if r["bin_start"] - 1e-9 <= v <= r["bin_end"] + 1e-9]
        assert holders


@SETTINGS
@given(generated=jobs, parts=st.integers(min_value=1, max_value=9))
def test_daily_totals_ignore_partitioning(spark, generated, parts):
    df = _frame(spark, generated).withColumn("logon_id", (F.col("id") % 3).cast("string"))

    def daily(frame):
        slices = split_over_days(frame, ["elapsed_minutes"])
        return sorted(
            (r["logon_id"], r["date"], round(r["m"], 6))
            for r in slices.groupBy("logon_id", "date").agg(F.sum("elapsed_minutes").alias("m")).collect()
        )

    assert daily(df) == daily(df.repartition(parts))
