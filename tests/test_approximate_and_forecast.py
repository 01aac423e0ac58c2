"""Queries without an exact answer: approximate aggregates against their
error bounds, and the forecast against a known line and a hold-out."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import forecast
from fieldpulse.plans import volume, workorders


def test_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r["weekday"]: r for r in workorders.approx_utilization_quantiles(spark, folder).collect()}
    daily = workorders.daily_elapsed_utilization(spark, folder).select(
        F.weekday("date").alias("weekday"), "utilization_rate_pct").collect()
    groups = {}
    for r in daily:
        groups.setdefault(r["weekday"], []).append(r["utilization_rate_pct"])
    assert set(groups) == set(approx)
    for wd, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[wd]["days"] == n
        for name, p in [("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            got = approx[wd][name]
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a value of weekday {wd}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_hourly_technicians_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hours = workorders.hourly_activity(spark, folder)
    exact = {(r["date"], r["hour"]): (r["n"], r["m"]) for r in hours.groupBy("date", "hour").agg(
        F.count_distinct("logon_id").alias("n"), F.sum("work_minutes").alias("m")).collect()}
    approx = workorders.approx_hourly_technicians(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n, m = exact[(r["date"], r["hour"])]
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(r["technicians"] - n) <= allowed
        assert r["total_minutes"] == pytest.approx(m)


def test_technicians_of_any_period_come_from_stored_sketches(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {}
    for r in workorders.hourly_activity(spark, folder).select("date", "logon_id", "is_business_hour").distinct().collect():
        day = r["date"]
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            everyone, in_business = exact.setdefault(key, (set(), set()))
            everyone.add(r["logon_id"])
            if r["is_business_hour"]:
                in_business.add(r["logon_id"])
    found = {(r["grain"], r["period"]): r[2:] for r in workorders.active_technicians(spark, folder).collect()}
    assert set(found) == set(exact)
    for key, counts in found.items():
        for n, names in zip(counts, exact[key]):
            assert abs(n - len(names)) <= (1 if len(names) < 20 else 0.05 * len(names))


def test_forecast_repeats_a_seasonal_pattern(spark):
    start = dt.date(2021, 1, 4)
    pattern = [10 + (w % 52) % 7 for w in range(52)]
    rows = [(start + dt.timedelta(weeks=w), "Repair", pattern[w % 52]) for w in range(156)]
    rows += [(start + dt.timedelta(weeks=w), "Inspect", 5) for w in range(150, 156)]
    weekly = spark.createDataFrame(rows, "period date, core_description string, order_count long")
    out = {(r["core_description"], r["week_ahead"]): r for r in forecast.weekly_forecast(weekly, n=2, horizon=3).collect()}
    for h in (1, 2, 3):
        assert out[("Repair", h)]["forecast"] == pytest.approx(pattern[(155 + h) % 52])
        assert out[("Repair", h)]["method"] == "seasonal"
    assert out[("Repair", 3)]["week"] == start + dt.timedelta(weeks=158)
    # Less than a year of history: the mean of the last four weeks.
    assert out[("Inspect", 2)]["forecast"] == pytest.approx(5.0)
    assert out[("Inspect", 2)]["method"] == "recent_mean"


def test_forecast_beats_naive_on_held_out_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    weekly = volume.counts(spark, folder).where("grain = 'week'").drop("grain")
    scores = forecast.backtest(weekly, holdout_weeks=8, n=5).collect()
    assert len(scores) == 5
    fitted = sum(r["mae_forecast"] for r in scores)
    naive = sum(r["mae_naive"] for r in scores)
    assert fitted < naive
