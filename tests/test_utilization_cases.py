"""Hand-computed utilization cases over seven made-up orders."""

import datetime as dt

import pytest

from fieldpulse.operators import distributions, elapsed, hourly, lifecycle, utilization as util
from fieldpulse.operators.fact import work_order_fact, work_order_fact_left
from fieldpulse.operators.intervals import work_day_slices
from tests.builders import seven_order_tables


@pytest.fixture(scope="module")
def fact(spark):
    return work_order_fact(seven_order_tables(spark)).cache()


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_timestamp_utilization(fact):
    got = as_map(util.technician_utilization(fact), "logon_id", "utilization_pct")
    assert set(got) == {"A", "B"}
    assert got["A"] == pytest.approx(36.666667, abs=1e-5)
    assert got["B"] == pytest.approx(12.5)


def test_reported_utilization(fact):
    got = as_map(util.technician_utilization_reported(fact), "logon_id", "utilization_pct")
    assert got["A"] == pytest.approx(110.0)
    assert got["B"] == pytest.approx(41.666667, abs=1e-5)
    assert got["C"] == pytest.approx(4.761905, abs=1e-5)


def test_dispatch_area(fact):
    rows = util.dispatch_area_utilization(fact).collect()
    assert [r["dispatch_area"] for r in rows] == ["S", "N"]
    assert rows[0]["avg_utilization_pct"] == pytest.approx(51.666667, abs=1e-5)
    assert rows[1]["avg_utilization_pct"] == pytest.approx(40.0)


def test_zip_utilization_both_forms(fact):
    split = {r["zip5"]: r for r in util.zip_utilization(fact).collect()}
    assert (split["92101"]["daily_util_pct"], split["92101"]["total_worked"], split["92101"]["total_jobs"]) == (60.0, 15120.0, 1)
    assert (split["92102"]["daily_util_pct"], split["92102"]["total_worked"], split["92102"]["total_jobs"]) == (23.33, 17640.0, 3)
    complete = {r["zip5"]: r for r in util.zip_utilization(fact, complete_rows_only=True).collect()}
    assert complete["92101"]["daily_util_pct"] == 60.0
    assert (complete["92102"]["daily_util_pct"], complete["92102"]["total_worked"], complete["92102"]["total_jobs"]) == (16.67, 12600.0, 3)


def test_daily_elapsed(fact):
    got = {(r["logon_id"], r["date"].day): r for r in elapsed.daily_elapsed_utilization(fact).collect()}
    a1 = got[("A", 1)]
    assert (a1["total_minutes_worked"], a1["jobs_count"], a1["utilization_rate"]) == (pytest.approx(252.0), 2, 0.6)
    for key in [("A", 2), ("A", 3), ("B", 8)]:
        assert got[key]["total_minutes_worked"] == pytest.approx(105.0)
        assert got[key]["utilization_rate"] == 0.25
    assert got[("B", 6)]["utilization_rate"] == 1.2
    assert got[("B", 6)]["utilization_rate_pct"] == pytest.approx(120.0)


def test_sector_daily(spark):
    left = work_order_fact_left(seven_order_tables(spark))
    got = {(r["logon_id"], r["date"].day, r["sector"]): r["utilization_rate"]
           for r in elapsed.sector_daily_utilization(left).collect()}
    assert got == {("A", 1, "E"): 0.5, ("A", 1, "G"): 0.1, ("A", 2, "E"): 0.25, ("A", 3, "E"): 0.25, ("B", 8, "G"): 0.25}


def test_job_count_buckets_and_weekdays(fact):
    daily = elapsed.daily_elapsed_utilization(fact)
    buckets = elapsed.utilization_by_job_count(daily).collect()
    assert [r["job_count_range"] for r in buckets] == ["1–3", "4–6", "7–9", "10–12", "13–15", "16–18", "19+"]
    assert buckets[0]["mean_utilization_pct"] == pytest.approx(51.0)
    assert all(r["mean_utilization_pct"] is None and r["days"] == 0 for r in buckets[1:])
    week = {r["day_name"]: r["mean_utilization_pct"] for r in elapsed.utilization_by_weekday(daily).collect()}
    assert week == {"Monday": pytest.approx(42.5), "Tuesday": pytest.approx(25.0),
                    "Wednesday": pytest.approx(25.0), "Saturday": pytest.approx(120.0)}


def test_jobs_per_technician(fact):
    assert as_map(util.jobs_per_technician(fact), "logon_id", "total_jobs") == {"A": 3, "B": 3, "C": 1}


def test_hour_split_loses_one_share(fact):
    hours = hourly.hourly_activity(fact)
    rows = hours.collect()
    assert len(rows) == 19
    assert sum(r["work_minutes"] for r in rows) == pytest.approx(910.0)
    by = {}
    for r in rows:
        by.setdefault(r["hour"], []).append(r)
    assert sorted(r["work_minutes"] for r in by[9]) == [pytest.approx(52.5), pytest.approx(52.5), pytest.approx(56.0)]
    conserved = hourly.hourly_activity(fact, conserve=True).collect()
    assert sum(r["work_minutes"] for r in conserved) == pytest.approx(252 + 105 * 3 + 504)


def test_hourly_report_and_extremes(fact):
    report = hourly.hourly_activity_report(hourly.hourly_activity(fact))
    h9 = [r for r in report.collect() if r["hour"] == 9][0]
    assert h9["total_minutes"] == pytest.approx(161.0)
    assert h9["technicians"] == 2
    assert h9["idle_minutes"] == pytest.approx(19.0)
    ext = hourly.hourly_extremes(report).first()
    assert ext["max_idle_hour"] == 0
    assert ext["max_idle_pct"] == pytest.approx(41.666667, abs=1e-5)
    assert ext["min_idle_hour"] == 11
    assert ext["min_idle_pct"] == pytest.approx(6.666667, abs=1e-5)
    assert ext["peak_util_hour"] == 11
    assert ext["peak_util_pct"] == pytest.approx(93.333333, abs=1e-5)


def test_empty_extremes_give_a_null_row(spark):
    empty = spark.createDataFrame([], "hour int, mean_idle_pct double, mean_rate double")
    row = hourly.hourly_extremes(empty).collect()
    assert len(row) == 1 and all(v is None for v in row[0])


def test_lifecycle_stages(spark):
    states = [(900, 1, "WO1", "CLOSED", 201, "1800", "10800",
               dt.datetime(2024, 1, 1, 7, 0), dt.datetime(2024, 1, 1, 7, 6), dt.datetime(2024, 1, 1, 7, 30),
               dt.datetime(2024, 1, 1, 8, 0), dt.datetime(2024, 1, 1, 8, 30), dt.datetime(2024, 1, 1, 11, 30),
               dt.datetime(2024, 1, 1, 12, 15), dt.datetime(2024, 1, 1))]
    tables = seven_order_tables(spark)
    tables = tables.replace(order_state=spark.createDataFrame(states, tables.order_state.schema))
    row = lifecycle.lifecycle_durations(work_order_fact(tables)).first()
    got = [row[s] for s in lifecycle.STAGES]
    assert got == [pytest.approx(v) for v in (0.1, 0.4, 0.5, 0.5, 3.0, 0.75)]
    means = lifecycle.lifecycle_stage_means(lifecycle.lifecycle_durations(work_order_fact(tables))).collect()
    assert [r["stage"] for r in means] == [
        "onsite_duration", "post_completion_delay", "time_to_enroute", "time_to_leave", "time_to_ack",
        "time_to_receive",
    ]


def test_slices_split_equally_by_dates_touched(fact):
    rows = [r for r in work_day_slices(fact).collect() if r["order_id"] == 3]
    assert sorted(r["date"].day for r in rows) == [2, 3]
    assert all(r["elapsed_minutes"] == pytest.approx(105.0) and r["days"] == 2 for r in rows)
    assert not [r for r in work_day_slices(fact).collect() if r["order_id"] == 7]


def test_repeated_state_rows_multiply(spark):
    base = seven_order_tables(spark)
    copy = base.order_state.where("order_state_id = 101").collect()[0]
    fact = work_order_fact(seven_order_tables(spark, extra_states=[tuple(copy)]))
    assert fact.where("order_state_id = 101").count() == 2


def test_histogram_edges(spark):
    values = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "utilization_pct double")
    rows = distributions.technician_histogram(values, bins=20).collect()
    assert len(rows) == 20 and sum(r["technicians"] for r in rows) == 5
    # w = 0.5: 0 in bin 1, 1 in bin 3, 2 in bin 5, 3 in bin 7, the maximum in bin 20.
    assert [r["bin"] for r in rows if r["technicians"]] == [1, 3, 5, 7, 20]
    const = spark.createDataFrame([(5.0,), (5.0,)], "utilization_pct double")
    rows = distributions.technician_histogram(const, bins=20).collect()
    assert rows[0]["technicians"] == 2 and all(r["bin_start"] == r["bin_end"] == 5.0 for r in rows)
    none = spark.createDataFrame([(None,)], "utilization_pct double")
    assert distributions.technician_histogram(none).count() == 0


def test_order_free_mean_ignores_partitioning(spark):
    from fractions import Fraction

    from fieldpulse.functions import order_free_mean, round_half_even

    # Made-up daily shares whose exact mean is a rounding tie (22.675).
    worked = [5714.0, 5715.0, 5713.5, 5714.7, 5713.5] * 4
    shares = [w / 25200.0 * 100 for w in worked]
    df = spark.createDataFrame([(1, x) for x in shares], "g int, x double")
    results = set()
    for parts in (1, 3, 7, 20):
        row = df.repartition(parts).groupBy("g").agg(
            order_free_mean("x").alias("m"), round_half_even(order_free_mean("x"), 2).alias("r")
        ).first()
        results.add((row["m"], row["r"]))
    assert len(results) == 1
    m, _r = results.pop()
    assert abs(Fraction(m) - sum(Fraction(x) for x in shares) / len(shares)) < Fraction(1, 10**12)
    # Huge values and NaN count like the others; nulls are skipped.
    odd = spark.createDataFrame([(1, 1e15), (1, 1.0), (2, float("nan")), (2, 2.0), (3, None), (3, 4.0)], "g int, x double")
    got = {r["g"]: r["m"] for r in odd.groupBy("g").agg(order_free_mean("x").alias("m")).collect()}
    assert got[1] == (1e15 + 1.0) / 2 and got[2] != got[2] and got[3] == 4.0
    empty = spark.createDataFrame([(1, None)], "g int, x double").groupBy("g").agg(order_free_mean("x").alias("m"))
    assert empty.first()["m"] is None


def test_one_pass_workload_equals_joining_both_sides(fact):
    joined = util.technician_workload(util.technician_utilization_reported(fact), util.jobs_per_technician(fact))
    one_pass = util.technician_workload_from_fact(fact)
    assert one_pass.columns == joined.columns
    a = sorted(joined.collect(), key=lambda r: r["logon_id"])
    b = sorted(one_pass.collect(), key=lambda r: r["logon_id"])
    assert [(r["logon_id"], r["total_jobs"]) for r in a] == [(r["logon_id"], r["total_jobs"]) for r in b]
    assert [r["utilization_pct"] for r in a] == pytest.approx([r["utilization_pct"] for r in b])
