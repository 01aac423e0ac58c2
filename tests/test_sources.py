"""Readers and writers: lenient parsing, header matching and round trips."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldpulse.functions.columns import lenient_number, parse_text_timestamp, round_half_even
from fieldpulse.plans import workorders
from fieldpulse.sources import read_actuals, read_planning, read_zip_boundaries, write_schedule_csv


def test_text_timestamps(spark):
    texts = [" 2023-01-05 07:00:00 ", "1/5/2023 7:00", "12/31/2023 23:59", "2023-02-30 07:00:00", "TBD", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_text_timestamp("s")).collect()]
    assert got == [dt.datetime(2023, 1, 5, 7), dt.datetime(2023, 1, 5, 7), dt.datetime(2023, 12, 31, 23, 59),
                   None, None, None, None]


def test_lenient_numbers(spark):
    texts = ["123", "123.0", " 45 ", "-7", "n/a", "", None, "NaN", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_number("s")).collect()]
    assert got == [123.0, 123.0, 45.0, -7.0, None, None, None, None, 1000.0]


def test_rounding_scales_then_rounds_half_even(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [1.01, 0.12, 2.5]


def test_planning_csv_by_header(spark):
    folder = tempfile.mkdtemp(prefix="fieldpulse-test-")
    path = os.path.join(folder, "planning.csv")
    with open(path, "w") as f:
        f.write("PRIORITY,DUEDATE,CALLID,DISTRICT,EXTRA,EARLYSTART,DURATION,JOB_TYPE\n")
        f.write("1,4/30/2023 23:59,C1,D1,x,2023-01-05 07:00:00,3600,METER\n")
        f.write("2,TBD,C2,D1,y,1/6/2023 7:00,oops,LEAK\n")
    rows = read_planning(spark, path).orderBy("callid").collect()
    assert rows[0]["duedate"] == dt.datetime(2023, 4, 30, 23, 59)
    assert rows[0]["earlystart"] == dt.datetime(2023, 1, 5, 7)
    assert rows[0]["duration"] == 3600 and rows[0]["priority"] == 1
    assert rows[1]["duedate"] is None and rows[1]["duration"] is None
    assert rows[1]["earlystart"] == dt.datetime(2023, 1, 6, 7)


def test_actuals_keep_status_text(spark):
    folder = tempfile.mkdtemp(prefix="fieldpulse-test-")
    path = os.path.join(folder, "actuals.csv")
    with open(path, "w") as f:
        f.write("CALLID,DISTRICT,STATUS,SCHEDULEDSTART,ACTUAL_DURATION\n")
        f.write("C1,D1,COMPLETE ,1/3/2023 8:00,100\n")
    row = read_actuals(spark, path).first()
    assert row["status"] == "COMPLETE " and row["scheduledstart"] == dt.datetime(2023, 1, 3, 8)


def test_geojson_features(spark):
    folder = tempfile.mkdtemp(prefix="fieldpulse-test-")
    path = os.path.join(folder, "zips.geojson")
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"ZCTA5CE10": "92101"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"ZCTA5CE10": "92101"},
         "geometry": {"type": "Polygon", "coordinates": [[[2, 2], [3, 2], [3, 3], [2, 2]]]}},
    ]}
    with open(path, "w") as f:
        json.dump(doc, f)
    rows = read_zip_boundaries(spark, path).orderBy("feature_id").collect()
    assert [r["zip5"] for r in rows] == ["92101", "92101"]
    assert json.loads(rows[0]["geometry"])["coordinates"][0][1] == [1, 0]


def test_schedule_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fieldpulse-test-")
    sched = spark.createDataFrame([
        ("C1", dt.date(2023, 1, 2), dt.date(2023, 1, 9), dt.date(2023, 1, 3)),
        ("C2", dt.date(2023, 1, 2), dt.date(2023, 1, 9), None),
    ], "callid string, earliest_startdate date, duedate date, scheduleddate date")
    out = os.path.join(folder, "schedule")
    write_schedule_csv(sched, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["CALLID", "EARLIEST STARTDATE", "DUEDATE", "SCHEDULEDDATE"]
    assert [tuple(r) for r in back.collect()] == [("C1", "2023-01-02", "2023-01-09", "2023-01-03")]


def test_strict_timestamps_fail_on_bad_text(spark):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([("2023-01-05 07:00:00",), ("",), (None,)], "s string")
    assert df.select(parse_text_timestamp("s", strict=True)).count() == 3
    assert df.select(parse_text_timestamp("s", strict=True)).collect()[0][0] == dt.datetime(2023, 1, 5, 7)
    bad = spark.createDataFrame([("TBD",)], "s string")
    with pytest.raises(PySparkException):
        bad.select(parse_text_timestamp("s", strict=True)).collect()


def test_labels(spark):
    from fieldpulse.functions import hour_label, long_date, percent_label, thousands

    df = spark.createDataFrame([(12.25, 8, 12345, dt.date(2024, 1, 5))], "p double, h int, n long, d date")
    row = df.select(percent_label("p"), hour_label("h"), thousands("n"), long_date("d")).first()
    assert tuple(row) == ("12.2%", "08:00", "12,345", "January 05, 2024")


def test_drop_incomplete_and_preview(spark):
    from fieldpulse.operators.cleaning import drop_incomplete, ordered_preview

    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (2, "c")], "x int, y string")
    assert drop_incomplete(df, ["x", "y"]).count() == 2
    assert [r["x"] for r in ordered_preview(df, ["x"], 3).collect()] == [1, 2, 3]
    assert [r["x"] for r in ordered_preview(df, ["x"], 2, descending=True).collect()] == [3, 2]


def test_map_job_takes_geojson_boundaries(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    zip5 = workorders.zip_utilization(spark, folder).filter("zip5 is not null").first()["zip5"]
    # A square made up for the test, not the area's real boundary.
    square = {"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 1], [0, 0]]]}
    feature = {"type": "Feature", "properties": {"ZCTA5CE10": zip5, "GEOID10": zip5}, "geometry": square}
    path = tmp_path / "zips.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": [feature]}))
    rows = workorders.zip_utilization_geo(spark, folder, str(path)).filter("geometry is not null").collect()
    assert [r["zip5"] for r in rows] == [zip5]
    assert json.loads(rows[0]["geometry"]) == square
