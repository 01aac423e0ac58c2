"""Text around values and time zones do not change results."""

import datetime as dt

from fieldpulse.functions.columns import lenient_number, parse_text_timestamp
from fieldpulse.operators.scheduling import district_due_jobs


def test_any_white_space_around_values_is_ignored(spark):
    row = spark.createDataFrame([("\t12.5\n", "\t2023-01-05 07:00:00 ")], "n string, t string")
    got = row.select(lenient_number("n"), parse_text_timestamp("t")).first()
    assert tuple(got) == (12.5, dt.datetime(2023, 1, 5, 7))


def test_due_time_is_a_wall_clock_time(spark):
    jobs = spark.sql("select 'D' as district, timestamp_ntz'2023-02-01 23:59:59' as duedate")
    for due in ("2023-02-01 23:59:59", dt.datetime(2023, 2, 1, 23, 59, 59)):
        plan = district_due_jobs(jobs, "D", due)
        assert plan.count() == 1
