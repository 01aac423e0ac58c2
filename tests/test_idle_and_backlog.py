"""Idle gaps, the order backlog, restated utilization, hand-offs and demand
against hand-worked cases and direct counts on made-up rows."""

import datetime as dt
import random

from fieldpulse.operators import backlog, demand, idle, reassignment, restatement
from fieldpulse.operators.fact import work_order_fact
from fieldpulse.schemas import ASSIGNMENT, ORDER_STATE, WORK_ORDER
from tests.builders import seven_order_tables, ts

D = dt.date
FACT = "logon_id string, enroute_at timestamp_ntz, completed timestamp_ntz, closed timestamp_ntz"


def gaps_of(intervals):
    """Idle minutes found by looking at every minute of every day."""
    found = []
    for day in sorted({d for a, b in intervals for d in (a.date(), b.date())}):
        midnight = dt.datetime.combine(day, dt.time())
        busy = [any(a <= midnight + dt.timedelta(minutes=m) < b for a, b in intervals) for m in range(1440)]
        runs, start = [], None
        for m in range(1441):
            idle_now = m < 1440 and not busy[m]
            if idle_now and start is None:
                start = m
            elif not idle_now and start is not None:
                runs.append((start, m))
                start = None
        at = lambda m: midnight + dt.timedelta(minutes=m)
        ends, starts = {b for _, b in intervals}, {a for a, _ in intervals}
        found += [(at(a), at(b), float(b - a)) for a, b in runs if at(a) in ends and at(b) in starts and b < 1440]
    return found


def test_idle_gaps_equal_a_search_by_the_minute(spark):
    rng = random.Random(11)
    rows, expected = [], []
    for logon in "ABC ":
        intervals = []
        for _ in range(25):
            start = ts(rng.randrange(2, 9), f"{rng.randrange(24)}:{rng.randrange(60)}")
            intervals.append((start, start + dt.timedelta(minutes=rng.choice([5, 30, 90, 700, 2000]))))
        rows += [(logon, a, b, rng.choice([None, b])) for a, b in intervals + intervals[:5]]
        expected += [(logon, *gap) for gap in gaps_of(intervals)]
    # Never work: no technician, no length, and a completion after the closing.
    rows += [(None, ts(3, "08:00"), ts(3, "09:00"), None), ("A", ts(3, "08:00"), ts(3, "08:00"), None),
             ("A", ts(1, "08:00"), ts(20, "09:00"), ts(1, "10:00"))]
    got = idle.idle_gaps(idle.work_starts(spark.createDataFrame(rows, FACT)))
    assert got.columns == list(idle.GAP_COLUMNS)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def _order(number, area, eligible, expires=None, code=1):
    return (number, f"WO{number}", code, "P1", eligible, expires, area, None, None, ts(1, "00:00"), ts(1, "00:00"))


def _state(number, order, state, dispatched, completed=None, loaded=None):
    return (number, order, f"WO{order}", state, None, None, None, dispatched, None, None, None, None, completed, None, loaded or dispatched)


def test_backlog_by_hand(spark):
    orders = [
        _order(1, "N", ts(1, "09:00"), ts(2, "12:00")),   # overdue on the 3rd, finished on the 4th
        _order(2, "N", ts(2, "09:00")),                   # cancelled on the 2nd
        _order(3, "N", ts(3, "09:00"), ts(1, "09:00")),   # expired before it opened, stays open
        _order(4, "S", ts(4, "09:00")),                   # finished before it opened: counts on the 4th
        _order(5, None, ts(9, "09:00")), _order(6, "N", None),
    ]
    states = [
        _state(11, 1, "OPEN", ts(1, "10:00")), _state(12, 1, "COMPLETED", ts(1, "11:00"), ts(4, "10:00")),
        _state(12, 1, "COMPLETED", ts(1, "11:00"), ts(4, "10:00")),
        _state(13, 2, "COMPLETED", ts(2, "10:00"), ts(3, "10:00")), _state(14, 2, "CANCELLED", ts(2, "10:00")),
        _state(15, 4, "CLOSED", ts(2, "10:00"), None, ts(3, "10:00")),
    ]
    changes = backlog.backlog_changes(spark.createDataFrame(orders, WORK_ORDER), spark.createDataFrame(states, ORDER_STATE))
    got = {(r["dispatch_area"], r["date"].day): tuple(r)[2:] for r in backlog.order_backlog_daily(changes).collect()}
    assert got == {
        ("N", 1): (1, 0, 1, 0), ("N", 2): (1, 1, 1, 0), ("N", 3): (1, 0, 2, 2), ("N", 4): (0, 1, 1, 1),
        ("S", 1): (0, 0, 0, 0), ("S", 2): (0, 0, 0, 0), ("S", 3): (0, 0, 0, 0), ("S", 4): (1, 1, 0, 0),
    }
    assert backlog.order_backlog_daily(changes.limit(0)).count() == 0


def test_restatement_judges_each_month_by_its_own_close(spark):
    # One made-up job from 31 January to 1 February, loaded on 2 February, and one loaded in time.
    columns = "order_state_id long, logon_id string, enroute_at timestamp_ntz, onsite_at timestamp_ntz, completed timestamp_ntz, timestamp timestamp_ntz, travel_reported double, site_reported double"
    late = (1, "A", ts(31, "22:00"), ts(31, "23:00"), dt.datetime(2024, 2, 1, 1), dt.datetime(2024, 2, 2), None, None)
    in_time = (2, "A", ts(30, "08:00"), ts(30, "09:00"), ts(30, "15:00"), ts(31, "08:00"), None, None)
    nobody = (3, None, *in_time[2:])
    got = restatement.utilization_restatement(spark.createDataFrame([late, in_time, nobody], columns)).orderBy("month").collect()
    share = 1.5 / 7 * 100  # three hours over two dates
    assert [(r["month"], r["days_at_close"], r["days_now"]) for r in got] == [(D(2024, 1, 1), 1, 2), (D(2024, 2, 1), 1, 1)]
    assert abs(got[0]["pct_at_close"] - 100) < 1e-9 and abs(got[0]["pct_now"] - (100 + share) / 2) < 1e-9
    assert abs(got[1]["pct_at_close"] - share) < 1e-9

    only_late = restatement.utilization_restatement(spark.createDataFrame([late], columns)).orderBy("month").first()
    assert (only_late["days_at_close"], only_late["pct_at_close"], only_late["days_now"]) == (0, None, 1)


def test_restatement_keeps_the_figures_of_today(spark):
    fact = work_order_fact(seven_order_tables(spark), carry=("timestamp",))
    got = {r["logon_id"]: r["days_now"] for r in restatement.utilization_restatement(fact).collect()}
    assert got == {"A": 3, "B": 2}


def test_handoffs_by_hand(spark):
    tables = seven_order_tables(spark)
    resource = {"A": 301, "B": 302, "C": 303, None: 999}

    def assigned(order, *steps):
        return [(1000 * order + i, order, resource[who], state, ts(1, at), None) for i, (who, state, at) in enumerate(steps)]

    assignments = (
        assigned(1, ("A", "REASSIGNED", "08:00"), ("B", "REASSIGNED", "09:00"), ("A", "ACCEPTED", "10:00"))  # two hand-offs
        + assigned(2, ("A", "REASSIGNED", "08:00"), ("A", "ACCEPTED", "09:00"))    # back to the same technician
        + assigned(3, ("A", "REASSIGNED", "08:00"), (None, "ACCEPTED", "09:00"))   # to an unknown one
        + assigned(4, ("A", "REASSIGNED", "08:00"), ("B", "ACCEPTED", "08:00"))    # a tie, decided by the id
        + assigned(5, ("B", "ACCEPTED", "07:00"), ("A", "REASSIGNED", "08:00"))    # nobody follows
    )
    orders = [_order(i, "N", ts(1, "07:00")) for i in range(1, 7)] + [_order(7, None, ts(1, "07:00"))]
    tables = tables.replace(assignment=spark.createDataFrame(assignments, ASSIGNMENT), work_order=spark.createDataFrame(orders, WORK_ORDER))
    assert [tuple(r) for r in reassignment.reassignment_rate(tables).collect()] == [("N", 1, 5, 2, 2 / 5, 3 / 5)]


def test_demand_that_appears_or_vanishes(spark):
    counts = spark.createDataFrame(
        [("N", "Repair", D(2023, 1, 1), 4), ("N", "Repair", D(2024, 1, 1), 6), ("N", "Survey", D(2023, 2, 1), 3), ("S", "Survey", D(2024, 2, 1), 5)],
        "dispatch_area string, core_description string, month date, orders long",
    )
    got = sorted(tuple(r) for r in demand.regional_demand_change(counts).collect())
    assert got == [
        ("N", "Repair", D(2024, 1, 1), 6, 4, 2, 50.0),
        ("N", "Survey", D(2024, 2, 1), 0, 3, -3, -100.0),
        ("S", "Survey", D(2024, 2, 1), 5, 0, 5, None),
    ]
    assert demand.regional_demand_change(counts.limit(0)).count() == 0
