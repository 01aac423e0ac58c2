"""Small hand-made work-order tables for the hand-computed cases.

Seven orders in January 2024 (the 1st is a Monday), made up for the tests,
covering: several hours in one day, a lower-case sector letter, a job that
crosses midnight, null legs with over 100% reported time, an unfinished
job, reported text ``n/a``, and reversed dates with a null area.
"""

from __future__ import annotations

import datetime as dt

from fieldpulse.schemas import ASSIGNMENT, JOB_CODE, ORDER_STATE, RESOURCE, TECH_USER, WORK_ORDER
from fieldpulse.sources.tables import WorkOrderTables


def ts(day, hm):
    h, m = map(int, hm.split(":"))
    return dt.datetime(2024, 1, day, h, m)


# order, logon, code, area, zip, eligible day, enroute, onsite, completed, travel text, site text
SEVEN_ORDERS = [
    (1, "A", 1, "N", "92101-1234", 1, (1, "08:00"), (1, "08:30"), (1, "11:30"), "1800", "10800"),
    (2, "A", 2, "N", "92101", 1, (1, "13:05"), (1, "13:15"), (1, "13:47"), "600", "1920"),
    (3, "A", 1, "S", "92102", 1, (2, "22:00"), (2, "23:00"), (3, "01:30"), "3600", "9000"),
    (4, "B", 3, "S", None, 6, (6, "09:00"), None, (6, "17:24"), "n/a", "25200"),
    (5, "B", 4, "S", "92102", 7, (7, "10:00"), (7, "10:21"), None, "1260", None),
    (6, "B", 4, "N", "92102", 8, (8, "09:00"), (8, "09:21"), (8, "10:45"), "n/a", "5040"),
    (7, "C", 1, None, "92103", 9, (9, "10:00"), (9, "10:10"), (8, "09:00"), "600", "600"),
]

JOB_CODES = [(1, "E10", "Repair"), (2, "g20", "Inspect"), (3, "X30", "Survey"), (4, "G20", "Inspect")]
USERS = {"A": 1, "B": 2, "C": 3}


def _t(pair):
    return ts(*pair) if pair else None


def seven_order_tables(spark, extra_states=()) -> WorkOrderTables:
    orders, states, assignments = [], [], []
    for (oid, logon, code, area, zip_, elig, enr, ons, comp, trav, site) in SEVEN_ORDERS:
        orders.append((oid, f"WO{oid}", code, "P1", dt.datetime(2024, 1, elig, 7, 0), None, area, zip_,
                       "CITY", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)))
        enroute = _t(enr)
        states.append((100 + oid, oid, f"WO{oid}", "COMPLETED", 200 + oid, trav, site,
                       enroute - dt.timedelta(hours=1), enroute - dt.timedelta(minutes=50),
                       enroute - dt.timedelta(minutes=30), enroute, _t(ons), _t(comp),
                       _t(comp) + dt.timedelta(hours=1) if comp else None, dt.datetime(2024, 1, elig)))
        assignments.append((200 + oid, oid, 300 + USERS[logon], "ACCEPTED", enroute, None))
    states.extend(extra_states)
    return WorkOrderTables(
        work_order=spark.createDataFrame(orders, WORK_ORDER),
        job_code=spark.createDataFrame([(c, n, d, 3600, dt.datetime(2023, 1, 1)) for c, n, d in JOB_CODES], JOB_CODE),
        order_state=spark.createDataFrame(states, ORDER_STATE),
        assignment=spark.createDataFrame(assignments, ASSIGNMENT),
        resource=spark.createDataFrame([(300 + u, u, "AREA", True) for u in USERS.values()], RESOURCE),
        tech_user=spark.createDataFrame([(u, name, True, dt.datetime(2020, 1, 1)) for name, u in USERS.items()], TECH_USER),
    )
