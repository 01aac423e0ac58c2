"""The work-order fact: one row per order-state record with its order, job
code and technician.

Join plan. ``order_state`` and ``assignment`` are both order-sized, so the
state rows meet their assignment in a shuffle join on the assignment id. The
technician side (``resource`` joined to ``tech_user``) and ``job_code`` are
dimensions; each is broadcast only after its row count is proven small (one
Spark job counts all three tables), and is otherwise shuffle-joined. The result then meets ``work_order`` in a second
shuffle join on the order id. Keys that are null match nothing, as in SQL.
Nothing is deduplicated: repeated state records stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import lenient_number
from fieldpulse.functions.sizing import broadcast_all_if_small, small_sides
from fieldpulse.sources.tables import WorkOrderTables

FACT_COLUMNS = (
    "order_id", "order_num", "state_order_num", "job_code", "name", "core_description",
    "eligible", "dispatch_area", "slr_zip", "slr_city", "order_state_id",
    "latest_assignment", "travel_reported", "site_reported", "dispatch_at", "received_at",
    "acknowledged_at", "enroute_at", "onsite_at", "completed", "closed", "user_id", "logon_id",
)

LIFECYCLE = (
    "dispatch_at", "received_at", "acknowledged_at", "enroute_at", "onsite_at", "completed", "closed",
)


def _states(order_state: DataFrame, carry=()) -> DataFrame:
    """State records with reported seconds parsed leniently."""
    return order_state.select(
        *carry,
        "order_state_id",
        "for_order",
        F.col("order_num").alias("state_order_num"),
        "latest_assignment",
        lenient_number("total_time_en_route").alias("travel_reported"),
        lenient_number("total_time_on_site").alias("site_reported"),
        *LIFECYCLE,
    )


def _orders(work_order: DataFrame) -> DataFrame:
    return work_order.select(
        "order_id", "order_num", "job_code", "eligible", "dispatch_area", "slr_zip", "slr_city",
    )


def _job_codes(job_code: DataFrame) -> DataFrame:
    return job_code.select("job_code_id", "name", "core_description")


def _technicians(resources: DataFrame, users: DataFrame, resources_small: bool, users_small: bool) -> DataFrame:
    """``resource_id -> user_id, logon_id`` (both dimension-sized).

    ``user_id`` is unique in ``tech_user``, so the joined side has at most as
    many rows as ``resource`` and is broadcast into the fact join when both
    inputs are proven small.
    """
    if users_small:
        users = F.broadcast(users)
    technicians = resources.join(users, resources.for_user == users.user_id, "inner").select(
        "resource_id", "user_id", "logon_id"
    )
    return F.broadcast(technicians) if resources_small and users_small else technicians


def technician_logons(resource: DataFrame, tech_user: DataFrame) -> DataFrame:
    """``resource_id, user_id, logon_id`` of every resource with a known technician."""
    resources, users = resource.select("resource_id", "for_user"), tech_user.select("user_id", "logon_id")
    return _technicians(resources, users, *small_sides(resources, users))


def work_order_fact(tables: WorkOrderTables, carry=()) -> DataFrame:
    """Inner-join the six tables into the work-order fact (``FACT_COLUMNS``).

    ``carry`` names extra ``order_state`` columns to keep at the end. The
    three dimension sides are proven small (or not) in one Spark job.
    """
    codes = _job_codes(tables.job_code)
    resources = tables.resource.select("resource_id", "for_user")
    users = tables.tech_user.select("user_id", "logon_id")
    codes_small, resources_small, users_small = small_sides(codes, resources, users)
    states = _states(tables.order_state, carry).where(F.col("latest_assignment").isNotNull())
    assignments = tables.assignment.select("assignment_id", "for_resource")
    technicians = _technicians(resources, users, resources_small, users_small)
    staffed = (
        states.join(assignments, states.latest_assignment == assignments.assignment_id, "inner")
        .join(technicians, F.col("for_resource") == technicians.resource_id, "inner")
    )
    orders = _orders(tables.work_order)
    if codes_small:
        codes = F.broadcast(codes)
    fact = (
        orders.join(codes, orders.job_code == codes.job_code_id, "inner")
        .join(staffed, orders.order_id == staffed.for_order, "inner")
    )
    return fact.select(*FACT_COLUMNS, *carry)


def work_order_fact_by_order(tables: WorkOrderTables) -> DataFrame:
    """``work_order_fact`` for tables that are stored by order id: orders and
    states meet first, bucket by bucket, and only their matches are shuffled on
    to the assignments."""
    codes = _job_codes(tables.job_code)
    resources = tables.resource.select("resource_id", "for_user")
    users = tables.tech_user.select("user_id", "logon_id")
    codes_small, resources_small, users_small = small_sides(codes, resources, users)
    orders, states = _orders(tables.work_order), _states(tables.order_state)
    matched = orders.join(states, orders.order_id == states.for_order, "inner")
    assignments = tables.assignment.select("assignment_id", "for_resource")
    return (
        matched.join(F.broadcast(codes) if codes_small else codes, F.col("job_code") == F.col("job_code_id"), "inner")
        .join(assignments, F.col("latest_assignment") == F.col("assignment_id"), "inner")
        .join(_technicians(resources, users, resources_small, users_small), F.col("for_resource") == F.col("resource_id"), "inner")
        .select(*FACT_COLUMNS)
    )


def work_order_fact_left(tables: WorkOrderTables) -> DataFrame:
    """The fact with left joins from ``work_order``: every order appears.

    An order with no state, assignment, resource or technician keeps one row
    with that side's columns null; an order with k state records gives k rows.
    """
    orders = _orders(tables.work_order)
    states = _states(tables.order_state)
    assignments = tables.assignment.select("assignment_id", "for_resource")
    codes, resources, users = broadcast_all_if_small(
        _job_codes(tables.job_code),
        tables.resource.select("resource_id", "for_user"),
        tables.tech_user.select("user_id", "logon_id"),
    )
    # States meet their technicians first, so the orders without a state never
    # share one null assignment key in a shuffle.
    staffed = (
        states.join(assignments, states.latest_assignment == assignments.assignment_id, "left")
        .join(resources, F.col("for_resource") == resources.resource_id, "left")
        .join(users, F.col("for_user") == users.user_id, "left")
    )
    fact = (
        orders.join(codes, orders.job_code == codes.job_code_id, "left")
        .join(staffed, orders.order_id == F.col("for_order"), "left")
    )
    return fact.select(*FACT_COLUMNS)
