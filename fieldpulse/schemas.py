"""Declared schemas of the input tables.

Reading with a declared schema avoids schema inference on every job, keeps
types stable when a source file drifts, and lets Spark prune columns before
it opens a file footer. Timestamps are wall-clock times without a zone, so
they are ``timestamp_ntz`` throughout.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


WORK_ORDER = _struct(
    ("order_id", _L), ("order_num", _S), ("job_code", _L), ("priority", _S),
    ("eligible", _TS), ("expires", _TS), ("dispatch_area", _S), ("slr_zip", _S),
    ("slr_city", _S), ("timestamp", _TS), ("update_stamp", _TS),
)

JOB_CODE = _struct(
    ("job_code_id", _L), ("name", _S), ("core_description", _S),
    ("typical_duration", _L), ("timestamp", _TS),
)

ORDER_STATE = _struct(
    ("order_state_id", _L), ("for_order", _L), ("order_num", _S), ("order_state", _S),
    ("latest_assignment", _L), ("total_time_en_route", _S), ("total_time_on_site", _S),
    ("dispatch_at", _TS), ("received_at", _TS), ("acknowledged_at", _TS),
    ("enroute_at", _TS), ("onsite_at", _TS), ("completed", _TS), ("closed", _TS),
    ("timestamp", _TS),
)

ASSIGNMENT = _struct(
    ("assignment_id", _L), ("for_order", _L), ("for_resource", _L),
    ("assignment_state", _S), ("dispatched", _TS), ("acknowledged", _TS),
)

RESOURCE = _struct(
    ("resource_id", _L), ("for_user", _L), ("dispatch_area", _S), ("is_active", _B),
)

TECH_USER = _struct(
    ("user_id", _L), ("logon_id", _S), ("is_active", _B), ("created", _TS),
)

# The planning and outcome extracts are text apart from two numeric columns.
PLANNING_RAW = _struct(
    ("callid", _S), ("district", _S), ("earlystart", _S), ("duedate", _S),
    ("duration", _L), ("job_type", _S), ("priority", _L),
)

ACTUALS_RAW = _struct(
    ("callid", _S), ("district", _S), ("status", _S), ("scheduledstart", _S),
    ("actual_duration", _L),
)

ZIP_BOUNDARY = _struct(
    ("feature_id", _L), ("feature_type", _S),
    ("properties", _struct(("zcta5ce10", _S), ("geoid10", _S), ("aland10", _L), ("awater10", _L))),
    ("geometry_type", _S), ("geometry", _S),
)

HOLIDAY = _struct(("holiday_date", _D), ("holiday_name", _S))

TABLE_SCHEMAS = {
    "work_order": WORK_ORDER,
    "job_code": JOB_CODE,
    "order_state": ORDER_STATE,
    "assignment": ASSIGNMENT,
    "resource": RESOURCE,
    "tech_user": TECH_USER,
    "planning": PLANNING_RAW,
    "actuals": ACTUALS_RAW,
    "zip_boundary": ZIP_BOUNDARY,
    "holiday": HOLIDAY,
}

WORK_ORDER_TABLES = ("work_order", "job_code", "order_state", "assignment", "resource", "tech_user")
