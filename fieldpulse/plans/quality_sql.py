"""Reference SQL for the data-quality jobs, in DuckDB's dialect."""

from fieldpulse.operators.profile import WORK_ORDER_REFERENCES
from fieldpulse.plans.quality import PROFILED_TABLES
from fieldpulse.schemas import TABLE_SCHEMAS


def _null_profile() -> str:
    parts = []
    for table in PROFILED_TABLES:
        for field in TABLE_SCHEMAS[table].fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, "
                f"CAST(count(*) FILTER (WHERE \"{field.name}\" IS NULL) AS BIGINT) AS null_count, "
                f"CAST(count(*) AS BIGINT) AS row_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile()


def _integrity() -> str:
    parts = []
    for child, column, parent, key in WORK_ORDER_REFERENCES:
        parts.append(
            f"SELECT '{child}.{column}' AS relationship, CAST(count(*) AS BIGINT) AS child_rows, "
            f"CAST(count(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_refs, "
            f"CAST(count(*) FILTER (WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})) AS BIGINT) AS dangling_refs "
            f"FROM {child} c"
        )
    return "\nUNION ALL\n".join(parts)


REFERENCE_INTEGRITY_SQL = _integrity()

ORDER_STATE_FANOUT_SQL = """
WITH whole AS (SELECT *, count(*) AS copies FROM order_state GROUP BY ALL)
SELECT for_order, CAST(sum(copies) AS BIGINT) AS state_rows,
       CAST(count(DISTINCT order_state_id) AS BIGINT) AS distinct_state_ids,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies
FROM whole GROUP BY for_order HAVING sum(copies) > 1"""

ORDER_STATE_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM order_state"


def _state_faults() -> str:
    stamps = ("dispatch_at", "received_at", "acknowledged_at", "enroute_at", "onsite_at", "completed", "closed")
    parts = [
        f"SELECT order_state_id, '{stamp}' AS column_name, 'out_of_order' AS fault FROM order_state "
        f"WHERE {' OR '.join(f'{stamp} < {earlier}' for earlier in stamps[:i])}"
        for i, stamp in enumerate(stamps) if i
    ]
    for time in ("total_time_en_route", "total_time_on_site"):
        text = f"trim({time}, ' ' || chr(9) || chr(10) || chr(13))"
        number = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
        parts.append(f"SELECT order_state_id, '{time}', 'not_a_number' FROM order_state WHERE NOT {number}")
        parts.append(f"SELECT order_state_id, '{time}', 'negative' FROM order_state WHERE CASE WHEN {number} THEN CAST({text} AS DOUBLE) < 0 END")
    parts.append(
        "SELECT order_state_id, 'completed', 'missing' FROM order_state "
        "WHERE completed IS NULL AND order_state IN ('COMPLETED', 'CLOSED')"
    )
    return "\nUNION\n".join(parts)


STATE_RECORD_QUARANTINE_SQL = _state_faults()
