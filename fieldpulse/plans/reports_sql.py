"""Reference SQL for the utilization report run: the row count of each report."""

from fieldpulse.plans.workorders_sql import (
    DISPATCH_AREA_UTILIZATION_SQL,
    LIFECYCLE_STAGE_MEANS_SQL,
    TECHNICIAN_UTILIZATION_SQL,
    ZIP_UTILIZATION_GEO_SQL,
    ZIP_UTILIZATION_SQL,
)

UTILIZATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in [
        ("technician_utilization", TECHNICIAN_UTILIZATION_SQL),
        ("zip_utilization", ZIP_UTILIZATION_SQL),
        ("zip_utilization_geo", ZIP_UTILIZATION_GEO_SQL),
        ("dispatch_area_utilization", DISPATCH_AREA_UTILIZATION_SQL),
        ("lifecycle_stage_means", LIFECYCLE_STAGE_MEANS_SQL),
    ]
)
