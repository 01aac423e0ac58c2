"""How well the job codes' typical durations match the time spent on site.

Planned durations drive crew scheduling, so a code whose jobs run much
longer on site than its ``typical_duration`` makes schedules late. Per job
code this compares the on-site time of its jobs (``completed - onsite_at``,
positive values only; exact copies of a state record count once) with the
code's typical duration.

Scale: everything is a grouped aggregate with partial aggregation before
the shuffle. The median is ``percentile_approx``, a bounded sketch merged
across tasks, because an exact percentile buffers a group's values in one
task and one code may hold a tenth of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.columns import seconds_between
from fieldpulse.functions.sizing import broadcast_if_small

DURATION_ACCURACY_COLUMNS = (
    "job_code", "name", "core_description", "typical_minutes", "jobs", "mean_site_minutes",
    "median_site_minutes", "over_typical_share", "site_to_typical_ratio",
)


def job_duration_accuracy(fact: DataFrame, job_code: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job code with on-site work: jobs, mean and approximate median
    on-site minutes, the share of jobs over the typical duration and the
    ratio of mean on-site time to it (both null without a typical duration).

    The median's rank is within ``1 / accuracy`` of the code's job count.
    """
    site = (
        fact.select("order_state_id", "job_code", "onsite_at", "completed").distinct()
        .select("job_code", seconds_between("onsite_at", "completed").alias("site_seconds"))
        .where(F.col("site_seconds") > 0)
    )
    codes = broadcast_if_small(job_code.select(
        F.col("job_code_id").alias("job_code"), "name", "core_description", "typical_duration"
    ))
    typical = F.col("typical_duration").cast("double")
    per_code = site.join(codes, "job_code", "inner").groupBy(
        "job_code", "name", "core_description", "typical_duration"
    ).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("site_seconds").alias("mean_site"),
        F.percentile_approx("site_seconds", 0.5, accuracy).alias("median_site"),
        F.avg(F.when(typical.isNotNull(), (F.col("site_seconds") > typical).cast("double"))).alias(
            "over_typical_share"
        ),
    )
    return per_code.select(
        "job_code",
        "name",
        "core_description",
        (typical / F.lit(60.0)).alias("typical_minutes"),
        F.col("jobs").cast("long").alias("jobs"),
        (F.col("mean_site") / F.lit(60.0)).alias("mean_site_minutes"),
        (F.col("median_site") / F.lit(60.0)).alias("median_site_minutes"),
        "over_typical_share",
        F.try_divide(F.col("mean_site"), typical).alias("site_to_typical_ratio"),
    )
