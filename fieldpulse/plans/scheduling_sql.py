"""Reference SQL for the scheduling jobs, in DuckDB's dialect (January 2023,
three crews of eight hours)."""


def parse_text_timestamp(col: str) -> str:
    """ISO ``yyyy-MM-dd HH:mm:ss`` or US ``M/d/yyyy H:mm`` text to a timestamp."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M') END"
    )


READ_PLANNING_CSV_SQL = f"""
SELECT callid, district, {parse_text_timestamp('earlystart')} AS earlystart,
       {parse_text_timestamp('duedate')} AS duedate, duration, job_type, priority
FROM planning"""

READ_ACTUALS_CSV_SQL = f"""
SELECT callid, district, status, {parse_text_timestamp('scheduledstart')} AS scheduledstart, actual_duration
FROM actuals"""

WORKDAY_CALENDAR_SQL = """
SELECT workday, CAST(row_number() OVER (ORDER BY workday) - 1 AS INTEGER) AS day_index
FROM (
  SELECT CAST(d AS DATE) AS workday
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31', INTERVAL 1 DAY)) AS d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holiday))"""

DISTRICT_DUE_JOBS_SQL = f"""
SELECT * FROM ({READ_PLANNING_CSV_SQL})
WHERE district = 'HARBOR-ELECTRIC-00000' AND duedate = TIMESTAMP '2023-04-30 23:59:00'"""

SCHEDULE_FEASIBILITY_SQL = f"""
WITH cal AS ({WORKDAY_CALENDAR_SQL}),
w AS (SELECT count(*) AS n_days FROM cal),
jobs AS (SELECT DISTINCT * FROM ({READ_PLANNING_CSV_SQL})),
per_job AS (
  SELECT district, duration,
         (SELECT count(*) FROM cal WHERE workday < CAST(jobs.earlystart AS DATE)) AS release_idx,
         earlystart IS NULL OR duration IS NULL AS missing,
         duration > 28800 AS too_long
  FROM jobs),
flags AS (SELECT *, release_idx >= (SELECT n_days FROM w) AS late_release FROM per_job),
by_day AS (
  SELECT district, release_idx, sum(duration) AS demand FROM flags
  WHERE NOT missing AND NOT late_release GROUP BY district, release_idx),
suffix AS (
  SELECT district, max(CASE WHEN after > ((SELECT n_days FROM w) - release_idx) * 86400 THEN 1 ELSE 0 END) AS overloaded
  FROM (SELECT *, sum(demand) OVER (PARTITION BY district ORDER BY release_idx DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after FROM by_day)
  GROUP BY district),
summary AS (
  SELECT district, count(*) AS jobs, coalesce(sum(duration), 0) / 3600.0 AS demand_hours,
         bool_or(missing) AS any_missing, bool_or(coalesce(too_long, false)) AS any_too_long,
         bool_or(coalesce(late_release, false)) AS any_late_release
  FROM flags GROUP BY district),
reasoned AS (
  SELECT s.*, CASE WHEN any_missing THEN 'missing_values'
                   WHEN any_too_long THEN 'job_longer_than_shift'
                   WHEN any_late_release THEN 'released_after_last_workday'
                   WHEN o.overloaded = 1 THEN 'demand_exceeds_capacity' END AS reason
  FROM summary s LEFT JOIN suffix o ON s.district = o.district)
SELECT district, CAST(jobs AS BIGINT) AS jobs, demand_hours, (SELECT n_days FROM w) * 24.0 AS capacity_hours,
       CASE WHEN reason IS NULL THEN 'not_proved' ELSE 'infeasible' END AS status, reason
FROM reasoned"""

ACTUALS_STATUS_SUMMARY_SQL = """
SELECT district, status, count(*) AS actual_rows, count(DISTINCT callid) AS calls,
       count(DISTINCT CASE WHEN callid NOT IN (SELECT callid FROM planning) THEN callid END) AS unplanned_calls,
       count(scheduledstart) AS started
FROM actuals GROUP BY district, status"""

SCHEDULE_UNPLACEABLE_JOBS_SQL = f"""
WITH cal AS ({WORKDAY_CALENDAR_SQL}),
jobs AS (SELECT DISTINCT * FROM ({READ_PLANNING_CSV_SQL})),
reasoned AS (
  SELECT callid, district, CAST(earlystart AS DATE) AS earliest_startdate, CAST(duedate AS DATE) AS duedate,
         duration,
         CASE WHEN earlystart IS NULL THEN 'missing_release'
              WHEN duration IS NULL THEN 'missing_duration'
              WHEN duration < 0 THEN 'negative_duration'
              WHEN duration > 28800 THEN 'longer_than_shift'
              WHEN CAST(earlystart AS DATE) > (SELECT max(workday) FROM cal) THEN 'released_after_last_workday'
         END AS reason
  FROM jobs)
SELECT * FROM reasoned WHERE reason IS NOT NULL"""

CREW_REQUIREMENT_SQL = f"""
WITH cal AS ({WORKDAY_CALENDAR_SQL}),
jobs AS (SELECT DISTINCT * FROM ({READ_PLANNING_CSV_SQL})),
counted AS (
  SELECT * FROM jobs
  WHERE duration BETWEEN 0 AND 28800 AND CAST(earlystart AS DATE) <= (SELECT max(workday) FROM cal)),
needs AS (
  SELECT district, workday, (SELECT count(*) FROM cal c WHERE c.workday >= d.workday) * 28800 AS capacity,
         (SELECT coalesce(sum(duration), 0) FROM counted j WHERE j.district = s.district
          AND CAST(earlystart AS DATE) > coalesce((SELECT max(workday) FROM cal c WHERE c.workday < d.workday), DATE '0001-01-01')) AS seconds
  FROM (SELECT DISTINCT district FROM counted) s, cal d),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY seconds / capacity DESC, workday) AS n FROM needs)
SELECT p.district, (SELECT count(*) FROM counted c WHERE c.district = p.district) AS jobs,
       coalesce(seconds / capacity, 0) AS crew_load,
       CAST(coalesce(ceil(seconds / capacity), 0) AS BIGINT) AS crews_needed, workday AS tightest_from
FROM (SELECT DISTINCT district FROM jobs) p LEFT JOIN ranked r ON p.district = r.district AND r.n = 1"""
