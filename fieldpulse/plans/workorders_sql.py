"""Reference SQL for the work-order jobs, in DuckDB's dialect.

Each constant states, over the raw tables registered as views under their
own names, what one job returns. The tests run both and compare, so a
misreading of the rules has to be made twice, in two engines, to pass.
"""

# Reported seconds: a plain decimal number after trimming, else null.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _lenient(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_NUMBER}') THEN CAST(trim({col}) AS DOUBLE) END"


def _fact(join: str, extra: str = "") -> str:
    return f"""
SELECT o.order_id, o.order_num, s.order_num AS state_order_num, o.job_code, j.name, j.core_description,
       o.eligible, o.dispatch_area, o.slr_zip, o.slr_city, s.order_state_id, s.latest_assignment,
       {_lenient('s.total_time_en_route')} AS travel_reported,
       {_lenient('s.total_time_on_site')} AS site_reported,
       s.dispatch_at, s.received_at, s.acknowledged_at, s.enroute_at, s.onsite_at, s.completed, s.closed,
       u.user_id, u.logon_id{extra}
FROM work_order o
{join} job_code j ON o.job_code = j.job_code_id
{join} order_state s ON o.order_id = s.for_order
{join} assignment a ON s.latest_assignment = a.assignment_id
{join} resource r ON a.for_resource = r.resource_id
{join} tech_user u ON r.for_user = u.user_id
"""


FACT = _fact("JOIN")
FACT_LEFT = _fact("LEFT JOIN")

_DURATIONS = """
SELECT *, (epoch_us(onsite_at) - epoch_us(enroute_at)) / 1e6 AS travel_seconds,
       (epoch_us(completed) - epoch_us(onsite_at)) / 1e6 AS site_seconds,
       (epoch_us(completed) - epoch_us(enroute_at)) / 6e7 AS elapsed_minutes
FROM {src}
"""

_SPLIT = """
SELECT * EXCLUDE (i, travel_seconds, site_seconds, travel_reported, site_reported, elapsed_minutes),
       CAST(CAST(enroute_at AS DATE) + CAST(i AS INTEGER) AS DATE) AS date,
       travel_seconds / days AS travel_seconds, site_seconds / days AS site_seconds,
       travel_reported / days AS travel_reported, site_reported / days AS site_reported,
       elapsed_minutes / days AS elapsed_minutes
FROM (
  SELECT *, unnest(generate_series(0, days - 1)) AS i
  FROM (SELECT *, CAST(datediff('day', CAST(enroute_at AS DATE), CAST(completed AS DATE)) + 1 AS INTEGER) AS days
        FROM {src}
        WHERE enroute_at IS NOT NULL AND completed IS NOT NULL
          AND CAST(enroute_at AS DATE) <= CAST(completed AS DATE))
)
"""

BASE = f"""
WITH fact AS ({FACT}),
durations AS ({_DURATIONS.format(src='fact')}),
slices AS ({_SPLIT.format(src='durations')})
"""

WORK_ORDER_FACT_SQL = f"WITH fact AS ({FACT}) SELECT * FROM fact"

WORK_ORDER_FACT_LEFT_SQL = f"WITH fact AS ({FACT_LEFT}) SELECT * FROM fact"

FACT_INCREMENTAL_MERGE_SQL = f"WITH fact AS ({FACT}) SELECT DISTINCT order_state_id, * EXCLUDE (order_state_id) FROM fact"

WORK_DURATIONS_SQL = BASE + """
SELECT order_state_id, order_id, logon_id, enroute_at, onsite_at, completed,
       travel_seconds, site_seconds, elapsed_minutes
FROM durations"""

WORK_DAY_SLICES_SQL = BASE + """
SELECT order_state_id, order_id, logon_id, date, days, travel_seconds, site_seconds,
       travel_reported, site_reported, elapsed_minutes
FROM slices"""

_DAILY = """
SELECT logon_id, date, coalesce(sum(travel_seconds), 0) AS travel_seconds,
       coalesce(sum(site_seconds), 0) AS site_seconds
FROM {src} WHERE logon_id IS NOT NULL GROUP BY logon_id, date
"""

DAILY_UTILIZATION_SQL = BASE + f""",
daily AS ({_DAILY.format(src='slices')})
SELECT logon_id, date, travel_seconds, site_seconds, travel_seconds + site_seconds AS worked_seconds,
       (travel_seconds + site_seconds) / 25200.0 AS daily_utilization_ratio,
       (travel_seconds + site_seconds) / 25200.0 * 100 AS utilization_pct
FROM daily"""

TECHNICIAN_UTILIZATION_SQL = BASE + f""",
daily AS ({_DAILY.format(src='slices')})
SELECT logon_id, avg((travel_seconds + site_seconds) / 25200.0) AS daily_utilization_ratio,
       avg((travel_seconds + site_seconds) / 25200.0) * 100 AS utilization_pct
FROM daily GROUP BY logon_id"""

STREAMING_DAILY_UTILIZATION_SQL = f"""
WITH fact AS (SELECT DISTINCT * FROM ({FACT})),
durations AS ({_DURATIONS.format(src='fact')}),
slices AS ({_SPLIT.format(src='durations')}),
daily AS ({_DAILY.format(src='slices')})
SELECT logon_id, date, travel_seconds, site_seconds, travel_seconds + site_seconds AS worked_seconds,
       (travel_seconds + site_seconds) / 25200.0 AS daily_utilization_ratio,
       (travel_seconds + site_seconds) / 25200.0 * 100 AS utilization_pct
FROM daily"""

_REPORTED_DAILY = """
SELECT logon_id, {extra} CAST(eligible AS DATE) AS date,
       (coalesce(sum(travel_reported), 0) + coalesce(sum(site_reported), 0)) / 25200.0 AS ratio
FROM fact WHERE logon_id IS NOT NULL AND eligible IS NOT NULL {where}
GROUP BY logon_id, {extra} CAST(eligible AS DATE)
"""

TECHNICIAN_UTILIZATION_REPORTED_SQL = f"""
WITH fact AS ({FACT}),
daily AS ({_REPORTED_DAILY.format(extra='', where='')})
SELECT logon_id, avg(ratio) AS daily_utilization_ratio, avg(ratio) * 100 AS utilization_pct
FROM daily GROUP BY logon_id"""

DISPATCH_AREA_UTILIZATION_SQL = f"""
WITH fact AS ({FACT}),
daily AS ({_REPORTED_DAILY.format(extra='dispatch_area,', where='AND dispatch_area IS NOT NULL')})
SELECT dispatch_area, avg(ratio) AS daily_utilization_ratio, avg(ratio) * 100 AS avg_utilization_pct
FROM daily GROUP BY dispatch_area ORDER BY avg_utilization_pct DESC, dispatch_area"""


def _order_free_mean(x: str) -> str:
    """The mean summed as exact decimals (see ``order_free_mean``)."""
    return (
        f"CASE WHEN count(*) FILTER (WHERE ({x}) IS NOT NULL AND NOT abs({x}) < 1e14) = 0 "
        f"THEN CAST(sum(CAST(CASE WHEN abs({x}) < 1e14 THEN {x} END AS DECIMAL(38, 12))) AS DOUBLE) / count({x}) "
        f"ELSE avg({x}) END"
    )


def _zip(worked: str) -> str:
    return f"""
WITH fact AS ({FACT}),
zipped AS (SELECT *, substring(slr_zip, 1, 5) AS zip5 FROM fact WHERE slr_zip IS NOT NULL),
durations AS ({_DURATIONS.format(src='zipped')}),
slices AS ({_SPLIT.format(src='durations')}),
daily AS (
  SELECT logon_id, date, zip5, {worked} AS worked
  FROM slices WHERE logon_id IS NOT NULL GROUP BY logon_id, date, zip5)
SELECT zip5, round_even({_order_free_mean('worked / 25200.0 * 100')} * 100, 0) / 100 AS daily_util_pct,
       sum(worked) AS total_worked, count(*) AS total_jobs
FROM daily GROUP BY zip5"""


ZIP_UTILIZATION_SQL = _zip("coalesce(sum(travel_reported), 0) + coalesce(sum(site_reported), 0)")

ZIP_UTILIZATION_COMPLETE_SQL = _zip("coalesce(sum(travel_reported + site_reported), 0)")

READ_ZIP_BOUNDARIES_SQL = """
SELECT feature_id, properties.zcta5ce10 AS zip5, geometry_type, geometry FROM zip_boundary"""

ZIP_UTILIZATION_GEO_SQL = f"""
WITH z AS ({ZIP_UTILIZATION_SQL}), b AS ({READ_ZIP_BOUNDARIES_SQL})
SELECT z.zip5, b.feature_id, z.daily_util_pct, z.total_worked, z.total_jobs, b.geometry_type, b.geometry
FROM z JOIN b ON z.zip5 = b.zip5"""

JOBS_PER_TECHNICIAN_SQL = f"""
WITH fact AS ({FACT})
SELECT logon_id, count(*) AS total_jobs FROM fact WHERE logon_id IS NOT NULL GROUP BY logon_id"""

TECHNICIAN_WORKLOAD_SQL = f"""
WITH u AS ({TECHNICIAN_UTILIZATION_REPORTED_SQL}), j AS ({JOBS_PER_TECHNICIAN_SQL})
SELECT u.logon_id, u.utilization_pct, j.total_jobs FROM u JOIN j ON u.logon_id = j.logon_id"""

UTILIZATION_VS_JOBS_SQL = f"SELECT * FROM ({TECHNICIAN_WORKLOAD_SQL}) WHERE utilization_pct <= 100"

LOWEST_UTILIZATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY utilization_pct, logon_id) AS INTEGER) AS rank,
       logon_id, daily_utilization_ratio, utilization_pct
FROM ({TECHNICIAN_UTILIZATION_REPORTED_SQL}) ORDER BY utilization_pct, logon_id LIMIT 10"""

BUSIEST_TECHNICIANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_jobs DESC, logon_id) AS INTEGER) AS rank,
       logon_id, total_jobs, utilization_pct
FROM ({TECHNICIAN_WORKLOAD_SQL}) ORDER BY total_jobs DESC, logon_id LIMIT 10"""

_ELAPSED_DAILY = """
SELECT logon_id, date, sum(elapsed_minutes) AS total_minutes_worked, count(*) AS jobs_count,
       round_even(sum(elapsed_minutes) / 420.0 * 10000, 0) / 10000 AS utilization_rate
FROM slices WHERE logon_id IS NOT NULL GROUP BY logon_id, date
"""

DAILY_ELAPSED_UTILIZATION_SQL = BASE + f""",
daily AS ({_ELAPSED_DAILY})
SELECT *, utilization_rate * 100 AS utilization_rate_pct FROM daily"""

UTILIZATION_DEFINITIONS_COMPARE_SQL = BASE + f""",
per_day AS (
  SELECT logon_id, date,
         coalesce(sum(travel_seconds), 0) + coalesce(sum(site_seconds), 0) AS ts_worked,
         coalesce(sum(travel_reported), 0) + coalesce(sum(site_reported), 0) AS rep_worked,
         round_even(sum(elapsed_minutes) / 420.0 * 10000, 0) / 10000 * 100 AS elapsed_pct
  FROM slices WHERE logon_id IS NOT NULL GROUP BY logon_id, date),
split AS (
  SELECT logon_id, avg(ts_worked / 25200.0) * 100 AS timestamp_split_pct,
         avg(rep_worked / 25200.0) * 100 AS reported_split_pct, avg(elapsed_pct) AS elapsed_split_pct
  FROM per_day GROUP BY logon_id),
eligible AS ({TECHNICIAN_UTILIZATION_REPORTED_SQL})
SELECT coalesce(s.logon_id, e.logon_id) AS logon_id, s.timestamp_split_pct, s.reported_split_pct,
       e.utilization_pct AS reported_eligible_pct, s.elapsed_split_pct
FROM split s FULL JOIN eligible e ON s.logon_id = e.logon_id"""

SECTOR_DAILY_UTILIZATION_SQL = f"""
WITH fact AS ({FACT_LEFT}),
sectored AS (SELECT *, upper(substring(name, 1, 1)) AS sector FROM fact
             WHERE logon_id IS NOT NULL AND upper(substring(name, 1, 1)) IN ('E', 'G')),
raw AS ({_DURATIONS.format(src='sectored')}),
durations AS (SELECT * REPLACE (CASE WHEN elapsed_minutes < 0 THEN 0.0 ELSE elapsed_minutes END AS elapsed_minutes) FROM raw),
slices AS ({_SPLIT.format(src='durations')})
SELECT logon_id, date, sector, sum(elapsed_minutes) AS total_minutes_worked, count(*) AS jobs_count,
       round_even(sum(elapsed_minutes) / 420.0 * 10000, 0) / 10000 AS utilization_rate
FROM slices GROUP BY logon_id, date, sector"""

UTILIZATION_BY_JOB_COUNT_SQL = f"""
WITH daily AS ({DAILY_ELAPSED_UTILIZATION_SQL}),
buckets(bucket_order, job_count_range) AS (VALUES
  (1, '1–3'), (2, '4–6'), (3, '7–9'), (4, '10–12'), (5, '13–15'), (6, '16–18'), (7, '19+')),
bucketed AS (
  SELECT CASE WHEN jobs_count < 1 THEN NULL WHEN jobs_count >= 19 THEN 7
              ELSE CAST(ceil(jobs_count / 3.0) AS INTEGER) END AS bucket_order, utilization_rate_pct
  FROM daily)
SELECT CAST(b.bucket_order AS INTEGER) AS bucket_order, b.job_count_range,
       CAST(count(d.bucket_order) AS BIGINT) AS days, avg(d.utilization_rate_pct) AS mean_utilization_pct
FROM buckets b LEFT JOIN bucketed d ON b.bucket_order = d.bucket_order
GROUP BY b.bucket_order, b.job_count_range ORDER BY b.bucket_order"""

UTILIZATION_BY_WEEKDAY_SQL = f"""
WITH daily AS ({DAILY_ELAPSED_UTILIZATION_SQL})
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, dayname(min(date)) AS day_name, count(*) AS days,
       avg(utilization_rate_pct) AS mean_utilization_pct
FROM daily GROUP BY isodow(date) ORDER BY weekday"""

LIFECYCLE_DURATIONS_SQL = f"""
WITH fact AS ({FACT})
SELECT order_state_id, order_id, logon_id,
       (epoch_us(received_at) - epoch_us(dispatch_at)) / 3.6e9 AS time_to_receive,
       (epoch_us(acknowledged_at) - epoch_us(received_at)) / 3.6e9 AS time_to_ack,
       (epoch_us(enroute_at) - epoch_us(acknowledged_at)) / 3.6e9 AS time_to_leave,
       travel_reported / 3600.0 AS time_to_enroute,
       site_reported / 3600.0 AS onsite_duration,
       (epoch_us(closed) - epoch_us(completed)) / 3.6e9 AS post_completion_delay
FROM fact WHERE acknowledged_at IS NOT NULL"""

LIFECYCLE_STAGE_MEANS_SQL = f"""
WITH d AS ({LIFECYCLE_DURATIONS_SQL}),
m AS (
  SELECT 'time_to_receive' AS stage, avg(time_to_receive) AS average_hours FROM d
  UNION ALL SELECT 'time_to_ack', avg(time_to_ack) FROM d
  UNION ALL SELECT 'time_to_leave', avg(time_to_leave) FROM d
  UNION ALL SELECT 'time_to_enroute', avg(time_to_enroute) FROM d
  UNION ALL SELECT 'onsite_duration', avg(onsite_duration) FROM d
  UNION ALL SELECT 'post_completion_delay', avg(post_completion_delay) FROM d)
SELECT * FROM m ORDER BY average_hours DESC NULLS LAST, stage"""

HOURLY_ACTIVITY_SQL = BASE + """,
spread AS (
  SELECT logon_id, date, elapsed_minutes, hour(enroute_at) AS s, hour(completed) AS e FROM slices
  WHERE logon_id IS NOT NULL),
counted AS (
  SELECT *, CASE WHEN e = s THEN 1 WHEN e > s THEN e - s ELSE 24 - s + e END AS n,
         CAST(CASE WHEN e = s THEN 1 WHEN e > s THEN e - s + 1 ELSE 24 - s + e END AS DOUBLE) AS divisor
  FROM spread),
hours AS (
  SELECT logon_id, date, CAST((s + unnest(generate_series(0, n - 1))) % 24 AS INTEGER) AS hour,
         elapsed_minutes / divisor AS work_minutes, 1.0 / divisor AS order_count
  FROM counted)
SELECT logon_id, date, hour, work_minutes, order_count,
       CASE WHEN work_minutes / 60.0 > 1 THEN 1.0 ELSE work_minutes / 60.0 END AS utilization_rate,
       CASE WHEN 60.0 - work_minutes < 0 THEN 0.0 ELSE 60.0 - work_minutes END AS idle_minutes,
       CASE WHEN 60.0 - work_minutes < 0 THEN 0.0 ELSE 60.0 - work_minutes END / 60.0 * 100 AS idle_pct,
       dayname(date) AS day_of_week, monthname(date) AS month,
       isodow(date) >= 6 AS is_weekend, hour BETWEEN 8 AND 17 AS is_business_hour
FROM hours"""

HOURLY_ACTIVITY_REPORT_SQL = f"""
WITH h AS ({HOURLY_ACTIVITY_SQL})
SELECT hour, sum(work_minutes) AS total_minutes, count(DISTINCT logon_id) AS technicians,
       sum(order_count) AS orders, avg(utilization_rate) AS mean_rate, sum(idle_minutes) AS idle_minutes,
       avg(idle_pct) AS mean_idle_pct
FROM h GROUP BY hour ORDER BY hour"""

HOURLY_EXTREMES_SQL = f"""
WITH r AS ({HOURLY_ACTIVITY_REPORT_SQL})
SELECT (SELECT hour FROM r ORDER BY mean_idle_pct DESC, hour LIMIT 1) AS max_idle_hour,
       (SELECT max(mean_idle_pct) FROM r) AS max_idle_pct,
       (SELECT hour FROM r ORDER BY mean_idle_pct, hour LIMIT 1) AS min_idle_hour,
       (SELECT min(mean_idle_pct) FROM r) AS min_idle_pct,
       (SELECT hour FROM r ORDER BY mean_rate DESC, hour LIMIT 1) AS peak_util_hour,
       (SELECT max(mean_rate) * 100 FROM r) AS peak_util_pct"""


def _histogram(values_sql: str, col: str, bins: int, count_name: str) -> str:
    """Equal-width bins over non-null ``col``; all bins listed."""
    return f"""
WITH v AS (SELECT {col} AS x FROM ({values_sql}) WHERE {col} IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins} AS w FROM v),
g AS (
  SELECT x, lo, w, CASE WHEN hi = lo THEN 1 ELSE floor((x - lo) / w) + 1 END AS guess FROM v, r),
b AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE greatest(1, least({bins},
           CASE WHEN x < lo + (guess - 1) * w THEN guess - 1
                WHEN x >= lo + guess * w THEN guess + 1 ELSE guess END)) END AS bin
  FROM g),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (
  SELECT CAST(i AS INTEGER) AS bin,
         CASE WHEN hi = lo THEN lo ELSE lo + (i - 1) * w END AS bin_start,
         CASE WHEN hi = lo THEN lo ELSE lo + i * w END AS bin_end
  FROM r, range(1, {bins} + 1) t(i) WHERE lo IS NOT NULL)
SELECT grid.bin, bin_start, bin_end, CAST(coalesce(n, 0) AS BIGINT) AS {count_name}
FROM grid LEFT JOIN c ON grid.bin = c.bin ORDER BY grid.bin"""


TECHNICIAN_HISTOGRAM_SQL = _histogram(TECHNICIAN_UTILIZATION_SQL, "utilization_pct", 20, "technicians")

DAILY_DISTRIBUTION_SQL = f"""
WITH h AS ({_histogram(DAILY_ELAPSED_UTILIZATION_SQL, "utilization_rate", 100, "days")}),
m AS (SELECT avg(utilization_rate) AS mean_rate FROM ({DAILY_ELAPSED_UTILIZATION_SQL}))
SELECT h.*, m.mean_rate, 1.0 AS target FROM h, m ORDER BY bin"""

SECTOR_HISTOGRAM_SQL = f"""
WITH s AS ({SECTOR_DAILY_UTILIZATION_SQL}),
v AS (SELECT sector, utilization_rate AS x FROM s WHERE utilization_rate IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
g AS (SELECT sector, x, lo, w, CASE WHEN hi = lo THEN 1 ELSE floor((x - lo) / w) + 1 END AS guess FROM v, r),
b AS (
  SELECT sector, CASE WHEN w = 0 THEN 1 ELSE greatest(1, least(50,
           CASE WHEN x < lo + (guess - 1) * w THEN guess - 1
                WHEN x >= lo + guess * w THEN guess + 1 ELSE guess END)) END AS bin
  FROM g),
c AS (SELECT sector, bin, count(*) AS n FROM b GROUP BY sector, bin),
t AS (SELECT sector, count(*) AS total FROM v GROUP BY sector),
grid AS (
  SELECT t.sector, CAST(i AS INTEGER) AS bin,
         CASE WHEN hi = lo THEN lo ELSE lo + (i - 1) * w END AS bin_start,
         CASE WHEN hi = lo THEN lo ELSE lo + i * w END AS bin_end, t.total
  FROM t, r, range(1, 51) q(i))
SELECT grid.sector, grid.bin, bin_start, bin_end, CAST(coalesce(n, 0) AS BIGINT) AS days,
       coalesce(n, 0) * 100.0 / total AS percent
FROM grid LEFT JOIN c ON grid.sector = c.sector AND grid.bin = c.bin ORDER BY grid.sector, grid.bin"""

SECTOR_DENSITY_SQL = f"""
WITH s AS ({SECTOR_DAILY_UTILIZATION_SQL}),
v AS (SELECT sector, utilization_rate AS x FROM s WHERE utilization_rate IS NOT NULL),
p AS (
  SELECT sector, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY sector HAVING count(*) >= 2),
grid AS (
  SELECT sector, n, h, CAST(i AS INTEGER) AS point, lo - 3 * h + i * (hi - lo + 6 * h) / 199.0 AS gx
  FROM p, range(0, 200) q(i) WHERE h > 0)
SELECT grid.sector, point, gx AS x,
       sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM grid JOIN v ON grid.sector = v.sector
GROUP BY grid.sector, point, gx, n, h ORDER BY grid.sector, point"""

# Overlapping work per technician-day: a sweep over +1/-1 events at the
# day-clipped slice ends, summed per instant, unsplit (one window per day).
TECHNICIAN_DAY_OVERLAP_SQL = f"""
WITH fact AS ({FACT}),
jobs AS (
  SELECT DISTINCT order_state_id, logon_id, enroute_at, completed FROM fact
  WHERE logon_id IS NOT NULL AND enroute_at IS NOT NULL AND completed IS NOT NULL
    AND CAST(enroute_at AS DATE) <= CAST(completed AS DATE)),
dated AS (
  SELECT logon_id, enroute_at, completed,
         CAST(CAST(enroute_at AS DATE) + CAST(i AS INTEGER) AS DATE) AS date
  FROM (SELECT *, unnest(generate_series(0, datediff('day', CAST(enroute_at AS DATE), CAST(completed AS DATE)))) AS i
        FROM jobs)),
slices AS (
  SELECT logon_id, date, greatest(enroute_at, CAST(date AS TIMESTAMP)) AS s,
         least(completed, CAST(date + 1 AS TIMESTAMP)) AS e
  FROM dated),
events AS (
  SELECT logon_id, date, s AS t, 1 AS d FROM slices WHERE e > s
  UNION ALL
  SELECT logon_id, date, e AS t, -1 AS d FROM slices WHERE e > s),
net AS (
  SELECT logon_id, date, t, sum(d) AS net, count(*) FILTER (WHERE d = 1) AS opened
  FROM events GROUP BY logon_id, date, t),
run AS (
  SELECT *, sum(net) OVER (PARTITION BY logon_id, date ORDER BY t ROWS UNBOUNDED PRECEDING) AS open,
         coalesce((epoch_us(lead(t) OVER (PARTITION BY logon_id, date ORDER BY t)) - epoch_us(t)) / 6e7, 0) AS len
  FROM net)
SELECT logon_id, date, CAST(sum(opened) AS BIGINT) AS jobs, sum(len * open) AS busy_minutes,
       sum(CASE WHEN open >= 1 THEN len ELSE 0 END) AS covered_minutes,
       sum(CASE WHEN open >= 2 THEN len ELSE 0 END) AS overlap_minutes,
       CAST(max(open) AS INTEGER) AS max_concurrent
FROM run GROUP BY logon_id, date HAVING max(open) >= 2"""

# The hour split with every share kept, summed per technician, date and hour.
HOURLY_TECHNICIAN_UTILIZATION_SQL = BASE + """,
spread AS (
  SELECT logon_id, date, elapsed_minutes, hour(enroute_at) AS s, hour(completed) AS e FROM slices
  WHERE logon_id IS NOT NULL),
counted AS (
  SELECT *, CASE WHEN e = s THEN 1 WHEN e > s THEN e - s + 1 ELSE 24 - s + e END AS n,
         CAST(CASE WHEN e = s THEN 1 WHEN e > s THEN e - s + 1 ELSE 24 - s + e END AS DOUBLE) AS divisor
  FROM spread),
hours AS (
  SELECT logon_id, date, CAST((s + unnest(generate_series(0, n - 1))) % 24 AS INTEGER) AS hour,
         elapsed_minutes / divisor AS work_minutes, 1.0 / divisor AS order_count
  FROM counted),
summed AS (
  SELECT logon_id, date, hour, count(*) AS slices, sum(work_minutes) AS work_minutes,
         sum(order_count) AS order_count
  FROM hours GROUP BY logon_id, date, hour)
SELECT logon_id, date, hour, slices, work_minutes, order_count,
       CASE WHEN work_minutes / 60.0 > 1 THEN 1.0 ELSE work_minutes / 60.0 END AS utilization_rate,
       CASE WHEN 60.0 - work_minutes < 0 THEN 0.0 ELSE 60.0 - work_minutes END AS idle_minutes,
       CASE WHEN work_minutes - 60.0 < 0 THEN 0.0 ELSE work_minutes - 60.0 END AS overbooked_minutes
FROM summed"""

TECHNICIAN_IDLE_GAPS_SQL = f"""
WITH fact AS ({FACT}),
jobs AS (
  SELECT DISTINCT logon_id, enroute_at, completed FROM fact
  WHERE logon_id IS NOT NULL AND enroute_at < completed AND coalesce(closed >= completed, true)),
swept AS (
  SELECT *, max(completed) OVER (PARTITION BY logon_id ORDER BY enroute_at, completed
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_end
  FROM jobs)
SELECT logon_id, last_end AS gap_start, enroute_at AS gap_end,
       (epoch_us(enroute_at) - epoch_us(last_end)) / 6e7 AS idle_minutes
FROM swept WHERE last_end < enroute_at AND CAST(last_end AS DATE) = CAST(enroute_at AS DATE)"""


def _monthly(source: str) -> str:
    return f"""
SELECT logon_id, month, count(*) AS days, avg(pct) AS pct
FROM (SELECT logon_id, CAST(date_trunc('month', date) AS DATE) AS month, date,
             (coalesce(sum(travel_seconds), 0) + coalesce(sum(site_seconds), 0)) / 252.0 AS pct
      FROM {source} WHERE logon_id IS NOT NULL GROUP BY logon_id, date)
GROUP BY logon_id, month"""


UTILIZATION_RESTATEMENT_SQL = f"""
WITH fact AS ({_fact("JOIN", ", s.timestamp AS loaded")}),
durations AS ({_DURATIONS.format(src='fact')}),
slices AS ({_SPLIT.format(src='durations')}),
in_time AS (SELECT * FROM slices WHERE loaded < date_trunc('month', date) + INTERVAL 1 MONTH),
now AS ({_monthly('slices')}),
close AS ({_monthly('in_time')})
SELECT n.logon_id, n.month, coalesce(c.days, 0) AS days_at_close, c.pct AS pct_at_close, n.days AS days_now, n.pct AS pct_now
FROM now n LEFT JOIN close c ON n.logon_id = c.logon_id AND n.month = c.month"""

ORDER_BACKLOG_DAILY_SQL = """
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY for_order ORDER BY dispatch_at DESC NULLS LAST, order_state_id DESC) AS n
  FROM order_state),
orders AS (
  SELECT dispatch_area, CAST(eligible AS DATE) AS open, CAST(expires AS DATE) AS expires,
         greatest(CAST(eligible AS DATE), CAST(
           CASE WHEN order_state IN ('COMPLETED', 'CLOSED') THEN coalesce(completed, l.timestamp)
                WHEN order_state = 'CANCELLED' THEN l.timestamp END AS DATE)) AS latest,
         order_state IN ('COMPLETED', 'CLOSED', 'CANCELLED') AS ended
  FROM work_order o LEFT JOIN last l ON o.order_id = l.for_order AND l.n = 1
  WHERE eligible IS NOT NULL AND dispatch_area IS NOT NULL),
dated AS (SELECT * EXCLUDE (latest, ended), CASE WHEN ended THEN latest END AS finish FROM orders),
grid AS (
  SELECT dispatch_area, CAST(d AS DATE) AS date
  FROM (SELECT DISTINCT dispatch_area FROM dated),
       (SELECT unnest(generate_series(min(open)::TIMESTAMP, max(open)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM dated))
SELECT g.dispatch_area, g.date, count(*) FILTER (WHERE open = date) AS opened,
       count(*) FILTER (WHERE finish = date) AS finished,
       count(*) FILTER (WHERE coalesce(finish > date, true)) AS open_orders,
       count(*) FILTER (WHERE coalesce(finish > date, true) AND expires < date) AS overdue_orders
FROM grid g JOIN dated d ON g.dispatch_area = d.dispatch_area AND d.open <= g.date
GROUP BY g.dispatch_area, g.date
UNION ALL
SELECT *, 0, 0, 0, 0 FROM grid g
WHERE date < (SELECT min(open) FROM dated d WHERE d.dispatch_area = g.dispatch_area)"""

REASSIGNMENT_RATE_SQL = """
WITH known AS (
  SELECT a.*, u.logon_id FROM assignment a
  LEFT JOIN resource r ON a.for_resource = r.resource_id LEFT JOIN tech_user u ON r.for_user = u.user_id),
following AS (
  SELECT *, lead(logon_id) OVER (PARTITION BY for_order ORDER BY dispatched, assignment_id) AS next_logon FROM known),
handed AS (
  SELECT for_order, count(*) FILTER (WHERE assignment_state = 'REASSIGNED' AND logon_id <> next_logon) AS handoffs
  FROM following GROUP BY for_order)
SELECT dispatch_area, job_code, count(*) AS orders, count(*) FILTER (WHERE handoffs > 0) AS handed_off_orders,
       count(*) FILTER (WHERE handoffs > 0) / count(*) AS handed_off_share, sum(handoffs) / count(*) AS mean_handoffs
FROM work_order o JOIN handed h ON o.order_id = h.for_order
WHERE dispatch_area IS NOT NULL AND job_code IS NOT NULL GROUP BY dispatch_area, job_code"""

#: Of the boundary table's own Features; the Feature texts are compared apart.
ZIP_MAP_FIGURES_SQL = f"""
SELECT b.feature_id, b.properties.zcta5ce10 AS zip5, z.daily_util_pct, z.total_worked, z.total_jobs
FROM zip_boundary b LEFT JOIN ({ZIP_UTILIZATION_SQL}) z ON z.zip5 = b.properties.zcta5ce10"""

WORK_ORDER_STORE_SQL = f"""
SELECT 'work_order' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS orders FROM work_order
UNION ALL SELECT 'order_state', count(*), count(DISTINCT for_order) FROM order_state
UNION ALL SELECT 'work_order_fact', count(*), count(DISTINCT order_id) FROM ({FACT})"""

#: One row per state record, as the streamed fact keeps them.
STREAMING_WORK_ORDER_FACT_SQL = f"SELECT DISTINCT * FROM ({FACT})"
