"""DuckDB SQL reference implementations of the exact analytics queries, used as test oracles."""

from tillscore.plans.queries_sql import (
    ACQUISITIONS_BY_STAFF_SQL,
    COLOUR,
    COUNTED_CHECKOUTS_SQL,
    DATED_CHECKOUTS_SQL,
    OVERALL_SCORECARD_SQL,
    RECOMMENDATION,
    SCORED_SQL,
    STORE_REPORTS_SQL,
    WEEKLY_SCORECARDS_SQL,
    speed_sql,
)
from tillscore.sources.queries_sql import CLEAN_CHECKOUTS_SQL, CLEAN_FEE_LINES_SQL


def build_shifts_sql(checkouts: str) -> str:
    """Return SQL that sessionises the `checkouts` query into shifts, split at gaps over two hours."""
    return f"""
    SELECT store_id, staff, min(completed_at) AS shift_start, max(completed_at) AS shift_end,
           count(*) AS txns, count(*) FILTER (seconds <= 90) AS within_target
    FROM (
      SELECT *, count(*) FILTER (pause > INTERVAL 2 HOUR)
                OVER (PARTITION BY store_id, staff ORDER BY completed_at) AS shift
      FROM (
        SELECT *, completed_at - lag(completed_at)
                  OVER (PARTITION BY store_id, staff ORDER BY completed_at) AS pause
        FROM ({checkouts}) WHERE completed_at IS NOT NULL
      )
    ) GROUP BY store_id, staff, shift"""


PROGRESS_FIGURES_SQL = f"""
WITH counted AS ({COUNTED_CHECKOUTS_SQL}),
split AS (SELECT max(completed_at)::DATE - 13 AS day FROM counted),
signups AS (
  SELECT staff,
         count(DISTINCT receipt_id) FILTER (fee_at >= (FROM split)) AS recent,
         count(DISTINCT receipt_id) FILTER (fee_at < (FROM split)) AS earlier
  FROM ({CLEAN_FEE_LINES_SQL}) WHERE is_programme GROUP BY staff
)
SELECT staff,
       count(*) FILTER (is_recent) AS recent_txns,
       count(*) FILTER (NOT is_recent) AS earlier_txns,
       avg(seconds) FILTER (is_recent) AS recent_avg_seconds,
       avg(seconds) FILTER (NOT is_recent) AS earlier_avg_seconds,
       coalesce(max(recent), 0) AS recent_signups,
       coalesce(max(earlier), 0) AS earlier_signups
FROM (SELECT *, completed_at >= (FROM split) AS is_recent FROM counted)
LEFT JOIN signups USING (staff)
GROUP BY staff
"""

ESCALATION_LIST_SQL = f"""
WITH weekly AS ({WEEKLY_SCORECARDS_SQL})
SELECT staff, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*)::INTEGER AS week_count, sum(txns)::BIGINT AS txns,
       max(week_start) = (SELECT max(week_start) FROM weekly) AS still_open,
       count(*) >= 3 AS escalate
FROM (
  SELECT *, week_start - 7 * (rank() OVER (PARTITION BY staff ORDER BY week_start))::INTEGER AS run
  FROM weekly WHERE recommendation = 'improvement_plan'
) GROUP BY staff, run
"""

MENTOR_PAIRS_SQL = f"""
WITH homes AS (
  SELECT staff, first(store_id ORDER BY sales DESC, store_id) AS store_id
  FROM (SELECT staff, store_id, count(*) AS sales FROM ({COUNTED_CHECKOUTS_SQL}) GROUP BY ALL)
  GROUP BY staff
), people AS (
  SELECT * FROM ({OVERALL_SCORECARD_SQL}) JOIN homes USING (staff) WHERE staff <> 'nan'
), mentors AS (
  SELECT store_id, list(staff ORDER BY per_100 DESC, staff) AS names
  FROM people WHERE recommendation = 'mentor' GROUP BY store_id
)
SELECT staff, store_id, recommendation,
       names[(row_number() OVER (PARTITION BY store_id ORDER BY per_100, staff) - 1)
             % len(names) + 1] AS mentor
FROM people LEFT JOIN mentors USING (store_id)
WHERE recommendation IN ('improve_both', 'improvement_plan')
"""

SHIFT_SIGNUPS_SQL = f"""
SELECT *, signups - lag(signups) OVER (PARTITION BY store_id, staff ORDER BY shift_start)
          AS signups_change
FROM (
  SELECT shift.store_id, shift.staff, shift_start, shift_end, txns,
         count(DISTINCT receipt_id) AS signups
  FROM ({build_shifts_sql(COUNTED_CHECKOUTS_SQL)}) shift
  LEFT JOIN (FROM ({CLEAN_FEE_LINES_SQL}) WHERE is_programme) fee
    ON fee.store_id = shift.store_id AND fee.staff = shift.staff
   AND fee_at BETWEEN shift_start - INTERVAL 30 MINUTE AND shift_end + INTERVAL 30 MINUTE
  GROUP BY ALL
)
"""

COACHING_SUMMARY_SQL = f"""
WITH grid AS (
  SELECT *, unnest(['High', 'Mid', 'Low']) AS acq_tier
  FROM (SELECT *, unnest(['Gray', 'Green', 'Yellow', 'Red']) AS speed_tier
        FROM (SELECT unnest(['overall', 'peak']) AS report))
)
SELECT report, speed_tier, acq_tier, {RECOMMENDATION} AS recommendation, {COLOUR} AS colour,
       count(staff) AS staff_count, coalesce(sum(txns), 0)::BIGINT AS txns,
       coalesce(sum(acquisitions), 0)::BIGINT AS acquisitions
FROM grid LEFT JOIN ({SCORED_SQL}) USING (report, speed_tier, acq_tier)
GROUP BY report, speed_tier, acq_tier
"""

PEAK_SLOWDOWN_SQL = f"""
WITH sides AS ({speed_sql(DATED_CHECKOUTS_SQL, "staff, hour_of_day BETWEEN 15 AND 19 AS is_peak")})
SELECT staff, coalesce(peak.txns, 0) AS peak_txns, coalesce(rest.txns, 0) AS off_peak_txns,
       coalesce(peak.speed_tier, 'Gray') AS peak_tier,
       coalesce(rest.speed_tier, 'Gray') AS off_peak_tier,
       CASE WHEN peak.avg_seconds > 0 AND rest.avg_seconds > 0
            THEN peak.avg_seconds / rest.avg_seconds END AS time_ratio,
       CASE WHEN 'Gray' IN (peak_tier, off_peak_tier) THEN 'unknown'
            WHEN peak_tier = off_peak_tier THEN 'same'
            WHEN peak_tier = 'Green' OR off_peak_tier = 'Red' THEN 'better'
            ELSE 'worse' END AS tier_move
FROM (FROM sides WHERE is_peak) peak FULL JOIN (FROM sides WHERE NOT is_peak) rest USING (staff)
"""

_TRAILING_WEEKS = f"""
WITH dated AS (SELECT staff, seconds, completed_at::DATE AS day FROM ({DATED_CHECKOUTS_SQL}))
SELECT staff, work_date, seconds
FROM (SELECT DISTINCT staff, day AS work_date FROM dated) JOIN dated USING (staff)
WHERE day BETWEEN work_date - 6 AND work_date
"""

ROLLING_WEEK_SPEED_SQL = f"""
SELECT staff, work_date, txns, avg_seconds, pct_within_target, speed_tier
FROM ({speed_sql(_TRAILING_WEEKS, "staff, work_date")})
"""

TIER_TRANSITIONS_SQL = f"""
WITH tiers AS (
  {speed_sql(DATED_CHECKOUTS_SQL, "staff, date_trunc('week', completed_at)::DATE AS week_start")}
)
SELECT week_start, coalesce(was.speed_tier, 'Absent') AS from_tier,
       coalesce(tiers.speed_tier, 'Absent') AS to_tier, count(*) AS staff_count
FROM tiers
FULL JOIN (SELECT staff, speed_tier, week_start + 7 AS week_start FROM tiers) was
  USING (staff, week_start)
WHERE week_start IN (SELECT week_start FROM tiers)
GROUP BY ALL
"""

DURATION_PERCENTILES_SQL = f"""
SELECT staff, count(seconds) AS timed_txns, quantile_cont(seconds, 0.5) AS p50,
       quantile_cont(seconds, 0.9) AS p90, quantile_cont(seconds, 0.99) AS p99
FROM ({COUNTED_CHECKOUTS_SQL}) GROUP BY staff
"""

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT store_id, isodow(completed_at)::INTEGER AS day_of_week, hour_of_day, count(*) AS txns,
       count(DISTINCT completed_at::DATE) AS open_days,
       count(DISTINCT (completed_at::DATE, staff)) AS staff_hours,
       txns / staff_hours AS txns_per_staff_hour,
       avg(seconds) AS avg_seconds, count(*) FILTER (seconds <= 90) AS within_target
FROM ({DATED_CHECKOUTS_SQL}) GROUP BY store_id, day_of_week, hour_of_day
"""

BUSIEST_HOURS_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS txns, start_hour::INTEGER AS start_hour,
       count(*) FILTER ((hour_of_day - start_hour + 24) % 24 < 5) AS best_txns,
       count(*) FILTER (hour_of_day BETWEEN 15 AND 19) AS default_txns
FROM (
  SELECT store_id, hour_of_day, unnest(range(24)) AS start_hour
  FROM ({CLEAN_CHECKOUTS_SQL}) WHERE completed_at IS NOT NULL
) GROUP BY store_id, start_hour
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY best_txns DESC, start_hour) = 1
"""

CHANNEL_SPEED_TOTALS_SQL = f"""
SELECT ['type_source', 'type', 'source', 'all'][grouping(order_type, order_source) + 1] AS grain,
       order_type, order_source, count(*) AS txns, avg(seconds) AS avg_seconds,
       count(*) FILTER (seconds <= 90) AS within_target
FROM ({CLEAN_CHECKOUTS_SQL}) GROUP BY CUBE (order_type, order_source) HAVING count(*) > 0
"""

STORE_LEAGUE_TABLE_SQL = f"""
SELECT store_id, count(*) AS staff_count,
       count(*) FILTER (speed_tier = 'Green') AS green_staff,
       count(*) FILTER (speed_tier = 'Red') AS red_staff,
       sum(txns)::BIGINT AS txns, sum(acquisitions)::BIGINT AS acquisitions,
       sum(acquisitions) / sum(txns) AS signup_rate,
       rank() OVER (ORDER BY sum(acquisitions) / sum(txns) DESC) AS signup_rank,
       first(staff ORDER BY per_100 DESC, txns DESC, staff) FILTER (txns >= 30) AS top_staff
FROM ({STORE_REPORTS_SQL}) WHERE report = 'overall' GROUP BY store_id
"""

_SETTINGS = """
SELECT *, unnest([10, 30, 100]) AS min_txns
FROM (SELECT unnest([60, 75, 90, 105, 120]) AS target_seconds)
"""
_UNDER_EACH_SETTING = f"""
SELECT *, unnest([10, 30, 100]) AS min_txns
FROM (SELECT staff, seconds, unnest([60, 75, 90, 105, 120]) AS target_seconds
      FROM ({COUNTED_CHECKOUTS_SQL}))
"""
_SPEED_PER_SETTING = speed_sql(
    _UNDER_EACH_SETTING, "staff, target_seconds, min_txns", "target_seconds", "min_txns"
)

SETTINGS_SWEEP_SQL = f"""
WITH rated AS (
  SELECT *, round_even(coalesce(acquisitions, 0) / txns * 100 * 1000, 0) / 1000 AS per_100
  FROM ({_SPEED_PER_SETTING}) LEFT JOIN ({ACQUISITIONS_BY_STAFF_SQL}) USING (staff)
), cuts AS (
  SELECT target_seconds, min_txns,
         coalesce(quantile_cont(per_100, 0.25) FILTER (txns >= min_txns), 0) AS p25,
         coalesce(quantile_cont(per_100, 0.75) FILTER (txns >= min_txns), 0) AS p75
  FROM ({_SETTINGS}) LEFT JOIN rated USING (target_seconds, min_txns) GROUP BY ALL
)
SELECT target_seconds, min_txns, p25, p75,
       count(*) FILTER (speed_tier = 'Gray') AS gray_staff,
       count(*) FILTER (speed_tier = 'Green') AS green_staff,
       count(*) FILTER (speed_tier = 'Yellow') AS yellow_staff,
       count(*) FILTER (speed_tier = 'Red') AS red_staff,
       count(*) FILTER (per_100 >= p75 - 1e-9) AS high_staff,
       count(*) FILTER (per_100 < p75 - 1e-9 AND per_100 >= p25 - 1e-9) AS mid_staff,
       count(*) FILTER (per_100 < p25 - 1e-9) AS low_staff
FROM cuts LEFT JOIN rated USING (target_seconds, min_txns) GROUP BY ALL
"""

SIGNUP_TIME_COST_SQL = f"""
WITH used AS (
  SELECT staff, seconds, EXISTS (
    FROM ({CLEAN_FEE_LINES_SQL}) fees
    WHERE is_programme AND fees.store_id = sales.store_id AND fees.receipt_id = sales.receipt_id
  ) AS signed_up
  FROM ({COUNTED_CHECKOUTS_SQL}) sales WHERE receipt_id IS NOT NULL AND seconds BETWEEN 1 AND 1800
), people AS (
  SELECT staff, count(*) FILTER (signed_up) AS signup_txns,
         count(*) FILTER (NOT signed_up) AS other_txns,
         avg(seconds) FILTER (signed_up) AS signup_avg_seconds,
         avg(seconds) FILTER (NOT signed_up) AS other_avg_seconds, sum(seconds) AS total,
         signup_txns * other_txns / count(*) AS weight
  FROM used GROUP BY staff
), costed AS (
  SELECT *, coalesce(sum(weight * (signup_avg_seconds - other_avg_seconds)) OVER ()
                     / nullif(sum(weight) OVER (), 0), 0) AS cost_seconds
  FROM people
)
SELECT * EXCLUDE (total, weight),
       (total - cost_seconds * signup_txns) / (signup_txns + other_txns) AS net_avg_seconds
FROM costed
"""
