"""DuckDB reference queries for each streaming job's expected result after processing all input."""

from tillscore.insights.queries_sql import build_shifts_sql
from tillscore.plans.queries_sql import IS_IN_STORE
from tillscore.sources.queries_sql import CLEAN_CHECKOUTS_SQL, CLEAN_FEE_LINES_SQL

SIGNUP_FEED_SQL = f"""
SELECT DISTINCT staff, receipt_id
FROM ({CLEAN_FEE_LINES_SQL}) WHERE is_programme AND receipt_id IS NOT NULL
"""

SLOWDOWN_ALERTS_SQL = f"""
SELECT store_id, window_start, count(*) AS txns,
       count(*) FILTER (seconds <= 90) AS within_target, avg(seconds) AS avg_seconds
FROM (
  SELECT store_id, seconds, time_bucket(INTERVAL 30 MINUTE, completed_at) AS half_hour,
         unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start
  FROM ({CLEAN_CHECKOUTS_SQL}) WHERE completed_at IS NOT NULL AND {IS_IN_STORE}
) GROUP BY store_id, window_start
HAVING txns >= 10 AND within_target < txns / 2 AND avg_seconds > 120 + 1e-9
"""

SHIFTS_SQL = build_shifts_sql(CLEAN_CHECKOUTS_SQL)

SIGNUP_MATCHES_SQL = f"""
SELECT DISTINCT store_id, receipt_id, fee.staff AS fee_staff, fee_at,
       sale.staff AS checkout_staff, completed_at, seconds
FROM ({CLEAN_FEE_LINES_SQL}) fee JOIN ({CLEAN_CHECKOUTS_SQL}) sale USING (store_id, receipt_id)
WHERE is_programme AND abs(epoch(fee_at) - epoch(completed_at)) <= 3600
"""

LATE_ARRIVALS_SQL = f"""
SELECT store_id, completed_at::DATE AS work_date, count(*) AS txns,
       count(*) FILTER (arrived_at > completed_at + INTERVAL 48 HOUR) AS late_txns,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM ({CLEAN_CHECKOUTS_SQL}) WHERE completed_at IS NOT NULL GROUP BY ALL
"""
