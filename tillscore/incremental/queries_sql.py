"""Non-incremental DuckDB reference queries that the tests compare with the backfilled tables."""

from tillscore.plans.queries_sql import (
    COUNTED_CHECKOUTS_SQL,
    IS_DELIVERY,
    IS_IN_STORE,
    IS_NON_STOP,
    speed_sql,
)
from tillscore.sources.queries_sql import CLEAN_CHECKOUTS_SQL, CLEAN_FEE_LINES_SQL

FEE_LEDGER_SQL = f"""
SELECT store_id, receipt_id, source_file, arrived_at, count(*) AS line_count,
       round(coalesce(sum(cash_value), 0), 6) AS cash_total,
       round(coalesce(sum(cash_value) FILTER (is_programme), 0), 6) AS programme_total
FROM ({CLEAN_FEE_LINES_SQL}) WHERE receipt_id IS NOT NULL
GROUP BY store_id, receipt_id, source_file, arrived_at
QUALIFY 1 = rank() OVER (
  PARTITION BY store_id, receipt_id ORDER BY arrived_at DESC, source_file DESC)
"""

DAILY_TOTALS_SQL = f"""
SELECT completed_at::DATE AS work_date, staff, {IS_IN_STORE} AS is_in_store,
       coalesce(hour_of_day BETWEEN 15 AND 19, false) AS is_peak,
       count(*) AS txns, count(seconds) AS timed_txns,
       count(*) FILTER (seconds <= 90) AS within_target,
       round(coalesce(sum(seconds), 0), 4) AS total_seconds
FROM ({CLEAN_CHECKOUTS_SQL}) WHERE NOT {IS_DELIVERY} AND NOT {IS_NON_STOP} GROUP BY ALL
"""

_ARRIVED_BY_EACH_DATE = f"""
WITH landed AS (SELECT staff, seconds, arrived_at::DATE AS day FROM ({COUNTED_CHECKOUTS_SQL}))
SELECT staff, valid_from, seconds
FROM (SELECT DISTINCT staff, day AS valid_from FROM landed) JOIN landed USING (staff)
WHERE day <= valid_from
"""

SPEED_TIER_HISTORY_SQL = f"""
SELECT staff, valid_from,
       lead(valid_from) OVER (PARTITION BY staff ORDER BY valid_from) AS valid_to,
       speed_tier, txns AS txns_at_start
FROM (
  SELECT * FROM ({speed_sql(_ARRIVED_BY_EACH_DATE, "staff, valid_from")})
  QUALIFY speed_tier IS DISTINCT FROM lag(speed_tier) OVER (PARTITION BY staff ORDER BY valid_from)
)
"""
