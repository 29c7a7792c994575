"""DuckDB reference query for the only model expressible in SQL, used to verify it in tests."""

from tillscore.plans.queries_sql import DATED_CHECKOUTS_SQL

SPEED_TRENDS_SQL = f"""
SELECT staff, count(*) AS timed_txns, regr_slope(seconds, weeks) AS seconds_per_week,
       regr_intercept(seconds, weeks) AS latest_seconds
FROM (
  SELECT *, epoch(completed_at - max(completed_at) OVER (PARTITION BY staff)) / 604800 AS weeks
  FROM ({DATED_CHECKOUTS_SQL}) WHERE seconds BETWEEN 1 AND 1800
) GROUP BY staff HAVING count(*) >= 30 AND count(DISTINCT completed_at::DATE) >= 3
"""
