"""Brute-force DuckDB SQL reference implementations of the audits, used as test oracles."""

from tillscore.plans.queries_sql import (
    ACQUISITIONS_BY_STAFF_SQL,
    COUNTED_CHECKOUTS_SQL,
    IS_DELIVERY,
    IS_FORMER,
    IS_NON_STOP,
    PASSES_CHANNEL_RULES,
    SPEED_BY_STAFF_SQL,
)
from tillscore.sources.queries_sql import (
    CLEAN_CHECKOUTS_SQL,
    CLEAN_FEE_LINES_SQL,
    name_key_sql,
    number_sql,
    text_sql,
    time_sql,
)

VALIDATE_EXPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, store_id, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({text_sql(column)}) AS missing_cells,
           count({text_sql(column)}) - count({parse(column)}) AS unreadable_cells
    FROM {table} GROUP BY store_id"""
    for table, column, parse in (
        ("checkouts", "transaction_by", text_sql),
        ("checkouts", "transaction_time", number_sql),
        ("checkouts", "transaction_completed", time_sql),
        ("checkouts", "order_type", text_sql),
        ("fee_lines", "receipt_id", text_sql),
        ("fee_lines", "fee_donation_name", text_sql),
        ("fee_lines", "transaction_date", time_sql),
        ("fee_lines", "cash_value", number_sql),
        ("fee_lines", "staff", text_sql),
    )
)

FILTER_FUNNEL_SQL = f"""
SELECT store_id, outcome, count(*) AS txns,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM (
  SELECT store_id,
         CASE WHEN {IS_DELIVERY} THEN 'delivery'
              WHEN {IS_NON_STOP} THEN 'non_stop'
              WHEN NOT {PASSES_CHANNEL_RULES} THEN 'not_in_store'
              WHEN {IS_FORMER} THEN 'former_staff'
              WHEN completed_at IS NULL THEN 'no_time'
              WHEN hour_of_day BETWEEN 15 AND 19 THEN 'peak'
              ELSE 'off_peak' END AS outcome
  FROM ({CLEAN_CHECKOUTS_SQL})
) GROUP BY store_id, outcome
"""

MISSING_EXPORT_DAYS_SQL = f"""
WITH missing AS (
  SELECT store_id, fee_at::DATE AS day, count(*) AS lines
  FROM ({CLEAN_FEE_LINES_SQL}) fee
  WHERE fee_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({CLEAN_CHECKOUTS_SQL}) sale
    WHERE sale.store_id = fee.store_id AND completed_at::DATE = fee_at::DATE)
  GROUP BY ALL
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS day_count,
       sum(lines)::BIGINT AS fee_rows
FROM (
  SELECT *, day - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INTEGER AS run
  FROM missing
) GROUP BY store_id, run
"""

FEE_EXPORT_OVERLAP_SQL = f"""
WITH lines AS (
  SELECT *, count(*) OVER (PARTITION BY store_id, source_file) AS size
  FROM (
    SELECT DISTINCT store_id, source_file, receipt_id, fee_name, fee_at
    FROM ({CLEAN_FEE_LINES_SQL}) WHERE receipt_id IS NOT NULL
  )
)
SELECT a.store_id, a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_lines,
       a.size AS lines_a, b.size AS lines_b,
       count(*) = a.size AND count(*) = b.size AS same_content
FROM lines a JOIN lines b
  ON a.store_id = b.store_id AND a.receipt_id = b.receipt_id AND a.source_file < b.source_file
 AND a.fee_name IS NOT DISTINCT FROM b.fee_name AND a.fee_at IS NOT DISTINCT FROM b.fee_at
GROUP BY a.store_id, file_a, file_b, a.size, b.size
"""

EXCLUSION_LIST_AUDIT_SQL = f"""
WITH listed AS (
  SELECT {name_key_sql("staff_name")} AS name_key, count(*) AS entries,
         min(arrived_at) AS first_listed_at
  FROM former_staff GROUP BY ALL
), seen AS (
  SELECT staff, 'checkout' AS kind, completed_at FROM ({CLEAN_CHECKOUTS_SQL})
  UNION ALL SELECT staff, 'fee', NULL FROM ({CLEAN_FEE_LINES_SQL})
)
SELECT name_key, entries, first_listed_at,
       count(*) FILTER (kind = 'checkout') AS checkout_rows,
       count(*) FILTER (kind = 'fee') AS fee_rows,
       count(DISTINCT staff) AS spellings,
       count(*) FILTER (completed_at > first_listed_at) AS used_after_listing
FROM listed LEFT JOIN seen ON name_key = {name_key_sql("staff")}
GROUP BY ALL
"""

UNCREDITED_SIGNUPS_SQL = f"""
WITH scored AS (SELECT *, {name_key_sql("staff")} AS name_key FROM ({SPEED_BY_STAFF_SQL})),
suggestions AS (
  SELECT name_key, first(staff ORDER BY txns DESC, staff) AS suggested_staff
  FROM scored GROUP BY name_key
)
SELECT staff, acquisitions,
       CASE WHEN suggested_staff IS NOT NULL THEN 'spelling'
            WHEN staff IN (SELECT staff FROM ({CLEAN_CHECKOUTS_SQL})) THEN 'filtered_out'
            ELSE 'no_checkouts' END AS cause,
       suggested_staff
FROM ({ACQUISITIONS_BY_STAFF_SQL}) LEFT JOIN suggestions ON name_key = {name_key_sql("staff")}
WHERE staff NOT IN (SELECT staff FROM scored)
"""

SIGNUP_RECONCILIATION_SQL = f"""
SELECT store_id, receipt_id, fee.staff,
       CASE WHEN bool_or(sale.staff = fee.staff AND is_counted) THEN 'confirmed'
            WHEN bool_or(sale.staff = fee.staff) THEN 'not_counted'
            WHEN count(sale.staff) > 0 THEN 'other_staff'
            ELSE 'no_checkout' END AS status,
       CASE WHEN status = 'other_staff' THEN min(sale.staff) END AS checkout_staff
FROM ({CLEAN_FEE_LINES_SQL}) fee
LEFT JOIN (
  SELECT *, {PASSES_CHANNEL_RULES} AND NOT {IS_FORMER} AS is_counted FROM ({CLEAN_CHECKOUTS_SQL})
) sale USING (store_id, receipt_id)
WHERE is_programme AND receipt_id IS NOT NULL
GROUP BY store_id, receipt_id, fee.staff
"""

OVERLAPPING_CHECKOUTS_SQL = f"""
WITH spans AS (
  SELECT DISTINCT store_id, staff, epoch(completed_at) - round(seconds) AS opens,
         epoch(completed_at) AS closes
  FROM ({CLEAN_CHECKOUTS_SQL}) WHERE completed_at IS NOT NULL AND seconds BETWEEN 1 AND 1800
), met AS (
  SELECT a.*, count(*) - 1 AS others, count(*) FILTER (b.opens <= a.opens) AS open_at_start
  FROM spans a JOIN spans b
    ON a.store_id = b.store_id AND a.staff = b.staff AND b.opens < a.closes AND a.opens < b.closes
  GROUP BY ALL
)
SELECT store_id, staff, count(*) AS spans, count(*) FILTER (others > 0) AS overlapping_spans,
       max(open_at_start) AS max_open
FROM met GROUP BY ALL
"""

DURATION_OUTLIERS_SQL = f"""
WITH timed AS (SELECT staff, seconds FROM ({COUNTED_CHECKOUTS_SQL}) WHERE seconds IS NOT NULL),
fences AS (
  SELECT staff, quantile_cont(seconds, 0.75) AS q3,
         q3 + 3 * (q3 - quantile_cont(seconds, 0.25)) AS upper_fence
  FROM timed GROUP BY staff HAVING count(*) >= 30
)
SELECT staff, count(*) AS timed_txns, upper_fence,
       count(*) FILTER (seconds <= 0) AS too_short,
       count(*) FILTER (seconds > 0 AND seconds - upper_fence > 1e-6) AS too_long,
       avg(seconds) AS avg_seconds,
       avg(seconds) FILTER (seconds > 0 AND seconds - upper_fence <= 1e-6) AS avg_without_outliers
FROM timed JOIN fences USING (staff) GROUP BY ALL
"""
