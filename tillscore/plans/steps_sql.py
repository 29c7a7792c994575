"""DuckDB SQL equivalents of the individual pipeline steps, used as references in tests."""

from tillscore.plans.queries_sql import (
    COLOUR,
    IS_DELIVERY,
    IS_FORMER,
    IS_NON_STOP,
    ONE_SHEET_OVERALL_SQL,
    ONE_SHEET_PEAK_SQL,
    PASSES_CHANNEL_RULES,
    REPORT,
    SCORED_SQL,
    SHEET_ORDER,
)
from tillscore.sources.queries_sql import (
    CLEAN_CHECKOUTS_SQL,
    CLEAN_FEE_LINES_SQL,
    name_key_sql,
    number_sql,
    text_sql,
    time_sql,
)

_ROW = "receipt_id, store_id, staff"
_ORDERS = f"SELECT {_ROW}, order_type, order_source, order_method FROM ({CLEAN_CHECKOUTS_SQL})"
_COUNTS = "staff, txns, timed_txns, within_target, total_seconds, acquisitions"
_OVERALL = f"({SCORED_SQL}) WHERE report = 'overall'"

PARSED_NUMBERS_SQL = f"""
SELECT store_id, transaction_time, {number_sql("transaction_time")} AS minutes FROM checkouts
"""

PARSED_TIMES_SQL = f"""
SELECT store_id, transaction_completed, {time_sql("transaction_completed")} AS completed_at
FROM checkouts
"""

PARSED_NAMES_SQL = f"""
SELECT store_id, transaction_by, coalesce({text_sql("transaction_by")}, 'nan') AS staff
FROM checkouts
"""

CHECKOUT_SECONDS_SQL = f"SELECT {_ROW}, minutes, seconds FROM ({CLEAN_CHECKOUTS_SQL})"

CHECKOUT_HOURS_SQL = (
    f"SELECT {_ROW}, completed_at, hour_of_day FROM ({CLEAN_CHECKOUTS_SQL})"
)

LISTED_NAME_KEYS_SQL = f"""
SELECT staff_name, {name_key_sql("staff_name")} AS name_key FROM former_staff
"""

CHECKOUTS_WITHOUT_DELIVERIES_SQL = f"{_ORDERS} WHERE NOT {IS_DELIVERY}"

CHECKOUTS_WITHOUT_NON_STOP_SQL = f"{_ORDERS} WHERE NOT {IS_NON_STOP}"

CHECKOUTS_AFTER_CHANNEL_RULES_SQL = f"{_ORDERS} WHERE {PASSES_CHANNEL_RULES}"

PEAK_CHECKOUTS_SQL = f"""
SELECT {_ROW}, completed_at FROM ({CLEAN_CHECKOUTS_SQL}) WHERE hour_of_day BETWEEN 15 AND 19
"""

PROGRAMME_FEE_LINES_SQL = f"""
SELECT {_ROW}, fee_name, fee_at, cash_value FROM ({CLEAN_FEE_LINES_SQL}) WHERE is_programme
"""

ROWS_OF_CURRENT_STAFF_SQL = f"""
SELECT * FROM (
  SELECT 'checkouts' AS source_table, {_ROW} FROM ({CLEAN_CHECKOUTS_SQL})
  UNION ALL SELECT 'fee_lines', {_ROW} FROM ({CLEAN_FEE_LINES_SQL})
) WHERE NOT {IS_FORMER}
"""

MEAN_TIMES_SQL = f"SELECT staff, txns, timed_txns, avg_seconds FROM {_OVERALL}"

DISPLAYED_TIMES_SQL = f"SELECT staff, avg_seconds, avg_mmss FROM {_OVERALL}"

TARGET_SHARES_SQL = f"SELECT staff, txns, within_target, share FROM {_OVERALL}"

RECEIPTS_IN_PEAK_SQL = f"""
SELECT staff, count(DISTINCT receipt_id) AS receipts
FROM ({CLEAN_FEE_LINES_SQL}) WHERE hour(fee_at) BETWEEN 15 AND 19 GROUP BY staff
"""

OVERALL_COUNTS_SQL = f"SELECT {_COUNTS} FROM {_OVERALL}"

PEAK_COUNTS_SQL = f"SELECT {_COUNTS} FROM ({SCORED_SQL}) WHERE report = 'peak'"

STAFF_WITHOUT_SIGNUPS_SQL = (
    f"SELECT staff, txns, acquisitions FROM {_OVERALL} AND acquisitions = 0"
)

SIGNUPS_PER_100_SQL = f"SELECT staff, txns, acquisitions, per_100 FROM {_OVERALL}"

CONVERSIONS_SQL = f"SELECT staff, txns, acquisitions, conversion FROM {_OVERALL}"

ROUNDED_FIGURES_SQL = f"""
SELECT staff, share, pct_within_target, acquisitions / txns AS rate, per_100, conversion
FROM {_OVERALL}
"""

THRESHOLD_POPULATION_SQL = f"SELECT staff, txns, per_100 FROM {_OVERALL} AND txns >= 30"

RATES_BESIDE_THRESHOLDS_SQL = (
    f"SELECT report, staff, per_100, p25, p75 FROM ({SCORED_SQL})"
)

SPEED_TIERS_SQL = f"SELECT staff, txns, avg_seconds, share, speed_tier FROM {_OVERALL}"

ACQUISITION_TIERS_SQL = f"SELECT staff, per_100, p25, p75, acq_tier FROM {_OVERALL}"

RECOMMENDATIONS_SQL = (
    f"SELECT staff, speed_tier, acq_tier, recommendation FROM {_OVERALL}"
)

PUBLISHED_COLUMNS_SQL = f"SELECT report, {REPORT} FROM ({SCORED_SQL})"

SHEET_POSITIONS_SQL = f"""
SELECT speed_tier, per_100, staff, row_number() OVER (ORDER BY {SHEET_ORDER}) AS sheet_row
FROM {_OVERALL}
"""

DISPLAYED_FIGURES_SQL = f"""
SELECT staff, pct_text, per_100_text, conversion_text FROM ({ONE_SHEET_OVERALL_SQL})
"""

ROW_COLOURS_SQL = (
    f"SELECT staff, speed_tier, acq_tier, {COLOUR} AS colour FROM {_OVERALL}"
)

BOTH_SHEETS_SQL = f"""
SELECT 'overall' AS report, * FROM ({ONE_SHEET_OVERALL_SQL})
UNION ALL SELECT 'peak', * FROM ({ONE_SHEET_PEAK_SQL})
"""
