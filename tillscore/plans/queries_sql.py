"""Reference implementations of the reports in DuckDB SQL, used by the tests to verify results."""

from tillscore.sources.queries_sql import (
    CLEAN_CHECKOUTS_SQL,
    CLEAN_FEE_LINES_SQL,
    WHITE_SPACE,
    name_key_sql,
)

IS_DELIVERY = "coalesce(order_type ILIKE '%delivery%', false)"
IS_IN_STORE = "coalesce(order_type ILIKE '%in-store%', false)"
IS_NON_STOP = "({})".format(
    " OR ".join(
        f"regexp_matches(coalesce({column}, ''), '(?i)non[{WHITE_SPACE}]*stop')"
        for column in ("order_type", "order_source", "order_method")
    )
)
PASSES_CHANNEL_RULES = f"""(
  NOT {IS_DELIVERY} AND NOT {IS_NON_STOP} AND ({IS_IN_STORE} OR NOT EXISTS (
    SELECT 1 FROM checkouts WHERE {IS_IN_STORE} AND NOT {IS_DELIVERY} AND NOT {IS_NON_STOP}))
)"""
IS_FORMER = f"({name_key_sql('staff')} IN (SELECT {name_key_sql('staff_name')} FROM former_staff))"

RECOMMENDATION = """CASE speed_tier
  WHEN 'Green' THEN if(acq_tier = 'High', 'mentor', 'raise_enrolment')
  WHEN 'Yellow' THEN if(acq_tier = 'High', 'trim_time', 'improve_both')
  WHEN 'Red' THEN if(acq_tier = 'High', 'speed_training', 'improvement_plan')
  ELSE 'insufficient_data' END"""
COLOUR = """CASE speed_tier
  WHEN 'Green' THEN if(acq_tier = 'High', '#d5f5e3', '#e8f8f5')
  WHEN 'Yellow' THEN if(acq_tier = 'High', '#fcf3cf', '#fef5e7')
  WHEN 'Red' THEN '#f5b7b1'
  ELSE '#eceff1' END"""
SHEET_ORDER = "speed_tier, per_100 DESC, staff"
REPORT = (
    "staff, txns, avg_mmss, pct_within_target, speed_tier, "
    "acquisitions, per_100, conversion, acq_tier, recommendation"
)

COUNTED_CHECKOUTS_SQL = f"""
SELECT * EXCLUDE (minutes) FROM ({CLEAN_CHECKOUTS_SQL})
WHERE {PASSES_CHANNEL_RULES} AND NOT {IS_FORMER}
"""


def speed_sql(
    rows: str, keys: str = "staff", target_seconds: str = "90", min_txns: str = "30"
) -> str:
    """Return SQL that computes speed metrics for the checkouts in `rows`, grouped by `keys`."""
    return f"""
    SELECT *,
           if(abs(mean - round(mean)) <= 1e-9, round(mean), mean) AS avg_seconds,
           floor(avg_seconds / 60)::BIGINT AS whole_minutes,
           coalesce(printf('%d:%02d', whole_minutes,
                           floor(avg_seconds)::BIGINT - whole_minutes * 60), '') AS avg_mmss,
           within_target / txns * 100 AS share,
           round_even(share * 10, 0) / 10 AS pct_within_target,
           CASE WHEN txns < {min_txns} THEN 'Gray'
                WHEN avg_seconds <= 90 OR share >= 70 THEN 'Green'
                WHEN avg_seconds <= 120 OR share >= 50 THEN 'Yellow'
                ELSE 'Red' END AS speed_tier
    FROM (
      SELECT {keys}, count(*) AS txns, count(seconds) AS timed_txns, avg(seconds) AS mean,
             count(*) FILTER (seconds <= {target_seconds}) AS within_target,
             coalesce(sum(seconds), 0) AS total_seconds
      FROM ({rows}) GROUP BY ALL
    )"""


def scored_sql(
    checkouts: str = COUNTED_CHECKOUTS_SQL,
    fees: str = CLEAN_FEE_LINES_SQL,
    scope: tuple[str, str] = ("0", "0"),
    daypart: str = "CASE WHEN hour(seen_at) BETWEEN 15 AND 19 THEN 'peak' END",
    daypart_fees: str = "true",
) -> str:
    """Return SQL for the overall and daypart reports.

    `scope` holds the grouping expressions for `checkouts` and `fees`, in that order.
    """
    per_report_sql = f"""
      SELECT *, 'overall' AS report FROM sales
      UNION ALL SELECT *, {daypart} FROM sales WHERE {daypart} IS NOT NULL"""
    return f"""
    WITH sales AS (SELECT *, {scope[0]} AS scope, completed_at AS seen_at FROM ({checkouts})),
    fees AS (SELECT *, {scope[1]} AS scope, fee_at AS seen_at FROM ({fees})),
    signups AS (
      SELECT scope, staff, 'overall' AS report, count(DISTINCT receipt_id) AS receipts
      FROM fees WHERE is_programme GROUP BY ALL
      UNION ALL
      SELECT scope, staff, {daypart}, count(DISTINCT receipt_id)
      FROM fees SEMI JOIN (FROM fees WHERE is_programme) USING (scope, staff)
      WHERE {daypart_fees} GROUP BY ALL
    ), rated AS (
      SELECT *, coalesce(receipts, 0) AS acquisitions,
             round_even(acquisitions / txns * 100 * 1000, 0) / 1000 AS per_100,
             round_even(acquisitions / txns * 10000, 0) / 10000 AS conversion
      FROM ({speed_sql(per_report_sql, "scope, report, staff")})
      LEFT JOIN signups USING (scope, staff, report)
    ), cuts AS (
      SELECT scope, quantile_cont(per_100, 0.25) AS low, quantile_cont(per_100, 0.75) AS high
      FROM rated WHERE report = 'overall' AND txns >= 30 GROUP BY scope
    )
    SELECT *, coalesce(low, 0) AS p25, coalesce(high, 0) AS p75,
           CASE WHEN per_100 >= p75 - 1e-9 THEN 'High'
                WHEN per_100 < p25 - 1e-9 THEN 'Low' ELSE 'Mid' END AS acq_tier,
           {RECOMMENDATION} AS recommendation
    FROM rated LEFT JOIN cuts USING (scope)"""


def sheet_sql(scorecard_sql: str) -> str:
    """Return SQL that formats a scorecard as a one-sheet."""
    return f"""
    SELECT row_number() OVER (ORDER BY {SHEET_ORDER}) AS sheet_row, staff, txns, avg_mmss,
           printf('%.1f%%', pct_within_target) AS pct_text, speed_tier, acquisitions,
           printf('%.3f', per_100) AS per_100_text,
           printf('%.2f%%', conversion * 100) AS conversion_text,
           acq_tier, recommendation, {COLOUR} AS colour
    FROM ({scorecard_sql})"""


SCORED_SQL = scored_sql()

STAFF_NAME_KEYS_SQL = f"""
SELECT staff, {name_key_sql("staff")} AS name_key, {IS_FORMER} AS is_former
FROM (SELECT staff FROM ({CLEAN_CHECKOUTS_SQL}) UNION SELECT staff FROM ({CLEAN_FEE_LINES_SQL}))
"""

SPEED_BY_STAFF_SQL = f"""
SELECT staff, txns, avg_seconds, avg_mmss, pct_within_target, speed_tier
FROM ({speed_sql(COUNTED_CHECKOUTS_SQL)})
"""

SIGNUPS_OF_EVERYONE_SQL = f"""
SELECT staff, count(DISTINCT receipt_id) AS acquisitions, coalesce(sum(cash_value), 0) AS fee_total,
       min(fee_at) AS first_at, max(fee_at) AS last_at
FROM ({CLEAN_FEE_LINES_SQL}) WHERE is_programme GROUP BY staff
"""

ACQUISITIONS_BY_STAFF_SQL = (
    f"SELECT * FROM ({SIGNUPS_OF_EVERYONE_SQL}) WHERE NOT {IS_FORMER}"
)

OVERALL_SCORECARD_SQL = f"SELECT {REPORT} FROM ({SCORED_SQL}) WHERE report = 'overall'"

PEAK_SCORECARD_SQL = f"SELECT {REPORT} FROM ({SCORED_SQL}) WHERE report = 'peak'"

THRESHOLDS_SQL = f"""
SELECT coalesce(quantile_cont(per_100, 0.25), 0) AS p25,
       coalesce(quantile_cont(per_100, 0.75), 0) AS p75
FROM ({OVERALL_SCORECARD_SQL}) WHERE txns >= 30
"""

ONE_SHEET_OVERALL_SQL = sheet_sql(OVERALL_SCORECARD_SQL)

ONE_SHEET_PEAK_SQL = sheet_sql(PEAK_SCORECARD_SQL)

PUBLISH_REPORTS_SQL = f"""
SELECT report AS dataset, {REPORT} FROM ({SCORED_SQL})
UNION ALL BY NAME
SELECT 'thresholds' AS dataset, '' AS staff, p25, p75 FROM ({THRESHOLDS_SQL})
"""

_COUNTED_WITH_EARLIER_LIST = f"""
SELECT * FROM ({CLEAN_CHECKOUTS_SQL})
WHERE {PASSES_CHANNEL_RULES} AND {name_key_sql("staff")} NOT IN (
  SELECT {name_key_sql("staff_name")} FROM former_staff WHERE arrived_at < DATE '2024-03-04')
"""

REFRESH_ON_EXCLUSION_CHANGE_SQL = f"""
SELECT staff,
       CASE WHEN later.staff IS NULL THEN 'removed'
            WHEN later.acq_tier <> earlier.acq_tier THEN 'retiered'
            ELSE 'unchanged' END AS outcome,
       earlier.acq_tier AS old_acq_tier, later.acq_tier AS new_acq_tier,
       earlier.recommendation AS old_recommendation, later.recommendation AS new_recommendation
FROM ({scored_sql(_COUNTED_WITH_EARLIER_LIST)}) earlier
LEFT JOIN ({OVERALL_SCORECARD_SQL}) later USING (staff)
WHERE earlier.report = 'overall'
"""

_COUNTED_PER_STORE = f"""
SELECT * FROM (
  SELECT * FROM ({CLEAN_CHECKOUTS_SQL}) WHERE NOT {IS_DELIVERY} AND NOT {IS_NON_STOP}
  QUALIFY {IS_IN_STORE} OR NOT bool_or({IS_IN_STORE}) OVER (PARTITION BY store_id)
) WHERE NOT {IS_FORMER}
"""

STORE_REPORTS_SQL = f"""
SELECT scope AS store_id, report, {REPORT}, p25, p75
FROM ({scored_sql(_COUNTED_PER_STORE, scope=("store_id", "store_id"))})
"""

DATED_CHECKOUTS_SQL = (
    f"SELECT * FROM ({COUNTED_CHECKOUTS_SQL}) WHERE completed_at IS NOT NULL"
)

_WEEKS = ("date_trunc('week', completed_at)::DATE", "date_trunc('week', fee_at)::DATE")

WEEKLY_SCORECARDS_SQL = f"""
SELECT scope AS week_start, {REPORT}
FROM ({scored_sql(DATED_CHECKOUTS_SQL, scope=_WEEKS)}) WHERE report = 'overall'
"""

_DAYPART = """CASE WHEN hour(seen_at) BETWEEN 5 AND 11 THEN 'morning'
  WHEN hour(seen_at) BETWEEN 12 AND 14 THEN 'midday'
  WHEN hour(seen_at) BETWEEN 15 AND 19 THEN 'peak'
  WHEN seen_at IS NOT NULL THEN 'late' END"""

DAYPART_SCORECARDS_SQL = f"""
SELECT report AS daypart, {REPORT} FROM ({scored_sql(daypart=_DAYPART)}) WHERE report <> 'overall'
"""

PEAK_SCORECARD_PROGRAMME_ONLY_SQL = f"""
SELECT strict.*, usual.acquisitions - strict.acquisitions AS other_receipts
FROM (SELECT {REPORT} FROM ({scored_sql(daypart_fees="is_programme")}) WHERE report = 'peak') strict
JOIN ({PEAK_SCORECARD_SQL}) usual USING (staff)
"""

REPORTS_WITHOUT_FEES_SQL = f"""
SELECT report, {REPORT}, p25, p75 FROM ({scored_sql(fees=f"{CLEAN_FEE_LINES_SQL} WHERE false")})
"""

SCORECARD_WITHOUT_FEES_SQL = f"""
SELECT {REPORT} FROM ({REPORTS_WITHOUT_FEES_SQL}) WHERE report = 'overall'
"""

SCORECARD_WITH_FORMER_STAFF_SQL = f"""
SELECT report, {REPORT}, p25, p75
FROM ({scored_sql(f"SELECT * FROM ({CLEAN_CHECKOUTS_SQL}) WHERE {PASSES_CHANNEL_RULES}")})
"""

_BY_KEY = f"SELECT * REPLACE ({name_key_sql('staff')} AS staff) FROM"
_SCORED_BY_KEY = scored_sql(
    f"{_BY_KEY} ({COUNTED_CHECKOUTS_SQL})", f"{_BY_KEY} ({CLEAN_FEE_LINES_SQL})"
)

SCORECARD_MERGED_NAMES_SQL = f"""
SELECT {REPORT}, spellings
FROM ({_SCORED_BY_KEY})
JOIN (
  SELECT {name_key_sql("staff")} AS name_key, count(DISTINCT staff) AS spellings
  FROM ({COUNTED_CHECKOUTS_SQL}) GROUP BY ALL
) ON staff = name_key
WHERE report = 'overall'
"""

_DELIVERED_ONCE = f"""
WITH lines AS (SELECT * EXCLUDE (arrived_at) FROM ({COUNTED_CHECKOUTS_SQL}))
SELECT DISTINCT * FROM lines WHERE receipt_id IS NOT NULL
UNION ALL SELECT * FROM lines WHERE receipt_id IS NULL
"""

SCORECARD_WITHOUT_REPEATS_SQL = f"""
SELECT once.*, usual.txns - once.txns AS repeats_removed
FROM (SELECT {REPORT} FROM ({scored_sql(_DELIVERED_ONCE)}) WHERE report = 'overall') once
JOIN ({SPEED_BY_STAFF_SQL}) usual USING (staff)
"""
