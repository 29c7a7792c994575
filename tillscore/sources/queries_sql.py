"""DuckDB SQL equivalents of the typed views, used as reference queries in tests."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def text_sql(cell: str) -> str:
    """Return SQL that converts missing-value markers in a cell to null."""
    return f"CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'NULL') THEN {cell} END"


def number_sql(cell: str) -> str:
    """Return SQL that parses a cell as a finite decimal number, or null if it is invalid."""
    number = f"TRY_CAST(trim({cell}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({cell}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def time_sql(cell: str) -> str:
    """Return SQL that parses a cell as a timestamp in any of the three supported formats."""
    formats = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %I:%M:%S %p']"
    return f"try_strptime(trim({cell}, ' '), {formats})"


def name_key_sql(name: str) -> str:
    """Return SQL that normalises a name for use as a join key."""
    trim_pattern = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
    trimmed = f"regexp_replace(coalesce({name}, ''), '{trim_pattern}', '', 'g')"
    cleaned = (
        rf"regexp_replace(lower({trimmed}), '[^\p{{L}}\p{{N}}_{WHITE_SPACE}]', '', 'g')"
    )
    return f"regexp_replace({cleaned}, '[{WHITE_SPACE}]+', ' ', 'g')"


CLEAN_CHECKOUTS_SQL = f"""
SELECT {text_sql("receipt_id")} AS receipt_id,
       store_id,
       coalesce({text_sql("transaction_by")}, 'nan') AS staff,
       {number_sql("transaction_time")} AS minutes,
       minutes * 60 AS seconds,
       {time_sql("transaction_completed")} AS completed_at,
       hour(completed_at)::INTEGER AS hour_of_day,
       {text_sql("order_type")} AS order_type,
       {text_sql("order_source")} AS order_source,
       {text_sql("order_method")} AS order_method,
       arrived_at
FROM checkouts
"""

CLEAN_FEE_LINES_SQL = f"""
SELECT {text_sql("receipt_id")} AS receipt_id,
       store_id,
       {text_sql("fee_donation_name")} AS fee_name,
       {time_sql("transaction_date")} AS fee_at,
       {number_sql("cash_value")} AS cash_value,
       coalesce({text_sql("staff")}, 'nan') AS staff,
       coalesce(fee_donation_name ILIKE '%frequent flyer%', false) AS is_programme,
       source_file,
       arrived_at
FROM fee_lines
"""

EXCLUSION_ENTRIES_SQL = f"""
WITH lists AS (
  SELECT file_id, CASE WHEN json_valid(file_body) THEN file_body ELSE '{{}}' END AS body
  FROM exclusion_files
), entries AS (
  SELECT file_id, json_extract_string(body, '$.former_staff[*]') AS names
  FROM lists
  WHERE list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.former_staff[*]'))
), numbered AS (
  SELECT file_id, generate_subscripts(names, 1) AS entry_no, unnest(names) AS staff_name
  FROM entries
)
SELECT *, {name_key_sql("staff_name")} AS name_key FROM numbered
"""
