"""Parse raw string columns into typed checkouts and fee lines.

No rows are dropped and other columns pass through. `unknown_staff` is the placeholder for missing
staff names, and `time_formats` lists additional timestamp formats to accept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from tillscore.functions.cells import (
    UNKNOWN_STAFF,
    to_number,
    to_staff,
    to_text,
    to_wall_clock,
)
from tillscore.functions.channels import (
    ORDER_COLUMNS,
    PROGRAMME_NAME,
    contains_ignore_case,
)
from tillscore.functions.clock import to_seconds


def parse_checkouts(
    raw_df: DataFrame,
    unknown_staff: str = UNKNOWN_STAFF,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Derive staff, minutes, seconds, completed_at and hour_of_day, and null out missing labels."""
    return (
        raw_df.withColumns(
            {
                **{name: to_text(col(name)) for name in ("receipt_id", *ORDER_COLUMNS)},
                "staff": to_staff(col("transaction_by"), unknown_staff),
                "minutes": to_number(col("transaction_time")),
                "completed_at": to_wall_clock(
                    col("transaction_completed"), time_formats
                ),
            }
        )
        .withColumns(
            {"seconds": to_seconds(col("minutes")), "hour_of_day": hour("completed_at")}
        )
        .drop("transaction_by", "transaction_time", "transaction_completed")
    )


def parse_fee_lines(
    raw_df: DataFrame,
    unknown_staff: str = UNKNOWN_STAFF,
    time_formats: Sequence[str] = (),
    programme: str = PROGRAMME_NAME,
) -> DataFrame:
    """Derive fee_name, fee_at, a numeric cash_value, and is_programme for loyalty sign-ups."""
    return raw_df.withColumns(
        {
            "receipt_id": to_text(col("receipt_id")),
            "fee_name": to_text(col("fee_donation_name")),
            "fee_at": to_wall_clock(col("transaction_date"), time_formats),
            "cash_value": to_number(col("cash_value")),
            "staff": to_staff(col("staff"), unknown_staff),
            "is_programme": contains_ignore_case(col("fee_donation_name"), programme),
        }
    ).drop("fee_donation_name", "transaction_date")
