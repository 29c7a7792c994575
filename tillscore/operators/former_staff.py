"""Match staff names against the former staff list.

These functions work on any DataFrame with a `staff` column. Name normalisation costs more than all
other per-checkout processing combined, so jobs either drop former staff after aggregating or join
row-level data to `former_staff_spellings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillscore.functions.names import name_key
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise


def former_staff_keys(former_staff: DataFrame) -> DataFrame:
    """Return the distinct `name_key` values derived from `staff_name`."""
    return former_staff.select(name_key(col("staff_name")).alias("name_key")).distinct()


def with_name_key(df: DataFrame) -> DataFrame:
    """Add `name_key`, the normalised join key for `staff`."""
    return df.withColumn("name_key", name_key(col("staff")))


def mark_former_staff(df: DataFrame, former_staff: DataFrame | None) -> DataFrame:
    """Add `name_key` and `is_former`, which is false for all rows if `former_staff` is None."""
    keyed_df = with_name_key(df)
    if former_staff is None:
        return keyed_df.withColumn("is_former", lit(False))
    former_keys_df = former_staff_keys(former_staff).withColumn("is_former", lit(True))
    return skew_safe_join(keyed_df, former_keys_df, ["name_key"]).select(
        *keyed_df.columns, col("is_former").isNotNull().alias("is_former")
    )


def drop_former_staff(df: DataFrame, former_staff: DataFrame | None) -> DataFrame:
    """Drop rows whose `staff` matches the former staff list."""
    return (
        mark_former_staff(df, former_staff)
        .filter(~col("is_former"))
        .select(*df.columns)
    )


def former_staff_spellings(df: DataFrame, former_staff: DataFrame | None) -> DataFrame:
    """Return the distinct `staff` values, as spelled in `df`, that match the former staff list."""
    marked_df = mark_former_staff(df.select("staff").distinct(), former_staff)
    return materialise(
        marked_df.filter("is_former").select("staff"), "former-spellings"
    )


def staff_directory(
    checkouts: DataFrame, fee_lines: DataFrame, former_staff: DataFrame | None
) -> DataFrame:
    """Return each distinct `staff` spelling in either export, with `name_key` and `is_former`."""
    spellings_df = checkouts.select("staff").union(fee_lines.select("staff")).distinct()
    return mark_former_staff(spellings_df, former_staff)
