"""Schema-agnostic helpers for referencing the rows and columns of an input DataFrame.

Operators work on narrow projections and join back to the full rows once, at the end. IDs may be
null or duplicated, so rows are identified by `row_key`. A column added by an operator replaces any
input column of the same name; all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def get_columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in `excluded`, matching case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def uniform(*cols: Column) -> Column:
    """Hash `cols` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def row_key(df: DataFrame, id_col: str) -> Column:
    """Build a `key` struct of the row's `id` and a hash of all columns, shared only by identical rows."""
    string_cols = [column(name).cast("string") for name in df.columns]
    row_hash = xxhash64(*string_cols, *(col.isNull() for col in string_cols))
    return struct(column(id_col).alias("id"), row_hash.alias("cells")).alias("key")


def pack_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return each row's `key` and a `row` struct containing all of its columns."""
    return df.select(row_key(df, id_col), struct(*map(column, df.columns)).alias("row"))


def unpack_rows(
    joined_df: DataFrame, original_df: DataFrame, added_cols: Iterable[str]
) -> DataFrame:
    """Flatten the `row` struct from `pack_rows(original_df)` after a join, keeping `added_cols`."""
    added_cols = list(added_cols)
    original_cols = (
        F.col("row")[name].alias(name)
        for name in get_columns_except(original_df, added_cols)
    )
    return joined_df.select(*original_cols, *added_cols)


def join_rows_by_key(df: DataFrame, id_col: str, keys_df: DataFrame) -> DataFrame:
    """Join each row of `keys_df` to its full row in `df` by `key`, keeping its other columns.

    Full rows are shuffled at most once, on a join key that cannot be skewed.
    """
    # Join on the key as a string. With a struct key, Spark would add a cast to match the nullability
    # in keys_df, lose the existing partitioning, and shuffle the rows a second time.
    key_as_string = {"key": F.col("key").cast("string")}
    deduplicated_df = (
        pack_rows(df, id_col).withColumns(key_as_string).dropDuplicates(["key"])
    )
    joined_df = deduplicated_df.join(keys_df.withColumns(key_as_string), "key")
    return unpack_rows(joined_df, df, get_columns_except(keys_df, ["key"]))
