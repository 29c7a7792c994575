"""Cross join rows with short lists of literal values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit


def expand_grid(df: DataFrame, **dimensions: Iterable) -> DataFrame:
    """Repeat each row for every combination of values, adding one column per dimension."""
    for name, values in dimensions.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df
