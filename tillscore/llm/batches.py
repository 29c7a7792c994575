"""Apply Python functions to text columns in Arrow batches sized by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline_outer, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscore.llm.columns import column, get_columns_except, text_or_empty

BATCH_BYTES = 2**20

BatchFunction = Callable[[pa.Array], Sequence]


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, offset + max_size, side="right")),
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    docs: DataFrame,
    text_col: str,
    schema: str,
    batch_fn_factory: Callable[[], BatchFunction],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, without a shuffle. Null text is treated as empty.

    Each task calls `batch_fn_factory` once, then calls the returned function on batches of about
    `batch_bytes` of text. That function must return one array or list per output column. Only the
    text column is serialised to Python, and only the new columns are returned to the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for texts in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                outputs = zip(batch_fn(texts[batch_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    udf = arrow_udf(process_batches, result_type)
    result = udf(make_valid_utf8(text_or_empty(text_col)))
    # The inline_outer generator blocks pushdown of filters on new columns, so the UDF runs only once.
    passthrough_cols = map(column, get_columns_except(docs, result_type.names))
    return docs.select(*passthrough_cols, inline_outer(array(result)))
