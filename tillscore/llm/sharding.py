"""Split a corpus into shuffled shards, stratified by source.

Rows are shuffled by a seeded hash and ranked within their source. Dividing the rank by the source's
row count spreads each source evenly over [0, 1), so sorting by that fraction interleaves the
sources proportionally. Any contiguous range of that order, and therefore every shard, matches the
corpus's source distribution.

Only built-in expressions are used. Both rankings operate on keys alone, in range-partitioned
blocks, so no source is bottlenecked on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from tillscore.llm.columns import column, join_rows_by_key, row_key, uniform
from tillscore.operators.ordering import running_total
from tillscore.storage.workspace import materialise


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive, zero-based `slot` within that shard to each row.

    Shard row counts differ by at most one. The result depends on the ids, sources and seed, never
    on the order or partitioning of the input.

    Each input row produces one output row, and duplicate rows get distinct slots. Null is treated
    as its own source, and a row hash breaks ties between equal or null ids. If there are fewer rows
    than shards, some shards are empty. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_weight = lit(1).cast("long")
    # Wrap the source in a struct so that joins on it are null-safe.
    source = struct(column(source_col).alias("name")).alias("source")
    keys_df = materialise(docs.select(row_key(docs, id_col), source), "keys")

    shuffled_df = keys_df.withColumn("draw", xxhash64(lit(seed), "key.id"))
    ranked_df = running_total(shuffled_df, ["source"], ["draw", "key"], row_weight)
    # Add a random offset per source; otherwise all single-row sources would land in the same shard.
    fraction = (col("preceding") + uniform(lit(seed), col("source"))) / col(
        "group_total"
    )
    fractions_df = materialise(
        ranked_df.select("key", fraction.alias("fraction")), "fractions"
    )

    global_ranks_df = running_total(fractions_df, [], ["fraction", "key"], row_weight)
    shard = expr(f"preceding * {num_shards:d} div group_total")
    shard_start = expr(f"(shard * group_total + {num_shards - 1:d}) div {num_shards:d}")
    assignments_df = global_ranks_df.withColumn("shard", shard).select(
        "key", col("shard").cast("int"), (col("preceding") - shard_start).alias("slot")
    )
    return join_rows_by_key(docs, id_col, assignments_df)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order preserves slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
