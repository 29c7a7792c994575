"""Source mixing to target weights, using systematic sampling.

A document's expected number of copies is its source's target divided by its source's size. These
values are accumulated per source from one random offset, and a document is sampled once for each
integer that its interval of the cumulative sum crosses. Its copy count is therefore the expected
value rounded up or down, without bias.

The sum is ordered by document size, so rounding errors cancel in both word and document counts: a
source misses its target by no more than its longest document. It is computed on keys only, in
range-partitioned blocks, so no source has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillscore.llm.columns import (
    column,
    join_rows_by_key,
    row_key,
    text_or_empty,
    uniform,
    word_count,
)
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import running_total
from tillscore.storage.workspace import materialise

# Decimal sums do not depend on how rows are partitioned, which keeps reruns deterministic.
_DECIMAL_TYPE = "decimal(16, 10)"
_DECIMAL_SUM_TYPE = "decimal(30, 10)"

Weights = DataFrame | Mapping[str | None, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings for a mixture.

    The mixture targets `budget` times the corpus word count. Each source contributes at most
    `max_repeats` times its own word count.
    """

    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError("needs budget >= 0 and max_repeats >= 1")


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, `size` in words, `source_size`, source `target` and `copies`.

    `weights` is a mapping or a DataFrame with `source` and `weight` columns. The budget is split
    across sources by weight; whatever a source cannot supply within `max_repeats` is redistributed
    to the others in the same way. Sources with no positive weight or no words are not sampled.

    Returns one row per input row, and duplicate rows are sampled separately. Null is treated as a
    regular source. Null and empty texts have size 0. A seeded hash breaks ties between rows of
    equal size. Other columns are ignored.
    """
    return _build_sampling_plan(
        docs, weights, config, id_col, text_col, source_col
    ).select(
        col("key.id").alias(id_col),
        col("source.name").alias(source_col),
        *("size", "source_size", "target", "copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input row, unchanged, repeated by its `copies` count from `plan_mixture`."""
    plan_df = _build_sampling_plan(docs, weights, config, id_col, text_col, source_col)
    sampled_keys_df = plan_df.select(
        explode(array_repeat("key", col("copies"))).alias("key")
    )
    return join_rows_by_key(docs, id_col, sampled_keys_df)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: list[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` the next `weight` in `weight_cycle`, in code point order, nulls last."""
    sources_df = docs.select(
        column(source_col).cast("string").alias("source")
    ).distinct()
    indexed_df = running_total(sources_df, [], [asc_nulls_last("source")], lit(1))
    weight = lit([float(value) for value in weight_cycle])[
        (col("preceding") % len(weight_cycle)).cast("int")
    ]
    return indexed_df.select("source", weight.alias("weight"))


def _build_sampling_plan(
    docs, weights: Weights, config: MixtureConfig, id_col, text_col, source_col
) -> DataFrame:
    size = word_count(text_or_empty(text_col)).alias("size")
    sizes_df = materialise(
        docs.select(row_key(docs, id_col), _null_safe_source_key(source_col), size),
        "sizes",
    )
    rows_df = skew_safe_join(
        sizes_df, _compute_source_targets(sizes_df, weights, config), ["source"]
    )

    seed = lit(config.seed)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    rows_df = rows_df.withColumns(
        {"expected": expected_copies, "draw": xxhash64(seed, "key.id")}
    )
    cumulative_df = running_total(
        rows_df, ["source"], ["size", "draw", "key"], col("expected")
    )
    start = col("preceding").cast(_DECIMAL_SUM_TYPE) + uniform(
        seed, col("source")
    ).cast(_DECIMAL_TYPE)
    copies = floor(start + col("expected")) - floor(start)
    return cumulative_df.withColumn("copies", copies.cast("int"))


def _null_safe_source_key(source_col: str):
    """Wrap the source in a struct so that null sources match when used as a join key."""
    return struct(column(source_col).cast("string").alias("name")).alias("source")


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, config: MixtureConfig
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = sizes_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", (col("source_size") * config.max_repeats).cast("double"))
    )
    sources_df = materialise(sources_df, "sources")
    target = least(
        "cap", col("weight") * _solve_words_per_weight(sources_df, config.budget)
    )
    return sources_df.select("source", "source_size", target.alias("target"))


def _solve_words_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight by water-filling.

    The rate is increased until the sources below their cap cover the remaining budget, or all
    sources are capped.
    """
    rate = 0.0
    while True:
        is_below_cap = col("weight") * rate < col("cap")
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(~is_below_cap, col("cap"))),
            F.sum(when(is_below_cap, col("weight")).cast("decimal(38, 18)")),
        ).first()
        if not uncapped_weight:
            return rate
        required_rate = (budget * total_words - (capped_words or 0)) / float(
            uncapped_weight
        )
        if required_rate <= rate:
            return rate
        rate = required_rate
