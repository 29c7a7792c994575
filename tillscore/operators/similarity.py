"""Exact similarity joins for strings within one or two edits, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    sha1,
    shiftright,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillscore.operators.joins import skew_safe_join
from tillscore.operators.tuning import repartition_for_fanout
from tillscore.storage.workspace import materialise

# Up to this length, trying a deletion at every offset is cheaper than pruning the offsets.
SHORT_TEXT_LENGTH = 32


def pairs_within_two_edits(
    left_df: DataFrame, right_df: DataFrame, short_text_length: int = SHORT_TEXT_LENGTH
) -> DataFrame:
    """Return all pairs (`left`, `right`, `distance`) of `text` values within edit distance 2.

    Uses symmetric deletion: two such strings become equal after deleting at most two characters
    from each. The sides are joined on hashes of these deletion variants, and edit distance is
    computed only for the resulting candidate pairs.
    """
    texts_df = materialise(
        left_df.select("text", lit("left").alias("side"))
        .union(right_df.select("text", lit("right")))
        .distinct(),
        "texts",
    )
    variants_df = repartition_for_fanout(
        _with_deletion_offsets(texts_df, short_text_length), "text"
    ).select(
        "text",
        "side",
        explode_outer(_deletion_hashes(col("text"), col("places"))).alias("remnant"),
    )
    left_variants_df, right_variants_df = (
        variants_df.filter(col("side") == side).select(
            col("text").alias(side), "remnant"
        )
        for side in ("left", "right")
    )
    # Force a sort-merge join: Spark estimates each side's size from before the explode, and would
    # broadcast about a hundred times more data than it expects.
    return (
        left_variants_df.join(right_variants_df.hint("merge"), "remnant")
        .select("left", "right")
        .distinct()
        .withColumn("distance", levenshtein("left", "right"))
        .filter(col("distance") <= 2)
    )


def _with_deletion_offsets(texts_df: DataFrame, short_text_length: int) -> DataFrame:
    """Add candidate deletion offsets, always including the string's length as a no-op deletion."""
    length = F.length("text")
    branching_offsets_df = _branching_offsets(
        texts_df.filter(length > short_text_length - 2)
    )
    offsets = when(length <= short_text_length, sequence(lit(0), length)).otherwise(
        array_union(coalesce("forks", array()), array(length))
    )
    return (
        texts_df.withColumn("text_hash", xxhash64("text"))
        .join(materialise(branching_offsets_df, "forks"), "text_hash", "left")
        .withColumn("places", offsets)
    )


def _branching_offsets(texts_df: DataFrame) -> DataFrame:
    """Return the offsets where each string diverges from another after a common prefix or suffix.

    Two edits can always be placed on the first and last characters at which two strings differ,
    or on the first and its neighbour. A long string has few such offsets, so its number of deletion
    variants does not grow quadratically with its length.
    """
    step = col("step")
    is_forward = col("forwards")
    length = F.length("text")
    offset = when(is_forward, step).otherwise(length - 1 - step)
    affix = when(is_forward, left("text", step)).otherwise(right("text", step))
    affixes_df = (
        repartition_for_fanout(texts_df, "text")
        .select("text", explode(lit([True, False])).alias("forwards"))
        .withColumn("step", explode(sequence(lit(0), length)))
        .select(
            xxhash64("text").alias("text_hash"),
            xxhash64(is_forward, affix).alias("stem"),
            when(step < length, F.ascii(substr("text", offset + 1, lit(1))))
            .otherwise(-1)
            .alias("next"),
            when(step < length, array(offset, offset + is_forward.cast("int"))).alias(
                "offsets"
            ),
        )
    )
    branch_flags_df = affixes_df.groupBy("stem").agg(
        (F.min("next") < F.max("next")).alias("parts")
    )
    return (
        skew_safe_join(
            affixes_df, branch_flags_df.filter("parts"), ["stem"], "left_semi"
        )
        .select("text_hash", explode("offsets").alias("offset"))
        .groupBy("text_hash")
        .agg(collect_set("offset").alias("forks"))
    )


def _deletion_hashes(text: Column, offsets: Column) -> Column:
    """Hash each variant of `text` formed by deleting the characters at one or two of `offsets`."""

    def hash_variant(first: Column, second: Column) -> Column:
        middle = substr(text, first + 2, second - first - 1)
        return xxhash64(concat(left(text, first), middle, substr(text, second + 2)))

    def hash_variants_from(first: Column) -> Column:
        remaining_offsets = F.filter(offsets, lambda offset: offset >= first)
        return transform(remaining_offsets, lambda second: hash_variant(first, second))

    return array_distinct(flatten(transform(offsets, hash_variants_from)))


def edges_within_one_edit(texts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return edges (`a`, `b`) that connect all `text` values one edit apart within each group.

    Strings with the same prefix and suffix around one character or insertion point are mutually one
    edit apart. Each gets an edge to the member with the smallest hash, which connects them without
    enumerating all pairs. The size of such a bucket is bounded by the alphabet size. Only hashes
    are shuffled for each split position, so shuffle size is linear in string length. The few
    candidate edges are then verified against the original strings.
    """
    hashed_df = texts_df.withColumn("name", unhex(sha1("text")))
    # Even split positions are insertion points between characters; odd ones are the characters.
    split_position = col("cut")
    prefix_length = shiftright(split_position, 1)
    prefix = left("text", prefix_length)
    suffix = substr("text", prefix_length + split_position % 2 + 1)
    edges_df = (
        repartition_for_fanout(hashed_df, "name", *group_cols)
        .withColumn("cut", explode(sequence(lit(0), F.length("text") * 2)))
        .select(
            "name",
            xxhash64(*group_cols, prefix).alias("head"),
            xxhash64(suffix).alias("tail"),
        )
        .select(
            F.min("name").over(Window.partitionBy("head", "tail")).alias("least"),
            "name",
        )
        .filter(col("least") != col("name"))
        .distinct()
    )
    text_lookup_df = hashed_df.select("name", "text").distinct()
    edges_df = skew_safe_join(
        edges_df, text_lookup_df.toDF("least", "a"), ["least"], "inner"
    )
    edges_df = skew_safe_join(
        edges_df, text_lookup_df.toDF("name", "b"), ["name"], "inner"
    )
    return edges_df.filter(levenshtein("a", "b", 1) == 1).select("a", "b")
