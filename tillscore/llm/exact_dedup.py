"""Skew-resistant exact deduplication, safe even if a third of all rows contain the same text.

Rows are aggregated in three stages: within each input partition, within each salted digest group,
and across salts. Every stage groups by the full text as well as its digest, so hash collisions
never merge different texts. Only built-in expressions are used.

Only the most frequent digests are salted. All other groups are fully aggregated after the second
stage and drop their text there, so nearly all text is shuffled just once.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    translate,
    when,
    xxhash64,
)

from tillscore.llm.columns import join_rows_by_key, row_key, text_or_empty
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


@dataclass(frozen=True)
class ExactMatchConfig:
    """Texts are duplicates if they are identical after `normalise`. No other field affects grouping.

    The `salted_digests` most frequent digests are each salted across `salts` tasks. The list of
    these hot keys is broadcast, and no other digest can exceed 1 / `salted_digests` of the rows.
    """

    normalise: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256
    salts: int = 64
    salted_digests: int = 4096


def find_exact_duplicate_groups(
    docs: DataFrame,
    config: ExactMatchConfig = ExactMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, its group's `keep_id` and `group_size`, a `kept` flag and its `digest`.

    The row with the largest ID in each duplicate group is kept. Null IDs sort lowest, and ties on
    ID are broken by row hash. Null text is treated as empty. Each input row produces one output
    row; fully identical rows all count towards `group_size` and share the same `kept` value. Other
    columns are ignored.
    """
    return _assign_groups(docs, config, id_col, text_col).select(
        col("key.id").alias(id_col),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("key") == col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    config: ExactMatchConfig = ExactMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the kept row of each `find_exact_duplicate_groups` group, unchanged and exactly once."""
    hashed_docs = _add_digest(docs, config, id_col, text_col)
    keep_keys = _build_groups(hashed_docs, hashed_docs, config).select(
        col("winner").alias("key")
    )
    return join_rows_by_key(docs, id_col, materialise(keep_keys, "winners"))


def _add_digest(
    docs: DataFrame, config: ExactMatchConfig, id_col: str, text_col: str
) -> DataFrame:
    normalised = docs.select(
        row_key(docs, id_col),
        config.normalise(text_or_empty(text_col)).alias("content"),
    )
    return normalised.withColumn("digest", config.digest(col("content")))


def _assign_groups(
    docs: DataFrame, config: ExactMatchConfig, id_col: str, text_col: str
) -> DataFrame:
    hashed_docs = _add_digest(docs, config, id_col, text_col)
    digests = materialise(hashed_docs.drop("content"), "digests")
    groups = materialise(_build_groups(hashed_docs, digests, config), "groups")

    # A digest with a single group has no hash collision, so its rows can join on the digest alone.
    collisions = (
        groups.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    if collisions.isEmpty():
        return skew_safe_join(digests, groups, ["digest"])
    matched_by_digest = skew_safe_join(
        skew_safe_join(digests, collisions, ["digest"], "left_anti"), groups, ["digest"]
    )
    colliding_docs = skew_safe_join(hashed_docs, collisions, ["digest"], "left_semi")
    groups_by_text = _merge_groups(
        _to_singleton_groups(colliding_docs), "digest", "content"
    )
    return matched_by_digest.unionByName(
        skew_safe_join(colliding_docs, groups_by_text, ["digest", "content"]).drop(
            "content"
        )
    )


def _build_groups(
    hashed_docs: DataFrame, digests: DataFrame, config: ExactMatchConfig
) -> DataFrame:
    """Return the `digest`, kept row key (`winner`) and `group_size` for each distinct text."""
    duplicate_digests = digests.groupBy("digest").count().filter(col("count") > 1)
    hot_digests = duplicate_digests.orderBy(desc("count"), "digest").limit(
        config.salted_digests
    )
    salt = when(col("count").isNotNull(), pmod(xxhash64("key"), lit(config.salts)))
    salted = hashed_docs.join(broadcast(hot_digests), "digest", "left").withColumn(
        "salt", salt
    )

    # Spark runs this as a partial aggregate per input partition, then a final one after the shuffle.
    partial_groups = _merge_groups(
        _to_singleton_groups(salted), "digest", "salt", "content"
    )
    is_complete = col("salt").isNull()
    return _merge_groups(
        partial_groups,
        "digest",
        when(~is_complete, col("content")).alias("content"),
        when(is_complete, col("winner")).alias("complete"),
    ).select("digest", "winner", "group_size")


def _to_singleton_groups(df: DataFrame) -> DataFrame:
    return df.withColumns({"winner": col("key"), "group_size": lit(1)})


def _merge_groups(groups: DataFrame, *group_keys: str | Column) -> DataFrame:
    return groups.groupBy(*group_keys).agg(
        F.max("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )
