"""Entity resolution audits for staff names, the only available staff identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    min_by,
    struct,
)

from tillscore.functions.names import name_key
from tillscore.operators.components import connected_components
from tillscore.operators.former_staff import (
    former_staff_keys,
    staff_directory,
    with_name_key,
)
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.similarity import edges_within_one_edit, pairs_within_two_edits
from tillscore.storage.workspace import materialise

# Shorter names often differ by one letter by chance, which causes false positive matches.
MIN_FUZZY_KEY_LENGTH = 8


def audit_exclusion_list(
    checkouts: DataFrame, fee_lines: DataFrame, former_staff: DataFrame
) -> DataFrame:
    """Count the rows each exclusion list key removes, and its checkouts after being listed."""
    exclusions = former_staff.groupBy(
        name_key(col("staff_name")).alias("name_key")
    ).agg(count("*").alias("entries"), F.min("arrived_at").alias("first_listed_at"))
    spellings = materialise(
        skew_safe_join(
            _count_rows(checkouts, fee_lines, ["staff"]),
            exclusions,
            ["name_key"],
            "inner",
        ),
        "listed-spellings",
    )
    usage_after_listing = (
        skew_safe_join(
            checkouts.select("staff", "completed_at"), spellings, ["staff"], "inner"
        )
        .groupBy("name_key")
        .agg(count_if(col("completed_at") > col("first_listed_at")))
        .toDF("name_key", "used_after_listing")
    )
    excluded_counts = spellings.groupBy("name_key").agg(
        F.sum("checkout_rows").alias("checkout_rows"),
        F.sum("fee_rows").alias("fee_rows"),
        count("*").alias("spellings"),
    )
    return (
        exclusions.join(excluded_counts, "name_key", "left")
        .join(usage_after_listing, "name_key", "left")
        .fillna(0)
    )


def fuzzy_match_former_staff(
    checkouts: DataFrame, fee_lines: DataFrame, former_staff: DataFrame
) -> DataFrame:
    """Return current staff whose name key is at edit distance 1 or 2 from an exclusion list key."""
    directory = staff_directory(checkouts, fee_lines, former_staff)
    current_staff = materialise(directory.filter(~col("is_former")), "current-staff")
    pairs = pairs_within_two_edits(
        _select_fuzzy_candidates(current_staff),
        _select_fuzzy_candidates(former_staff_keys(former_staff)),
    )
    matches = pairs.withColumnsRenamed({"left": "name_key", "right": "listed_key"})
    return skew_safe_join(current_staff, matches, ["name_key"], "inner").select(
        "staff", "listed_key", "distance"
    )


def build_alias_groups(checkouts: DataFrame, fee_lines: DataFrame) -> DataFrame:
    """Cluster likely aliases, using the spelling with the most checkouts as the canonical name.

    Two spellings are linked if their name keys are equal, or are one edit apart and occur in the
    same store. Each connected component forms one group.
    """
    store_staff_counts = materialise(
        _count_rows(checkouts, fee_lines, ["store_id", "staff"]), "sightings"
    )
    edges = edges_within_one_edit(
        _select_fuzzy_candidates(store_staff_counts, "store_id").distinct(),
        ["store_id"],
    )
    components = connected_components(edges).withColumnRenamed("node", "name_key")

    spellings = store_staff_counts.groupBy("staff", "name_key").agg(
        F.sum("checkout_rows").alias("txns")
    )
    members = skew_safe_join(spellings, components, ["name_key"]).withColumn(
        "component", coalesce("component", "name_key")
    )
    groups = members.groupBy("component").agg(
        min_by("staff", struct(-col("txns"), "staff")).alias("main_staff"),
        count("*").alias("group_size"),
    )
    return skew_safe_join(members, groups, ["component"]).select(
        "staff", "main_staff", "group_size"
    )


def _count_rows(
    checkouts: DataFrame, fee_lines: DataFrame, keys: list[str]
) -> DataFrame:
    rows = checkouts.select(*keys, lit(False).alias("is_fee")).union(
        fee_lines.select(*keys, lit(True))
    )
    counts = rows.groupBy(*keys).agg(
        count_if(~col("is_fee")).alias("checkout_rows"),
        count_if("is_fee").alias("fee_rows"),
    )
    return with_name_key(counts)


def _select_fuzzy_candidates(df: DataFrame, *extra_cols: str) -> DataFrame:
    candidates = df.filter(length("name_key") >= MIN_FUZZY_KEY_LENGTH)
    return candidates.select(*extra_cols, col("name_key").alias("text"))
