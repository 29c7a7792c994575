"""Compare distributed operators with brute-force results, with groups spanning many partitions."""

import random
import re
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, desc

from tests import brute_force
from tests.support import assert_same_rows, configured, collect_sorted_tuples
from tillscore.operators.components import connected_components
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import with_row_number, running_total
from tillscore.operators.quantiles import exact_quantiles
from tillscore.operators.similarity import edges_within_one_edit, pairs_within_two_edits


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def generate_misspellings(seed, count, base_texts):
    """Return sorted, distinct synthetic strings, each a base text with up to two random edits."""
    rng = random.Random(seed)

    def misspell(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"abя\U0001f600"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    return sorted({misspell(rng.choice(base_texts)) for _ in range(count)})


def test_row_numbers_are_consecutive(spark):
    df = spark.range(1000).withColumn("tie", col("id") % 7)
    numbered_rows = with_row_number(df, [desc("tie"), "id"], "place").collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.tie, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 1001))


def test_running_totals_cross_partition_boundaries(spark):
    weights = {"hot": [n % 5 for n in range(900)], "small": [3, 4]}
    rows = [
        (key, *item) for key, values in weights.items() for item in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "key string, place int, weight long")
    totals_df = running_total(df, ["key"], ["place"], col("weight"))
    expected = [
        (key, position, prefix_sum, sum(values))
        for key, values in weights.items()
        for position, prefix_sum in enumerate(accumulate(values[:-1], initial=0))
    ]
    assert_same_rows(
        collect_sorted_tuples(totals_df, "key", "place", "preceding", "group_total"),
        expected,
    )


@pytest.mark.parametrize("values_per_task", [10, 10_000])
def test_quantiles_are_exact_for_split_and_unsplit_groups(spark, values_per_task):
    random_values = np.random.default_rng(0).normal(size=2000).round(2).tolist()
    values = {"hot": random_values, "one": [5.0], "four": [0.0, 1.0, 2.0, 10.0]}
    rows = [(key, value) for key, group in values.items() for value in group]
    histogram_df = (
        spark.createDataFrame(rows, "key string, x double").groupBy("key", "x").count()
    )
    probabilities = {"least": 0.0, "p25": 0.25, "p99": 0.99, "greatest": 1.0}
    quantiles_df = exact_quantiles(
        histogram_df, ["key"], "x", "count", probabilities, values_per_task
    )
    expected = [
        (key, *np.quantile(group, list(probabilities.values())))
        for key, group in values.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


@pytest.mark.parametrize("short_text", [0, 9, 32])
def test_pairs_within_two_edits_match_brute_force(spark, short_text):
    base_texts = ["aaaaaaaa", "abababab ", "ab", "abяba" * 7]
    left = generate_misspellings(1, 150, base_texts)
    right = generate_misspellings(2, 150, base_texts)
    left.append("a long lonely text with one insertion")
    right.extend(
        [
            "a long lonelyyy text with one insertion",
            "along lonely text with one insertio",
        ]
    )
    dfs = (spark.createDataFrame(zip(texts), "text string") for texts in (left, right))
    expected = [
        (a, b, brute_force.edit_distance(a, b))
        for a in left
        for b in right
        if brute_force.is_within_edit_distance(2, a, b)
    ]
    assert_same_rows(pairs_within_two_edits(*dfs, short_text).collect(), expected)


def test_edges_within_one_edit_match_brute_force_components(spark):
    texts = generate_misspellings(3, 200, ["aaaaaaaa", "abcdefgh", "abяba" * 9])
    rows = [(i % 3, text) for i, text in enumerate(texts)]
    edges_df = edges_within_one_edit(
        spark.createDataFrame(rows, "store int, text string"), ["store"]
    )
    expected = [
        (a, b)
        for (store_a, a), (store_b, b) in combinations(rows, 2)
        if store_a == store_b and brute_force.is_within_edit_distance(1, a, b)
    ]
    assert brute_force.components(texts, edges_df.collect()) == brute_force.components(
        texts, expected
    )


def test_long_texts_are_matched_by_hash_without_shuffling_text(spark, capsys):
    text = "".join(random.Random(0).choices("abc ", k=10_000))
    texts = [text, text[:5000] + "я" + text[5001:], "xy" + text]
    edges_df = edges_within_one_edit(
        spark.createDataFrame(zip(texts), "text string"), []
    )
    assert [set(edge) for edge in edges_df.collect()] == [set(texts[:2])]
    edges_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"(.*)\nArguments: hashpartitioning\(head", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "left, right", [("int", "long"), ("long", "double"), ("string", "int")]
)
def test_skew_safe_join_matches_plain_join_for_mixed_key_types(spark, left, right):
    df = spark.range(9).select((col("id") % 4).cast(left).alias("key"), "id")
    lookup_df = spark.range(3).select(
        col("id").cast(right).alias("key"), col("id").alias("value")
    )
    for how in ("left", "left_anti"):
        assert collect_sorted_tuples(
            skew_safe_join(df, lookup_df, ["key"], how)
        ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (500, 501),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (
        labels_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in components) == [
        list(range(200)),
        [500, 501],
        list(range(1000, 1300)),
    ]
