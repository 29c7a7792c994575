import math
from collections import Counter

import pytest

from tests.llm.corpus import create_documents_df, split_words
from tests.support import configured
from tillscore.llm import queries
from tillscore.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    assign_round_robin_weights,
)


def compute_expected_targets(sizes, weights, max_repeats=3):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: max_repeats * sizes[s]
            for s, w in uncapped_weights.items()
            if w * size_per_weight > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_near_targets(rows, expected_targets):
    for source, target in expected_targets.items():
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = target / (source_rows[0].source_size or 1)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_query_is_within_one_document_of_each_target(spark, data_dir, sample_documents):
    rows = queries.source_mixture(spark, data_dir).collect()
    sizes = Counter()
    for row in rows:
        assert row.size == len(split_words(sample_documents[row.doc_id]["text"]))
        assert row.taken == row.size * row.copies
        sizes[row.source] += row.size
    assert len(rows) == len(sample_documents)
    assert all(row.source_size == sizes[row.source] for row in rows)
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    assert_near_targets(rows, compute_expected_targets(sizes, weights))


def test_redistributes_excess_from_capped_sources_and_is_deterministic(spark):
    sources = (
        ["hot"] * 900 + ["small"] * 60 + ["tiny"] * 3 + [None] * 200 + ["blank"] * 5
    )
    texts = [
        "" if source == "blank" else "w " * (n % 17) for n, source in enumerate(sources)
    ]
    docs = create_documents_df(spark, texts, source=sources)
    weights = {"hot": 2, "small": 1, "tiny": 6, None: 1, "blank": 1}
    rows = sorted(plan_mixture(docs, weights).collect())
    expected = compute_expected_targets(
        {row.source: row.source_size for row in rows}, weights
    )
    assert_near_targets(rows, expected)
    assert {row.copies for row in rows if row.source in ("small", "tiny")} == {3}

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        copies_by_id = Counter(
            row.doc_id for row in mix_sources(docs.repartition(5), weights).collect()
        )
    assert copies_by_id == {row.doc_id: row.copies for row in rows if row.copies}


def test_assigns_weights_round_robin_in_code_point_order(spark):
    sources = ["a", None, "B", "\U0001f600", "\uffff", "é", "a"]
    weights_df = assign_round_robin_weights(
        create_documents_df(spark, [""] * 7, source=sources), [1, 2, 3]
    )
    expected = {"B": 1, "a": 2, "é": 3, "\uffff": 1, "\U0001f600": 2, None: 3}
    assert dict(weights_df.collect()) == expected


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    mixed_df = mix_sources(
        awkward, {"books": 1, None: 1, "absent": 5}, MixtureConfig(9, max_repeats=2)
    )
    expected_rows = [row[:5] for row in awkward.collect() if row.source != "web"]
    assert mixed_df.dtypes == awkward.dtypes
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(expected_rows * 2)
    assert (
        mix_sources(no_documents, assign_round_robin_weights(no_documents, [1])).count()
        == 0
    )
