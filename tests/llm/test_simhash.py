import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    generate_text,
    split_words,
)
from tillscore.llm import queries
from tillscore.llm.simhash import (
    SimHash,
    block_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)


def fingerprint(text, shingle_size=4):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def get_component_min_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, distance=4):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def test_query_matches_all_pairs_comparison(spark, data_dir, sample_documents):
    fingerprints = {
        doc_id: fingerprint(doc["text"]) for doc_id, doc in sample_documents.items()
    }
    component_ids = get_component_min_ids(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicates(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("distance, tile_size", [(4, 16), (2, 512)])
def test_spanning_edges_preserve_clusters_and_chains_with_fewer_edges(
    spark, distance, tile_size
):
    rng = random.Random(3)
    values = {
        flip_bits(77, rng.sample(range(14), rng.randint(0, 7))) for _ in range(500)
    }
    values |= {
        flip_bits(-(3**35), rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(300)
    }
    chain_value = 5**25
    for step in range(100):
        values.add(
            chain_value := flip_bits(
                chain_value, rng.sample(range(64), distance + (step % 10 == 0))
            )
        )

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = (
        spanning_edges(fingerprints_df, SimHash(4, distance, tile_size))
        .distinct()
        .collect()
    )
    all_edges = find_pairs_within_distance({value: value for value in values}, distance)
    assert get_component_min_ids(values, edges) == get_component_min_ids(
        values, all_edges
    )
    assert len(edges) < len(all_edges)


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_near_duplicates_share_a_block_at_any_corpus_size(fingerprints):
    rng = random.Random(4)
    masks = block_masks(4, fingerprints)
    assert (
        16 * 2 ** np.mean([(mask % 2**64).bit_count() for mask in masks])
        >= fingerprints
    )
    for _ in range(2000):
        diff_bits = flip_bits(0, rng.sample(range(64), 4))
        assert any(diff_bits & mask == 0 for mask in masks)


def test_handles_edge_case_and_empty_tables(awkward, no_documents):
    rows = near_duplicate_groups(awkward).collect()
    expected = [(row.doc_id, fingerprint(row.text)) for row in awkward.collect()]
    actual = [(row.doc_id, row.fingerprint % 2**64) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {row.component_id for row in rows if row.fingerprint == 0} == {0}

    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes
    assert deduplicated_df.count() == len({row.fingerprint for row in rows})
    assert near_duplicate_groups(no_documents).count() == 0


def test_deduplication_keeps_smallest_id_per_group(spark):
    text = generate_text("base", 3000)
    texts = [text, text.upper(), text + " more", text, generate_text("other")]
    docs_df = create_documents_df(spark, texts, doc_id=[None, 7, 3, 5, 9])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect()) == [
        3,
        9,
    ]
