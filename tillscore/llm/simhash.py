"""Near-duplicate detection using SimHash and an exact Hamming distance search.

The 64 bits are split into blocks. Two fingerprints at most d bits apart differ in at most d blocks,
so with d + r blocks they match on at least r of them (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007). Candidate pairs are generated by joining on every
combination of r blocks, then verified against the distance threshold.

Grouping never shuffles the texts, and exact duplicates add no comparisons because only distinct
fingerprints are compared. Skewed buckets are split into tiles, and the tile pairs are distributed
across tasks. Each task emits a spanning forest of its verified edges instead of the full edge list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillscore.llm.batches import iter_batch_slices, map_texts
from tillscore.llm.columns import join_rows_by_key, row_key, text_or_empty
from tillscore.operators.components import connected_components
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise

_SEED = 42
_SPACE_OR_END = re.compile(rb"\s|\Z")
_CHUNK_BYTES = 2**18
_MAX_RANDOM_COLLISIONS = 16
_MAX_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingle size, maximum Hamming distance and target fingerprints per tile."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 512

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tile_size) < 1
            or not 0 <= self.max_distance <= 16
        ):
            raise ValueError("sizes must be positive, and the distance from 0 to 16")


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (a long) and `component_id`.

    `component_id` is the smallest id in the row's connected component, and is null only if all its
    ids are null. Each input row produces one output row, including duplicates. Null, empty and
    blank texts have fingerprint 0 and are matched like any other. Other columns are ignored.
    """
    members_df = _assign_components(docs, settings, id_col, text_col)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("key.id").alias("component_id")
    )
    return skew_safe_join(members_df, component_ids_df, ["component"]).select(
        col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest id, nulls last.

    A row hash breaks ties between rows with the same id.
    """
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"].alias("key")
    retained_df = (
        _assign_components(docs, settings, id_col, text_col)
        .groupBy("component")
        .agg(min_key)
    )
    return join_rows_by_key(
        docs, id_col, materialise(retained_df.select("key"), "keepers")
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add a `fingerprint` of each full text: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array):
        encoded = texts.cast(pa.binary()).to_pylist()
        return [[_compute_fingerprint(text, shingle_words) for text in encoded]]

    return map_texts(docs, text_col, "fingerprint long", lambda: fingerprint_batch)


def spanning_edges(
    fingerprints_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all near-duplicate `fingerprint` pairs."""
    masks = block_masks(settings.max_distance, fingerprints_df.count())
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    tiles_df = materialise(
        _split_buckets_into_tiles(bucketed_df, settings.tile_size), "tiles"
    )

    right_df = tiles_df.toDF("bucket", "later_tile", "right").filter(
        col("later_tile") > 0
    )
    cross_tile_df = skew_safe_join(tiles_df, right_df, ["bucket"], "inner").filter(
        col("tile") < col("later_tile")
    )
    same_tile_df = tiles_df.select("left", col("left").alias("right"))
    tile_pairs_df = same_tile_df.unionByName(
        cross_tile_df.select("left", "right").hint("rebalance")
    )
    return tile_pairs_df.mapInArrow(
        partial(_verify_candidate_pairs, settings.max_distance), "a long, b long"
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match under at least one.

    Larger inputs get more and wider masks to limit random bucket collisions.
    """
    required_bits = math.log2(max(1, num_fingerprints / _MAX_RANDOM_COLLISIONS))
    blocks_per_mask = 2
    while 64 * blocks_per_mask / (max_distance + blocks_per_mask) < required_bits:
        blocks_per_mask += 1
    num_blocks = max_distance + blocks_per_mask
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    blocks = [2**stop - 2**start for start, stop in pairwise(boundaries)]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, blocks_per_mask)
    ]


def _assign_components(
    docs: DataFrame, settings: SimHash, id_col: str, text_col: str
) -> DataFrame:
    texts_df = docs.select(row_key(docs, id_col), text_or_empty(text_col).alias("text"))
    fingerprints_df = materialise(
        with_fingerprints(texts_df, settings.shingle_words).drop("text"), "simhash"
    )
    components_df = connected_components(
        spanning_edges(fingerprints_df, settings).distinct()
    )
    components_df = materialise(
        components_df.withColumnRenamed("node", "fingerprint"), "components"
    )
    return skew_safe_join(fingerprints_df, components_df, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles one chunk at a time to limit memory use."""
    words, start, num_words = [], 0, 0
    while start < len(text):
        stop = _SPACE_OR_END.search(text, start + _CHUNK_BYTES).start()
        chunk_words = text[start:stop].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = stop
        num_words = num_words + len(chunk_words)
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])


def _split_buckets_into_tiles(bucketed_df: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each bucket with multiple fingerprints into arrays of about `tile_size`."""
    bucket_sizes_df = bucketed_df.groupBy("bucket").count().filter(col("count") > 1)
    tile = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_size))
    return (
        skew_safe_join(bucketed_df, bucket_sizes_df, ["bucket"], "inner")
        .groupBy("bucket", tile.alias("tile"))
        .agg(collect_list("fingerprint").alias("left"))
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes, right_sizes = (
            tiles.value_lengths().to_numpy() for tiles in batch.columns
        )
        for row_slice in iter_batch_slices(
            left_sizes.astype(np.int64) * right_sizes, _MAX_PAIRS_PER_BATCH
        ):
            left = batch["left"][row_slice]
            right = batch["right"][row_slice]
            row_indices = np.repeat(np.arange(len(left)), left_sizes[row_slice])
            a = np.repeat(
                left.flatten().to_numpy(), right_sizes[row_slice][row_indices]
            )
            b = right.take(row_indices).flatten().to_numpy()
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            yield pa.record_batch(
                _spanning_forest(a[is_match], b[is_match]), names=["a", "b"]
            )


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Return edges linking the smallest node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return [nodes[roots[has_parent]], nodes[has_parent]]
