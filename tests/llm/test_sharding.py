from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq

from tests.llm.corpus import create_documents_df, uses_python_udf
from tests.support import configured
from tillscore.llm import queries
from tillscore.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_assigns_every_document_to_a_shard(spark, data_dir, sample_documents):
    result_df = queries.shard_placements(spark, data_dir)
    rows = sorted(result_df.collect())
    encoded = sorted(
        (doc_id, doc["text"].encode()) for doc_id, doc in sample_documents.items()
    )
    assert [row[:4] for row in rows] == [
        (doc_id, len(data) + 8, crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_balanced_and_contiguous(rows, 24)
    assert not uses_python_udf(result_df)


def test_shards_are_stratified_by_source_regardless_of_partitioning(spark):
    source_counts = {"hot": 1500, "mid": 403, None: 77, "rare": 10}
    sources = list(Counter(source_counts).elements())
    docs_df = create_documents_df(spark, [""] * len(sources), source=sources)
    rows = sorted(assign_shards(docs_df, 10).collect())
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    for source, count in source_counts.items():
        assert all(
            abs(shard_source_counts[shard, source] - count / 10) < 2
            for shard in range(10)
        )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(assign_shards(docs_df.repartition(3), 10).collect()) == rows
    assert sorted(assign_shards(docs_df, 10, seed=1).collect()) != rows


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ["a"] * 90), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        part_files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_handles_edge_case_and_empty_tables(awkward, no_documents):
    rows = assign_shards(awkward, 30).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        row[:5] for row in awkward.collect()
    )
    assert_balanced_and_contiguous(rows, 30)
    assert assign_shards(no_documents, 4).count() == 0
