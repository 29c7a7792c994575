from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import create_documents_df, lower_ascii, uses_python_udf
from tillscore.llm import queries
from tillscore.llm.exact_dedup import (
    ExactMatchConfig,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tillscore.llm.queries_sql import EXACT_DUPLICATES_SQL


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL)
        result_df = queries.exact_duplicates(spark, data_dir)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize(
    "match",
    [
        ExactMatchConfig(salted_digests=1),
        ExactMatchConfig(digest=length, salts=3, salted_digests=1),
    ],
    ids=["one salted digest", "colliding digests"],
)
def test_groups_are_unaffected_by_salting_and_hash_collisions(spark, match):
    texts = ["Hot", "hOT"] * 150
    texts += ["hut", "É", "é", "éA", "éa", "a b", "a  b", "xy", "XY", None, ""]
    duplicate_groups = [
        [n for n, b in enumerate(texts) if lower_ascii(a) == lower_ascii(b)]
        for a in texts
    ]
    expected = [
        (n, max(group), len(group), n == max(group))
        for n, group in enumerate(duplicate_groups)
    ]
    docs = create_documents_df(spark, texts)
    assert (
        sorted(row[:4] for row in find_exact_duplicate_groups(docs, match).collect())
        == expected
    )
    retained_ids = sorted(
        row.doc_id for row in drop_exact_duplicates(docs, match).collect()
    )
    assert retained_ids == sorted(set(map(max, duplicate_groups)))


def test_handles_edge_cases_and_empty_input(awkward, no_documents):
    texts = [lower_ascii(row.text) for row in awkward.collect()]
    digest_counts = Counter(sha256(text.encode()).hexdigest() for text in texts)
    rows = find_exact_duplicate_groups(awkward).collect()
    assert Counter(row.digest for row in rows) == digest_counts
    assert all(row.group_size == digest_counts[row.digest] for row in rows)
    assert {row[1:4] for row in rows if row.doc_id is None} == {
        (None, 1, True),
        (1, 3, False),
    }
    assert [row[1:4] for row in rows if row.doc_id == 101] == [(101, 2, True)] * 2

    deduplicated_df = drop_exact_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes and deduplicated_df.count() == len(
        digest_counts
    )
    assert find_exact_duplicate_groups(no_documents).count() == 0
