from collections import Counter

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text
from tillscore.llm.pieces import decode_pieces
from tillscore.llm.queries import read_documents
from tillscore.storage.workspace import materialise


def run_all_stages(spark, docs):
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], ""), name))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_takes_effect_and_run_applies_all_stages(
    spark, small_dir, piece_model
):
    stage_dfs = run_all_stages(spark, read_documents(spark, small_dir))
    raw, identified, cleaned, deduplicated, mixed, _ = (
        df.collect() for df in stage_dfs
    )

    assert set(identified) <= set(raw) and len(identified) > 0.97 * len(raw)
    assert len(cleaned) == len(identified) and all(
        r.n_chars == len(r.text) for r in cleaned
    )
    assert sum(row.n_chars for row in cleaned) < sum(row.n_chars for row in identified)
    assert set(deduplicated) < set(cleaned) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) in (2, 3)

    decoded_df = decode_pieces(corpus_pipeline.run(spark, small_dir), piece_model)
    assert Counter(decoded_df.select(*stage_dfs[0].columns).collect()) == Counter(mixed)


def test_handles_edge_case_documents(spark, awkward):
    rows = run_all_stages(spark, awkward)[-1].collect()
    assert rows and all(row.round_trip and row.n_tokens for row in rows)
    assert {(row.score, row.n_dropped, row.copies) for row in rows} == {("mine",) * 3}


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs = create_documents_df(
        spark, [generate_text(1), None, "12 34", "漢字"], lang=[None] * 4
    )
    rows = corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    assert sorted(row.doc_id for row in rows) == [0, 3]


def test_handles_empty_input(spark, no_documents):
    assert run_all_stages(spark, no_documents)[-1].count() == 0
