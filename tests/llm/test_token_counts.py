import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tillscore.llm import queries
from tillscore.llm.batches import iter_batch_slices
from tillscore.llm.token_counts import count_tokens
from tillscore.llm.vocabulary import resolve_tokenizer_path


def make_reference_token_counter(path):
    if path.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(
    spark, sample_documents, name
):
    path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  we'll\n 'd 3 14",
        *(sample_documents[n]["text"] for n in range(40)),
    ]
    docs_df = create_documents_df(spark, texts).coalesce(2)
    reference_counter = make_reference_token_counter(path)
    for row in count_tokens(docs_df, path, part_chars=1, batch_bytes=500).collect():
        assert row.n_tokens == reference_counter(row.text), row.text


def test_query_counts_tokens_without_truncation(
    spark, data_dir, sample_documents, piece_model
):
    reference_counter = make_reference_token_counter(piece_model)
    expected = [
        (
            doc_id,
            len(doc["text"].encode()),
            n_tokens := reference_counter(doc["text"]),
            n_tokens > 4096,
        )
        for doc_id, doc in sorted(sample_documents.items())
    ]
    assert sorted(queries.token_counts(spark, data_dir).collect()) == expected


def test_handles_edge_case_and_empty_tables(awkward, no_documents, piece_model):
    rows = count_tokens(awkward, piece_model).collect()
    reference_counter = make_reference_token_counter(piece_model)
    assert len(rows) == awkward.count()
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            reference_counter(row.text),
        )
        assert row["key"] == row["a.b"] == "mine"
    assert count_tokens(no_documents, piece_model).count() == 0


def test_batches_are_bounded_by_bytes_and_cover_all_rows():
    batches = iter_batch_slices([4, 4, 4, 50, 0, 0, 10], 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]


def test_rejects_unsupported_tokenizer_file_type(no_documents):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(no_documents, "vocabulary.txt")
