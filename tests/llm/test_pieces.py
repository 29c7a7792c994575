import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tillscore.llm import queries
from tillscore.llm.pieces import decode_pieces, encode_pieces, build_viterbi
from tillscore.llm.viterbi import StreamingViterbi


def compute_viterbi_score(text, scores, unknown_score):
    """Return the best segmentation score, using non-streaming Viterbi over the full text."""
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(0, end - 16), end) if text[start:end] in scores
        ]
        best_scores.append(
            max(
                [
                    best_scores[-1] + unknown_score,
                    *(best_scores[s] + scores[text[s:end]] for s in starts),
                ]
            )
        )
    return best_scores[-1]


def build_unigram_model(scores, byte_fallback=True):
    """Return a serialised synthetic SentencePiece unigram model with identity normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialise_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        serialise_piece("<unk>", 0, 2),
        serialise_piece("<s>", 0, 3),
        serialise_piece("</s>", 0, 3),
    ]
    pieces += [
        serialise_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces += [serialise_piece(text, score, 1) for text, score in scores.items()]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00")
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("aaabbc", min_size=20, max_size=120),
)
def test_streaming_viterbi_finds_optimal_segmentation(scores, text):
    pieces = dict(enumerate(scores))
    viterbi = StreamingViterbi(pieces, dict(enumerate(scores.values())))
    path = [
        step for committed_steps in viterbi.best_path(text) for step in committed_steps
    ]
    position = 0
    for length, _, piece_id in path:
        assert piece_id is None or text.startswith(pieces[piece_id], position)
        position += length
    assert position == len(text)
    assert sum(step[1] for step in path) == compute_viterbi_score(
        text, scores, min(scores.values()) - 10
    )


def test_token_ids_are_committed_incrementally(piece_model):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(piece_model))
    viterbi = build_viterbi(processor)
    commits = viterbi.best_path(generate_text("unspaced", 5000).replace(" ", ""))
    assert (
        max(sum(step[0] for step in steps) for steps in commits) <= 4 * viterbi.window
    )


def test_non_converging_paths_are_resolved_at_end_of_input():
    viterbi = StreamingViterbi({0: "b", 1: "ba", 2: "aa"}, {0: -1, 1: -1, 2: -1})
    for repeats, first_id in [(1000, 0), (1001, 1)]:
        path = [
            step[2]
            for steps in viterbi.best_path("b" + "a" * repeats)
            for step in steps
        ]
        assert path == [first_id, *[2] * 500]


@pytest.mark.parametrize("spans_words", [False, True])
def test_unigram_encoding_matches_sentencepiece(spark, tmp_path, spans_words):
    rng = random.Random(1)
    words = generate_text(2, 200, "abc").split()
    pieces = ["a", "b", "c", "▁", *words, *(f"▁{word[:3]}" for word in words)]
    pieces += ["a▁b", "c▁"] * spans_words
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    docs = create_documents_df(
        spark, [generate_text(n, 30, "aabbccé ") for n in range(40)]
    ).coalesce(2)
    for row in encode_pieces(docs, model_path).collect():
        # Segmentations with tied scores contain the same pieces in a different order.
        assert sorted(row.ids) == sorted(processor.encode(row.text))
        assert processor.decode(row.ids) == row.text


def test_query_matches_sentencepiece(spark, data_dir, sample_documents, piece_model):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(piece_model))
    rows = queries.piece_ids(spark, data_dir).collect()
    assert len(rows) == len(sample_documents)
    for row in rows:
        assert row.ids == processor.encode(sample_documents[row.doc_id]["text"])
        assert row.round_trip and row.n_tokens == len(row.ids)


def test_bpe_encoding_matches_sentencepiece_on_arbitrary_pieces(spark, piece_model):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(piece_model))
    rng = random.Random(5)
    pieces = [
        piece.replace("▁", " ")
        for piece in processor.id_to_piece(list(range(259, 32000)))
    ]
    texts = ["".join(rng.choices(pieces, k=200)) for _ in range(100)]
    texts += [text.replace(" ", "") for text in texts[:20]]
    texts += [f"x{char * length}y" for char in " =-.*a\r" for length in range(70)]
    texts += [text for text in EDGE_CASE_TEXTS if text and "▁" not in text]
    for row in encode_pieces(
        create_documents_df(spark, texts).coalesce(2), piece_model
    ).collect():
        assert row.ids == processor.encode(row.text), row.text


def test_round_trips_edge_cases_and_empty_input(awkward, no_documents, piece_model):
    encoded_df = encode_pieces(awkward, piece_model, verify=True)
    rows = decode_pieces(encoded_df, piece_model, text_col="decoded").collect()
    assert len(rows) == awkward.count()
    assert all(row.round_trip and row.decoded == (row.text or "") for row in rows)
    assert all(bool(row.ids) == bool(row.text) for row in rows)
    assert (
        decode_pieces(encode_pieces(no_documents, piece_model), piece_model).count()
        == 0
    )


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    id_lists = [None, [], [1, 264, 2], [264, None], [264, -1, 99999, 0], [3 + 0xFF]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded_texts = [row.text for row in decode_pieces(ids_df, piece_model).collect()]
    assert decoded_texts == ["", "", "a", "a\ufffd", "a" + "\ufffd" * 3, "\ufffd"]


def test_rejects_lossy_model(no_documents, tmp_path):
    model_path = tmp_path / "lossy.model"
    model_path.write_bytes(build_unigram_model({"a": -1.5}, byte_fallback=False))
    with pytest.raises(ValueError, match="lose text"):
        encode_pieces(no_documents, model_path)
