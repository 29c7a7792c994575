import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import when

from tests.llm.corpus import create_documents_df, generate_text
from tillscore.llm import queries
from tillscore.llm.language import (
    identify_language,
    make_codewords,
    train_language_model,
)


def generate_language_text(language, seed, num_words=40):
    """Generate text in a synthetic language. All such languages share the same alphabet."""
    syllables = generate_text(language, 30, "aeioukmnrst").split()
    rng = random.Random(seed)
    return " ".join(
        "".join(s[:3] for s in rng.choices(syllables, k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.train_on_training_split(queries.read_documents(spark, data_dir))


def test_query_is_accurate_on_held_out_documents(spark, data_dir, sample_documents):
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert len(rows) == len(sample_documents)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        r.lang_pred == sample_documents[r.doc_id]["lang"] for r in rows if r.held_out
    ]
    assert np.mean(is_correct) > 0.98
    assert np.mean([row.ambiguous for row in rows]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, model):
    docs = queries.read_documents(spark, data_dir)
    relabelled_df = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(docs.lang)
    )
    retrained_model = queries.train_on_training_split(relabelled_df.repartition(3))
    assert retrained_model.languages == model.languages
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-5)


def test_learns_many_languages_from_bounded_sample(spark):
    labels = [f"l{n % 12}" for n in range(1200)]
    texts = [generate_language_text(label, n) for n, label in enumerate(labels)]
    docs = create_documents_df(spark, texts, lang=labels).coalesce(2)
    trained_model = train_language_model(
        docs.filter("doc_id < 900"), texts_per_language=25
    )
    rows = identify_language(docs.filter("doc_id >= 900"), trained_model).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_training_ignores_duplicates_and_texts_without_letters(spark):
    labels = ["first", "second"] * 5
    texts = [generate_language_text(label, n) for n, label in enumerate(labels)]
    noise_texts = [texts[0]] * 2000 + [str(n) for n in range(2000)] + [None]
    clean_df = create_documents_df(spark, texts, lang=labels)
    noisy_df = clean_df.union(
        create_documents_df(spark, noise_texts, lang=["first"] * len(noise_texts))
    )
    expected, actual = (
        train_language_model(docs.coalesce(2), 10) for docs in (clean_df, noisy_df)
    )
    assert actual.languages == ("first", "second")
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-5)


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 10), (60, 15)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = make_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_scores_ties_equally(model):
    for language_index, codeword in enumerate(model.codewords):
        margins = 5.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(margins).argmax(axis=1) == language_index).all()
    scores = model.decode(5.0 * model.codewords[:2].sum(axis=0, keepdims=True))[0]
    assert abs(scores[0] - scores[1]) < 0.05 and scores[:2].sum() > 0.8


def test_handles_edge_cases_and_empty_input(awkward, no_documents, model):
    rows = identify_language(awkward, model).collect()
    assert len(rows) == awkward.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
    assert identify_language(no_documents, model).count() == 0


def test_handles_single_language_and_empty_models(awkward, no_documents):
    single_language_rows = identify_language(
        awkward, train_language_model(awkward)
    ).collect()
    assert {row[-3:] for row in single_language_rows} == {
        ("en", 1, False),
        ("und", 0, True),
    }
    empty_model_rows = identify_language(
        awkward, train_language_model(no_documents)
    ).collect()
    assert {row[-3:] for row in empty_model_rows} == {("und", 0, True)}
