"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier over hashed byte n-grams predicts each bit.
A text is assigned the language whose codeword is nearest to those predictions, which corrects a few
wrong bits. The distance is the per-bit logistic loss, weighted by the classifier's accuracy on that
language (Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding",
2008). A text that is almost as close to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    signum,
)

from tillscore.llm.batches import map_texts
from tillscore.llm.columns import column, text_or_empty, uniform
from tillscore.storage.workspace import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 2**16
_SMOOTHING_WEIGHT = 0.05
# Map ASCII digits, punctuation and whitespace to spaces, so they only act as word separators.
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier.

    `codewords` (+1 or -1) and `reliability` are indexed by language and bit, and `weights` by hash
    bucket and bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier margin for each text and bit, roughly in standard deviations."""
        margins = np.zeros((len(texts), self.codewords.shape[1]))
        for row, text in zip(margins, _to_lowercase_bytes(texts)):
            num_ngrams = 0
            for buckets in _iter_ngram_buckets(text):
                row += np.ones(len(buckets), np.float32) @ self.weights.take(
                    buckets, axis=0
                )
                num_ngrams += len(buckets)
            row /= math.sqrt(max(num_ngrams, 1))
        return margins

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities per text, as a softmin of the loss-weighted distances."""
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on the rows that have a label and at least one letter; ignore the others.

    The training set is bounded: hash-based sampling selects about `texts_per_language` distinct
    texts per language (or all, if there are fewer), regardless of duplicates. The model has a fixed
    size for up to `MAX_LANGUAGES` languages. If no row is usable, the model has no languages.
    """
    sample_df = materialise(
        _sample_training_texts(docs, texts_per_language, text_col, lang_col), "labelled"
    )
    profiles_df = sample_df.groupBy("lang").applyInArrow(
        _build_language_profile, "lang string, profile binary"
    )
    profile_rows = sorted(profiles_df.collect())
    profiles = np.array(
        [np.frombuffer(row.profile, np.float32) for row in profile_rows]
    )

    codewords = make_codewords(len(profile_rows))
    weights = np.zeros((_NUM_BUCKETS, codewords.shape[1]), np.float32)
    for bit, signs in enumerate(codewords.T):
        weights[:, bit] = _train_binary_classifier(
            profiles[signs > 0], profiles[signs < 0]
        )
    languages = tuple(row.lang for row in profile_rows)
    model = LanguageModel(languages, codewords, weights, np.zeros(codewords.shape))
    return (
        replace(model, reliability=_compute_reliability(model, sample_df))
        if codewords.size
        else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous`, using only each row's full text.

    A text is ambiguous if its top score exceeds the runner-up by less than `min_lead`. Ties go to
    the language that sorts first. A text that is null or has no letters is `UNDETERMINED`, with
    score 0, and ambiguous. The same applies to every text if the model has no languages.

    Returns one row per input row, including duplicates and rows with nulls. Existing columns with
    the output names are overwritten.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return map_texts(docs, text_col, schema, lambda: partial(_predict, model, min_lead))


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter, which language identification requires."""
    return text.rlike(_LETTER_PATTERN)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to 6 languages, else the best of 200 random balanced ones."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _sample_training_texts(
    docs: DataFrame, texts_per_language: int, text_col: str, lang_col: str
) -> DataFrame:
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).filter(col("lang").isNotNull() & has_letter(col("text")))
    distinct_count = greatest(approx_count_distinct("text"), lit(1))
    lang_counts = (
        labelled_df.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} different labels")
    fractions = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([texts_per_language / count for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )
    sample_df = labelled_df.filter(uniform(col("text")) < fractions[col("lang")])
    return sample_df.select("lang", make_valid_utf8("text").alias("text")).distinct()


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the 2- to 4-byte n-grams at each offset, one chunk at a time."""
    padding = b" " * (_MAX_NGRAM_LENGTH - 1)
    padded = np.frombuffer(
        b" " + text.translate(_LETTERS_ONLY_TABLE).strip() + padding, np.uint8
    )
    is_space = padded == 32
    is_repeated_space = np.append(False, is_space[1:] & is_space[:-1])
    is_repeated_space[-len(padding) :] = False
    padded = padded[~is_repeated_space]
    for start in range(0, len(padded) - len(padding), _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + len(padding)].astype(np.uint32)
        count = len(chunk) - len(padding)
        ngrams = [chunk[:count]]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1] << 8 | chunk[shift : shift + count])
        yield np.concatenate(ngrams[1:]) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)


def _build_language_profile(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the relative frequency of each hash bucket for one language.

    Counts are scaled sublinearly so that repetitive texts do not dominate.
    """
    counts = np.zeros(_NUM_BUCKETS)
    for batch in batches:
        for text in _to_lowercase_bytes(batch["text"]):
            for buckets in _iter_ngram_buckets(text):
                unique_buckets, bucket_counts = np.unique(buckets, return_counts=True)
                counts[unique_buckets] += bucket_counts**0.75
    profile = (counts / counts.sum()).astype(np.float32).tobytes()
    yield pa.record_batch({"lang": [key[0].as_py()], "profile": [profile]})


def _train_binary_classifier(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights that separate two classes of language profiles.

    The decision boundary lies midway between the lowest-scoring positive profile and the
    highest-scoring negative one.
    """
    positive_mean = positive.mean(axis=0)
    negative_mean = negative.mean(axis=0)
    pooled_mean = (positive_mean + negative_mean) / 2
    smoothing = _SMOOTHING_WEIGHT * (pooled_mean + 1 / _NUM_BUCKETS)
    weights = np.log(positive_mean + smoothing) - np.log(negative_mean + smoothing)
    weights -= ((positive @ weights).min() + (negative @ weights).max()) / 2
    weights[pooled_mean == 0] = 0
    return weights / max(math.sqrt(pooled_mean @ weights**2), 1e-9)


def _compute_reliability(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Return each classifier's accuracy on each language, normalised to sum to 1 per language."""
    margins_df = map_texts(
        sample_df,
        "text",
        "margins array<double>",
        lambda: lambda t: [model.margins(t).tolist()],
    )
    votes_df = margins_df.select("lang", posexplode("margins").alias("bit", "margin"))
    accuracy = np.zeros(model.codewords.shape)
    vote_totals_df = votes_df.groupBy("lang", "bit").agg(
        F.sum(signum("margin")), F.count("*")
    )
    for lang, bit, net_votes, num_texts in vote_totals_df.collect():
        lang_index = model.languages.index(lang)
        num_correct = (num_texts + net_votes * model.codewords[lang_index, bit]) / 2
        accuracy[lang_index, bit] = (num_correct + 1) / (num_texts + 2)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _predict(model: LanguageModel, min_lead: float, texts: pa.Array):
    # Column 0 represents UNDETERMINED; argmax selects it only when all scores are 0.
    scores = np.zeros((len(texts), 1 + max(len(model.languages), 1)))
    if model.languages:
        contains_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        scores[:, 1:] = model.decode(model.margins(texts)) * contains_letter[:, None]
    second_score, best_score = np.sort(scores, axis=1)[:, -2:].T
    labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
    return (
        labels,
        best_score,
        (best_score == 0) | (best_score - second_score < min_lead),
    )
