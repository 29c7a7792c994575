"""Text metrics used by the quality rules, computed in one vectorised pass over the full texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillscore.llm.batches import map_texts

REPEAT_WINDOW = 8

TEXT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with upper-case but no lower-case letters",
    "n_distinct_words": "different words",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines, ended by line feeds, that have a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "dup_line_chars": "code points in those lines",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


def compute_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a long column for each metric in `TEXT_METRICS`. Null texts are treated as empty."""
    schema = ", ".join(f"{name} long" for name in TEXT_METRICS)
    return map_texts(docs, text_col, schema, lambda: _compute_batch_metrics)


class _EncodedSegments:
    """The words or lines of a batch of texts, dictionary-encoded as indices into `distinct`."""

    def __init__(self, segments_per_text: pa.ListArray):
        encoded = segments_per_text.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(self.distinct)).to_numpy() > 0
        )
        indices = encoded.indices.to_numpy()
        self._texts = len(segments_per_text)
        self._owners = segments_per_text.value_parent_indices().to_numpy()[
            has_word[indices]
        ]
        self._numbers = indices[has_word[indices]]
        # Two segments share a code if and only if they are equal and belong to the same text.
        self.codes = _factorize_pairs(self._owners, self._numbers)

    def each(self, dictionary_values: pa.Array) -> np.ndarray:
        return dictionary_values.to_numpy(zero_copy_only=False)[self._numbers]

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self._owners, values, self._texts).astype(np.int64)

    def is_first(self) -> np.ndarray:
        return np.diff(np.maximum.accumulate(self.codes), prepend=-1) > 0


def _compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = _EncodedSegments(pc.ascii_split_whitespace(texts))
    lines = _EncodedSegments(pc.split_pattern(texts, "\n"))
    is_duplicate_line = ~lines.is_first()

    def count_matching_lines(pattern: str) -> np.ndarray:
        return lines.total(
            lines.each(pc.match_substring_regex(lines.distinct, pattern))
        )

    def sum_over_words(func, *args) -> np.ndarray:
        return words.total(words.each(func(words.distinct, *args)))

    metrics = {
        "n_words": words.total(),
        "word_chars": sum_over_words(pc.utf8_length),
        "n_symbols": sum_over_words(pc.count_substring_regex, "[#*$%&|<>]"),
        "n_letter_words": sum_over_words(pc.match_substring_regex, r"\pL"),
        "n_capital_words": sum_over_words(pc.utf8_is_upper),
        "n_distinct_words": words.total(words.is_first()),
        "n_repeat_words": words.total(
            _repeated_window_mask(words.codes, REPEAT_WINDOW)
        ),
        "n_lines": lines.total(),
        "n_dup_lines": lines.total(is_duplicate_line),
        "dup_line_chars": lines.total(
            lines.each(pc.utf8_length(lines.distinct)) * is_duplicate_line
        ),
        "n_bullet_lines": count_matching_lines("^\\s*[-*•‣◦]\\s"),
        "n_ellipsis_lines": count_matching_lines("(\\.\\.\\.|…)\\s*$"),
    }
    return [metrics[name] for name in TEXT_METRICS]


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based code, in order of first appearance."""
    pairs = (left.astype(np.int64) << 32) | right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _repeated_window_mask(codes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions covered by an n-gram of `window_size` codes that repeats.

    N-grams are encoded by prefix doubling, so comparisons are exact rather than hash-based. An
    n-gram that spans two texts cannot repeat, because each text has its own codes.
    """
    if len(codes) <= window_size:
        return np.zeros(len(codes), bool)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        codes = _factorize_pairs(codes[:-step], codes[step:])
        width += step
    is_repeat_start = np.bincount(codes)[codes] > 1
    return np.convolve(is_repeat_start, np.ones(window_size)) > 0
