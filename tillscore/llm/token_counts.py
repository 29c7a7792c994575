"""Exact token counts from a tokenizer's own library, in bounded memory.

Texts are encoded in batches of equal bytes, and only lengths leave Python. A long text is first cut
at boundaries that no token can cross, so its parts have as many tokens as the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from tillscore.llm.batches import BATCH_BYTES, iter_batch_slices, map_texts
from tillscore.llm.vocabulary import (
    SPACE_MARK,
    is_lossless,
    load_sentencepiece_model,
    text_pieces,
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text_col: str = "text",
    part_chars: int = 256,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for a SentencePiece .model or a `tokenizers` .json.

    No special tokens are added, and nothing is truncated or padded. Texts are cut at the first safe
    boundary after every `part_chars` characters; a stretch without one is encoded whole. Neither
    size changes a count.

    Every input row gives one output row, also if it is repeated or has nulls. Null and empty texts
    have no bytes and no tokens. Input columns with the two names are replaced.
    """
    path = Path(tokenizer_path)
    counter_type = {".model": _SentencePieceCounter, ".json": _HuggingFaceCounter}.get(
        path.suffix
    )
    if counter_type is None:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    if part_chars < 1:
        raise ValueError("part_chars must be positive")
    content = path.read_bytes()
    return map_texts(
        docs,
        text_col,
        "n_bytes long, n_tokens long",
        lambda: partial(
            _count_batch_tokens, counter_type(content), part_chars, batch_bytes
        ),
        batch_bytes,
    )


class _SentencePieceCounter:
    """SentencePiece, which can be cut between any two characters that no piece has side by side."""

    def __init__(self, content: bytes):
        self._model = load_sentencepiece_model(content)
        pieces = text_pieces(self._model).values()
        self._can_cut = is_lossless(self._model)
        self._joined = {
            piece[at : at + 2] for piece in pieces for at in range(len(piece) - 1)
        }
        # The library puts a space before every text. A character that is in no piece keeps that
        # space apart from a later part of a text, at a known number of tokens.
        used = set("".join(pieces))
        self._fence = next(
            chr(code) for code in range(0xF0000, 0x110000) if chr(code) not in used
        )
        self._fence_tokens = len(self._model.encode(self._fence))

    def next_cut(self, text: str, start: int) -> int:
        for at in range(start, len(text)) if self._can_cut else ():
            if text[at - 1 : at + 1].replace(SPACE_MARK, " ") not in self._joined:
                return at
        return len(text)

    def lengths(self, parts: list[str], continues: np.ndarray) -> np.ndarray:
        fenced = [
            self._fence + part if later else part
            for part, later in zip(parts, continues)
        ]
        lengths = np.fromiter(
            map(len, self._model.encode(fenced, num_threads=1)), np.int64
        )
        return lengths - self._fence_tokens * continues


class _HuggingFaceCounter:
    """A `tokenizers` model, which can be cut before a space between two words.

    That holds if it splits words before merging and marks no start of text, which a probe tests.
    """

    _BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
    _PROBE = ["One", " of", " the", " 12", " cafés", " in", " a", " row"]

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, *words = self._encode(["".join(self._PROBE), *self._PROBE])
        adds_up = whole.ids == [token for word in words for token in word.ids]
        self._can_cut = adds_up and self._tokenizer.pre_tokenizer is not None

    def next_cut(self, text: str, start: int) -> int:
        boundary = self._can_cut and self._BOUNDARY.search(text, start)
        return boundary.start() if boundary else len(text)

    def lengths(self, parts: list[str], continues: np.ndarray) -> np.ndarray:
        return np.fromiter(map(len, self._encode(parts)), np.int64)

    def _encode(self, texts: list[str]) -> list[tokenizers.Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _count_batch_tokens(counter, part_chars: int, batch_bytes: int, texts: pa.Array):
    owners, continues, parts = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        for number, part in enumerate(_split_text(counter, text, part_chars)):
            owners.append(row)
            continues.append(number > 0)
            parts.append(part)

    n_tokens = np.zeros(len(texts), np.int64)
    for batch in iter_batch_slices([len(part.encode()) for part in parts], batch_bytes):
        lengths = counter.lengths(parts[batch], np.array(continues[batch]))
        np.add.at(n_tokens, owners[batch], lengths)
    return pc.binary_length(texts).cast(pa.int64()), n_tokens


def _split_text(counter, text: str, part_chars: int) -> Iterator[str]:
    start = 0
    while start < len(text):
        stop = counter.next_cut(text, start + part_chars)
        yield text[start:stop]
        start = stop
