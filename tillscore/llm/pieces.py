"""SentencePiece encoding with streaming Viterbi search, and lossless decoding.

Both unigram and BPE models produce the same ids as the SentencePiece library. For a unigram model
the search sums log probabilities. A BPE model has merge ranks instead, which are not additive.
However, a piece sequence is the BPE output if and only if every adjacent pair is the BPE output for
its own concatenated text, because the first merge across a boundary would also occur within that
pair. The same search therefore runs with all other adjacent pairs disallowed, which leaves one path
to each boundary.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillscore.llm.batches import BATCH_BYTES, iter_batch_slices, map_texts
from tillscore.llm.columns import column
from tillscore.llm.viterbi import StreamingViterbi
from tillscore.llm.vocabulary import (
    SPACE_MARK,
    byte_piece_ids,
    is_lossless,
    load_sentencepiece_model,
    text_pieces,
)

_WORD_END_PATTERN = re.compile(r"(?<=[^ ]) |\Z")
_CHUNK_CHARS = 2**16
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_WORD_CHARS = 32


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding piece `ids` and `n_tokens`; no special tokens are added.

    With `verify`, the ids are decoded again and `round_trip` reports whether the result equals the
    input. Out-of-vocabulary characters fall back to byte pieces, as does U+2581, which the library
    would convert to a space. The model must have byte fallback and must not normalise text.
    User-defined symbols get no special treatment.

    Returns one row per input row, including duplicates and rows with nulls. Null and empty texts
    have no ids. Ties between segmentations go to the one with the longer last piece. Existing
    columns with the output names are overwritten.
    """
    model_bytes = _read_model(model_path)
    schema = "ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return map_texts(
        docs, text_col, schema, partial(_BatchEncoder, model_bytes, verify)
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's piece ids into `text_col`.

    A null or empty list decodes to an empty string, and control ids are skipped. Null, unknown and
    out-of-range ids, and invalid UTF-8 bytes, decode to U+FFFD.
    """
    model_bytes = _read_model(model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _Decoder(load_sentencepiece_model(model_bytes))
        for ids in batches:
            lengths = ids.value_lengths().fill_null(0).to_numpy()
            yield from (
                decode(ids[batch_slice])
                for batch_slice in iter_batch_slices(lengths, BATCH_BYTES)
            )

    decode_udf = arrow_udf(decode_batches, "string")
    return df.withColumn(text_col, decode_udf(column(ids_col)))


def build_viterbi(model) -> StreamingViterbi:
    """Build a Viterbi search that reproduces a loaded SentencePiece model's segmentation."""
    pieces = text_pieces(model)
    scores = dict(zip(pieces, model.get_score(list(pieces))))
    is_bpe = all(score.is_integer() for score in scores.values())
    if not is_bpe:
        return StreamingViterbi(pieces, scores)
    return StreamingViterbi(
        pieces, dict.fromkeys(pieces, 0.0), _MergePairCache(pieces, scores)
    )


def _read_model(path: str | Path) -> bytes:
    model_bytes = Path(path).read_bytes()
    if not is_lossless(load_sentencepiece_model(model_bytes)):
        raise ValueError(
            f"{path} normalises texts or lacks byte fallback, so it would lose text"
        )
    return model_bytes


def _get_text_prefix(model) -> str:
    return " " if model.normalize("a").startswith(SPACE_MARK) else ""


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern | None:
    """Build a pre-tokenization regex matching spans whose boundaries no piece can cross.

    All Viterbi paths converge at the end of each span. Characters are grouped into connected
    components, where two characters are linked if they are adjacent in some piece. Returns None if
    any piece has a space after a non-space character.
    """
    adjacent_pairs = {pair for piece in pieces for pair in pairwise(piece.lstrip(" "))}
    if any(" " in pair for pair in adjacent_pairs):
        return None
    component_by_char: dict[str, frozenset[str]] = {}
    for pair in adjacent_pairs:
        if pair[0] not in component_by_char.get(pair[1], ()):
            component = frozenset(pair).union(
                *(component_by_char.get(char, ()) for char in pair)
            )
            component_by_char |= dict.fromkeys(component, component)
    components = sorted(set(component_by_char.values()), key=len, reverse=True)
    alternatives = "".join(
        f"[{re.escape(''.join(sorted(component)))}]+|" for component in components
    )
    return re.compile(f" *+(?:{alternatives}[^ ])| +")


class _MergePairCache(dict):
    """Cache of whether BPE on the concatenated text of two pieces yields those same pieces.

    Keys are pairs of piece ids. The first id is None if there is no preceding piece.
    """

    def __init__(self, pieces: Mapping[int, str], scores: Mapping[int, float]):
        super().__init__()
        self._pieces = pieces
        self._ranks = {pieces[piece_id]: -score for piece_id, score in scores.items()}

    def __missing__(self, ids: tuple[int | None, int]) -> bool:
        adjacent_pieces = [
            self._pieces[piece_id] for piece_id in ids if piece_id is not None
        ]
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(
            ids, self._merged("".join(adjacent_pieces)) == adjacent_pieces
        )

    def _merged(self, text: str) -> list[str]:
        symbols, ranks = list(text), self._ranks
        while True:
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            merges = [
                (ranks[pair], index, pair) for index, pair in pairs if pair in ranks
            ]
            if not merges:
                return symbols
            _, index, pair = min(merges)
            symbols[index : index + 2] = [pair]


class _WordIdCache(dict):
    """Bounded cache from a text span to its packed piece ids. Only short words are stored."""

    def __init__(self, model):
        super().__init__()
        self._viterbi = build_viterbi(model)
        self._bytes = byte_piece_ids(model)

    def __missing__(self, word: str) -> bytes:
        ids, position = array("i"), 0
        for path_segment in self._viterbi.best_path(word):
            for length, _, piece_id in path_segment:
                if piece_id is None:
                    ids.extend([self._bytes[byte] for byte in word[position].encode()])
                else:
                    ids.append(piece_id)
                position += length
        packed_ids = ids.tobytes()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[word] = packed_ids
        return packed_ids


class _BatchEncoder:
    def __init__(self, content: bytes, verify: bool):
        model = load_sentencepiece_model(content)
        self._prefix = _get_text_prefix(model)
        self._word_ids = _WordIdCache(model)
        self._decode = _Decoder(model) if verify else None
        self._words = _build_word_pattern(text_pieces(model).values())

    def __call__(self, texts: pa.Array) -> list:
        packed_ids = [b"".join(self._encode(text)) for text in texts.to_pylist()]
        n_tokens = np.fromiter(map(len, packed_ids), np.int64) // 4
        offsets = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )
        round_trip_cols = [pc.equal(self._decode(ids), texts)] if self._decode else []
        return [ids, n_tokens, *round_trip_cols]

    def _encode(self, text: str) -> Iterator[bytes]:
        text = text and self._prefix + text
        if self._words is None:
            yield self._word_ids[text]
            return
        start = 0
        while start < len(text):
            stop = _WORD_END_PATTERN.search(text, start + _CHUNK_CHARS).start()
            yield b"".join(
                map(self._word_ids.__getitem__, self._words.findall(text, start, stop))
            )
            start = stop


class _Decoder:
    def __init__(self, model):
        self._prefix = _get_text_prefix(model)
        self._unknown = model.unk_id()
        bytes_by_id = {
            piece_id: piece.encode() for piece_id, piece in text_pieces(model).items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(byte_piece_ids(model))
        }
        bytes_by_id[self._unknown] = "\N{REPLACEMENT CHARACTER}".encode()
        self._spellings = pa.array(
            [
                bytes_by_id.get(piece_id, b"")
                for piece_id in range(model.get_piece_size())
            ]
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, self._unknown
        )
        end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        offsets = np.concatenate([[0], end_offsets]).astype(np.int32)
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(flat_ids)), b""
        )
        texts = (raw.decode(errors="replace") for raw in text_bytes.to_pylist())
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )
