"""Helpers for tokenizer files, which are read on the driver and shipped to the executors."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece

SPACE_MARK = "▁"

# Every SentencePiece normalisation mode modifies some part of this string.
_NORMALISATION_PROBE = (
    "A  \N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT}\t\xa0\n "
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def load_sentencepiece_model(
    model_bytes: bytes,
) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece model from the contents of a .model file."""
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def text_pieces(model: sentencepiece.SentencePieceProcessor) -> dict[int, str]:
    """Map the id of each non-special piece to its text, replacing `SPACE_MARK` with a space."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = list(range(model.get_piece_size()))
    special_flags = zip(*(check(ids) for check in special_checks))
    return {
        piece_id: piece.replace(SPACE_MARK, " ")
        for piece_id, piece, flags in zip(ids, model.id_to_piece(ids), special_flags)
        if not any(flags)
    }


def byte_piece_ids(model: sentencepiece.SentencePieceProcessor) -> list[int]:
    """Return the piece ids for bytes 0 to 255 in a model with byte fallback."""
    return [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]


def is_lossless(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether the model has byte fallback and no normalisation beyond a leading space."""
    normalised = model.normalize(_NORMALISATION_PROBE).replace(SPACE_MARK, " ")
    is_unchanged = normalised.removeprefix(" ") == _NORMALISATION_PROBE
    return is_unchanged and all(map(model.is_byte, byte_piece_ids(model)))
