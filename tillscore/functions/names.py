"""Normalisation of staff names, the only staff join key shared by the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, when

_PLAIN_WORDS_PATTERN = r"\A(?>\w+)(?: \w+)*+\z"


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def name_key(name: Column) -> Column:
    """Normalise a name into the join key used to match the former staff list.

    Strips and lowercases the name, removes punctuation and combining marks, and collapses runs of
    whitespace to one space. The result is not stripped again, so "A B ." becomes "a b ". Null
    becomes the empty string.
    """
    cleaned = regexp_replace(
        lower(strip_white_space(name)), r"(?U)[^\p{L}\p{N}_\s]", ""
    )
    # Fast path: most names are plain ASCII words, so one regex match avoids three replacements.
    ascii_key = when(name.rlike(_PLAIN_WORDS_PATTERN), lower(name))
    return coalesce(ascii_key, regexp_replace(cleaned, r"(?U)\s+", " "), lit(""))
