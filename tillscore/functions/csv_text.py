"""CSV record and cell parsing with column expressions.

Spark's CSV source maps every file to the first file's header by position, cannot reject a whole
file, and reads a multiline file in a single task. The exports need per-file headers, file-level
rejection and parallel parsing, so their text is split with these expressions instead.

A cell that starts with a double quote may contain commas, doubled quotes and line breaks. Other
quotes and all backslashes are literal text. Records end in LF or CRLF. All repeated groups in the
patterns are possessive, which keeps matching linear-time and avoids stack overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED = rf'"{_QUOTED_TEXT}"'
_QUOTED_OR_UNTERMINATED = rf"{_QUOTED}?"

_RECORD = rf'(?:{_QUOTED_OR_UNTERMINATED})?+(?:[^"\r\n]+|(?<=,){_QUOTED_OR_UNTERMINATED}|"|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_RECORD})"
_NEXT_CELL = rf"\G,((?:{_QUOTED})?+[^,]*)"
_ALL_QUOTES_CLOSED = rf'\A(?:[^"]+|(?<![^,]){_QUOTED}|(?<=[^,])")*+\z'


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping a leading byte order mark and empty lines."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def ends_inside_quotes(record: Column) -> Column:
    """Return whether the text, parsed from a record boundary, has an unterminated quoted cell."""
    return record.contains('"') & ~record.rlike(_ALL_QUOTES_CLOSED)


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving quotes so callers unquote only the cells they need."""
    quote_aware_cells = regexp_extract_all(concat(lit(","), record), lit(_NEXT_CELL), 1)
    return when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones, keeping text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(cell, pattern, 2))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
