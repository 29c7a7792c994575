"""Parse former staff lists: one JSON object per file, such as {"former_staff": ["A. Leaver"]}."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from tillscore.sources.uploads import UNREADABLE, RejectedFile, parse_on_executors

LIST_KEY = "former_staff"


def parse_exclusion_uploads(uploads: DataFrame) -> DataFrame:
    """Return one `staff_name` row per list entry, numbered by its position in the list.

    Spark's JSON reader would coerce numbers to strings and ignore trailing text. These lists
    determine who appears in the reports, so they are validated strictly instead.
    """
    return parse_on_executors(uploads, _entries, "staff_name string")


def _entries(_path: str, body: bytes) -> list[tuple]:
    try:
        document = json.loads(body.decode(), parse_constant=_refuse_constant)
    except (ValueError, RecursionError) as error:
        raise RejectedFile(UNREADABLE, f"not valid JSON: {error}") from error
    if not isinstance(document, dict):
        raise RejectedFile(UNREADABLE, "not a JSON object")
    names = document.get(LIST_KEY, [])
    if not isinstance(names, list) or not all(
        isinstance(name, str | None) for name in names
    ):
        raise RejectedFile(UNREADABLE, f"{LIST_KEY} is not an array of names")
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    sanitised_names = (
        name and name.encode(errors="replace").decode() for name in names
    )
    return list(enumerate(sanitised_names, start=1))


def _refuse_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON value")
