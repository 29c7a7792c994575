"""Write unformatted XLSX workbooks on executors, using only the standard library."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

MAX_ROWS = 1_048_576

# Office Open XML namespaces and content types.
_OOXML_BASE_URL = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"

# Characters that are illegal in XML, and literal text that looks like an _xHHHH_ escape sequence.
_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4}_)"
)

Row = Sequence[str | int | float | None]


def build_workbook(sheets: Iterable[tuple[str, Iterable[Row]]]) -> bytes:
    """Build a workbook of named sheets, streaming rows into the zip. Text is never a formula."""
    buffer, sheet_names = io.BytesIO(), []
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:

        def write_part(part: str, *fragments: Iterable[str]) -> None:
            with io.TextIOWrapper(
                archive.open(part, "w"), "utf-8", newline=""
            ) as stream:
                stream.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>')
                for fragment in fragments:
                    stream.writelines(fragment)

        for name, rows in sheets:
            sheet_names.append(name)
            open_tags, close_tags = (
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>',
                "</sheetData></worksheet>",
            )
            write_part(
                f"xl/worksheets/sheet{len(sheet_names)}.xml",
                [open_tags],
                _rows(rows),
                [close_tags],
            )
        for part, content in _build_package_parts(sheet_names).items():
            write_part(part, [content])
    return buffer.getvalue()


def _rows(rows: Iterable[Row]) -> Iterator[str]:
    for row_no, row in enumerate(rows, 1):
        if row_no > MAX_ROWS or len(row) > 26:
            raise ValueError(f"a sheet can have {MAX_ROWS} rows, and here 26 columns")
        cells = (
            _cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        yield f'<row r="{row_no}">{"".join(cells)}</row>'


def _cell_xml(cell_ref: str, value: str | int | float | None) -> str:
    if value in (None, ""):
        return f'<c r="{cell_ref}"/>'
    if not isinstance(value, str):
        return f'<c r="{cell_ref}"><v>{value!r}</v></c>'
    text = escape(
        _ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", value),
        {"\r": "&#13;"},
    )
    return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _build_package_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the content-type, workbook and relationship parts that reference the sheets."""
    sheet_parts = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(sheet_names) + 1)
    ]
    content_types = {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(sheet_parts, "worksheet"),
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{content_type}+xml"/>'
        for part, content_type in content_types.items()
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_OOXML_BASE_URL}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml("worksheet", sheet_parts),
    }


def _relationships_xml(rel_type: str, targets: list[str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'
