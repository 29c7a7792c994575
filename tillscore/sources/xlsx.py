"""Read stored worksheet cell values on executors, using only the standard library."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

Cell = str | int | float | None


class Workbook:
    """An XLSX reader. For corrupt files, errors from the zip or XML parser propagate."""

    def __init__(self, body: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(body))
        main_part = self._related("")["officeDocument"]
        self._parts = self._related(main_part)
        root = self._parse(main_part)
        self._ns = root.tag.removesuffix("workbook")
        self._sheet_ids = {
            sheet.get("name"): next(v for k, v in sheet.items() if k.endswith("}id"))
            for sheet in root.find(f"{self._ns}sheets")
        }
        self.counts_from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iter(f"{self._ns}workbookPr")
        )

    def has_sheet(self, name: str) -> bool:
        """Return whether a sheet with this exact name exists."""
        return name in self._sheet_ids

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield (row number, cells by column) for each non-empty row. Error cells are None."""
        shared_strings = {}
        if "sharedStrings" in self._parts:
            items = self._parse(self._parts["sharedStrings"]).findall(f"{self._ns}si")
            shared_strings = dict(enumerate(map(self._text, items)))
        row_tag, row_no = f"{self._ns}row", 0
        with self._archive.open(self._parts[self._sheet_ids[sheet_name]]) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag == row_tag:
                    row_no = int(element.get("r", row_no + 1))
                    if row_no not in range(1, 2**31):
                        raise ValueError(f"impossible row number {row_no}")
                    if cells := self._cells(element, shared_strings):
                        yield row_no, cells
                    element.clear()

    def _cells(
        self, row: ElementTree.Element, shared_strings: dict[int, str]
    ) -> dict[int, Cell]:
        cells, column = {}, 0
        for cell in row.findall(f"{self._ns}c"):
            column = _column_number(cell.get("r")) if cell.get("r") else column + 1
            value = self._value(cell, shared_strings)
            if value != "":
                cells[column] = value
        return cells

    def _value(self, cell: ElementTree.Element, shared_strings: dict[int, str]) -> Cell:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._ns}is")))
        if not raw_value:
            return ""
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type == "n":
            return int(raw_value) if raw_value.isdigit() else float(raw_value)
        if cell_type == "b":
            return str(raw_value == "1")
        return None if cell_type == "e" else raw_value

    def _text(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(f"{self._ns}r")]
        return "".join(run.findtext(f"{self._ns}t", "") for run in runs)

    def _related(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
