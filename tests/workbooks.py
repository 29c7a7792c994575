"""A minimal XLSX writer for building fee exports in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

FEE_HEADERS = [
    "ReceiptID",
    "FeeDonationName",
    "TransactionDate",
    "CashValue",
    "Budtender",
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell:
    """A cell defined by its type attribute and inner XML."""

    def __init__(self, kind, xml):
        self.kind, self.xml = kind, xml


def workbook(rows, sheet="Report", date1904=False, damage=lambda xml: xml):
    """Return XLSX bytes with `rows` in the second sheet, omitting any row or cell that is None."""
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'

    def render_row(row_number, values):
        cells = ((letter, v) for letter, v in zip("ABCDEFGH", values) if v is not None)
        return f'<row r="{row_number}">{"".join(render_cell(f"{c}{row_number}", v) for c, v in cells)}</row>'

    def render_relationships(*targets):
        elements = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_data = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, 1)
        if values
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "a.xml"),
            ("worksheet", "/xl/b.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
            f'<sheets><sheet name="Cover" r:id="r0"/><sheet name="{sheet}" r:id="r1"/></sheets>'
            "</workbook>"
        ),
        "xl/a.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"/>',
        "xl/b.xml": damage(
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
