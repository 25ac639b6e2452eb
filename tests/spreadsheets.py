"""Build and read XLSX workbooks for tests, independently of the library's own workbook code."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx_package(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX package from raw XML. The first sheet is deliberately not ``sheet1.xml``."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Data" sheetId="9" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/data.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}'
        "</sheetData></worksheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_row_xml(row_number: int, values: Sequence) -> str:
    """Build a row's XML. Strings are inlined, ``None`` is omitted and other values are numeric."""
    cells = [
        (
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{column}{row_number}"><v>{value}</v></c>'
        )
        for column, value in zip("ABCDEFGH", values)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def build_workbook(*rows: Sequence) -> bytes:
    return build_xlsx_package(
        "".join(
            build_row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
        )
    )


def sheet(source: bytes | Path) -> list[list]:
    """Read the first sheet as a grid of ``str``, ``Decimal`` and ``None`` values."""
    archive = zipfile.ZipFile(
        io.BytesIO(source) if isinstance(source, bytes) else source
    )

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        nodes = element.getElementsByTagName(tag)
        raw = "".join(child.data for node in nodes for child in node.childNodes)
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw)

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    readers = {
        "s": lambda cell: shared_strings[int(extract_text(cell, "v"))],
        "inlineStr": lambda cell: extract_text(cell, "t"),
        "": lambda cell: Decimal(extract_text(cell, "v")),
    }
    cells = {}
    for cell in find_elements("xl/" + first_sheet_path.removeprefix("/xl/"), "c"):
        cell_ref = cell.getAttribute("r")
        cells[int(cell_ref[1:]), ord(cell_ref[0]) - 64] = readers[
            cell.getAttribute("t")
        ](cell)
    height, width = (
        max((position[axis] for position in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((r, c)) for c in range(1, width + 1)] for r in range(1, height + 1)
    ]
