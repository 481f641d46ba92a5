"""Minimal .xlsx (ECMA-376) reader and writer for plain tables: one sheet of text and numeric cells."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree

SHEET_ROW_LIMIT = 1_048_576
_CHUNK_BYTES = 1 << 14

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_ROWS, _VALUE, _INLINE, _TEXT, _RUN = (
    f"{{{_SHEET_NAMESPACE}}}{tag}" for tag in ("sheetData", "v", "is", "t", "r")
)

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Characters that are invalid in XML are escaped as _xHHHH_, as is the leading underscore of any literal text
# that resembles such an escape sequence.
_NEEDS_ESCAPE = re.compile(r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _relationships_xml(rel_type: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIP_NAMESPACE}/{rel_type}" Target="{target}"/></Relationships>'
    )


_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _relationships_xml("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _relationships_xml(
        "worksheet", "worksheets/sheet1.xml"
    ),
}


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


@cache
def _column_index(letters: str) -> int:
    offset = (_column_index(letters[:-1]) + 1) * 26 if len(letters) > 1 else 0
    return offset + ord(letters[-1]) - ord("A")


def _escape(match: re.Match) -> str:
    return _XML_ESCAPES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _row_xml(
    row_num: int,
    values: Sequence[str | None],
    letters: Sequence[str],
    numeric_mask: Sequence[bool],
) -> str:
    cells = [
        (
            f'<c r="{column}{row_num}"><v>{value}</v></c>'
            if is_numeric
            else f'<c r="{column}{row_num}" t="inlineStr">'
            f'<is><t xml:space="preserve">{_NEEDS_ESCAPE.sub(_escape, value)}</t></is></c>'
        )
        for column, is_numeric, value in zip(letters, numeric_mask, values)
        if value is not None
    ]
    return f'<row r="{row_num}">{"".join(cells)}</row>'


def build_workbook(
    header: Sequence[str],
    rows: Iterable[Sequence[str | None]],
    numeric_mask: Sequence[bool],
    max_bytes: int,
) -> bytes:
    """Build a workbook from rows of strings. Stops consuming rows once the sheet XML reaches ``max_bytes``.

    The ZIP archive comment is a newline, so the output is newline-terminated like a text file record.
    """
    letters = [_column_letters(index) for index in range(len(header))]
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as package:
        package.comment = b"\n"
        for name, xml in _FIXED_PARTS.items():
            package.writestr(name, xml)
        with package.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>'.encode())
            bytes_written = sheet.write(
                _row_xml(1, header, letters, [False] * len(header)).encode()
            )
            for row_num, row in enumerate(rows, start=2):
                bytes_written += sheet.write(
                    _row_xml(row_num, row, letters, numeric_mask).encode()
                )
                if bytes_written >= max_bytes:
                    break
            sheet.write(b"</sheetData></worksheet>")
    return archive.getvalue()


def _unescape(text: str) -> str:
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _rich_text(element: ElementTree.Element) -> str:
    text = element.findtext(_TEXT, "")
    for run in element.findall(_RUN):
        text += run.findtext(_TEXT, "")
    return _unescape(text)


def _cell_text(cell: ElementTree.Element, shared_strings: Sequence[str]) -> str | None:
    """Return a cell's value as a string, or ``None`` for blank cells and errors such as ``#N/A``."""
    cell_type = cell.get("t")
    value = cell.findtext(_VALUE)
    if cell_type == "inlineStr":
        element = cell.find(_INLINE)
        return None if element is None else _rich_text(element)
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    return _unescape(value) if cell_type == "str" else value


def _read_sheet_path_and_shared_strings(
    package: zipfile.ZipFile, sheet: int
) -> tuple[str, list[str]]:
    """Return a sheet's path within the archive and the workbook's shared string table."""
    parts, shared_strings = {}, []
    for rel in ElementTree.fromstring(package.read("xl/_rels/workbook.xml.rels")):
        part = parts[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.get("Target"))
        )[1:]
        if rel.get("Type").endswith("/sharedStrings"):
            shared_strings = [
                _rich_text(element)
                for element in ElementTree.fromstring(package.read(part))
            ]
    sheets = ElementTree.fromstring(package.read("xl/workbook.xml")).find(
        f"{{{_SHEET_NAMESPACE}}}sheets"
    )
    return parts[sheets[sheet].get(f"{{{_RELATIONSHIP_NAMESPACE}}}id")], shared_strings


def _iter_row_elements(sheet: BinaryIO) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements, removing them from the parse tree so it holds only one chunk at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in document.iterfind(f"*/{_ROWS}"):
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.iterfind(f"*/{_ROWS}/*")


def iter_sheet_rows(workbook: bytes, sheet: int = 0) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a mapping of zero-based column index to cell text, omitting blank cells."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as package:
        sheet_path, shared_strings = _read_sheet_path_and_shared_strings(package, sheet)
        for row in _iter_row_elements(package.open(sheet_path)):
            cells, column = {}, -1
            for cell in row:
                address = cell.get("r")
                column = (
                    _column_index(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if (text := _cell_text(cell, shared_strings)) is not None:
                    cells[column] = text
            if cells:
                yield cells
