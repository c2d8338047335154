"""Parse cell values from an XLSX file. Runs in Python workers; formatting and formulas are ignored."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"
ERROR = "error"
ISO_DATE = "date"

# (row number, cell types, cell values). Both lists are in column order, with None for empty cells.
SheetRow = tuple[int, list[str | None], list[str | None]]

_ESCAPED_CHARACTERS = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
_BYTES_PER_READ = 16 * 1024


def read_sheets(content: bytes) -> Iterator[Iterator[SheetRow]]:
    """Yield an iterator of non-empty rows for each sheet, in tab order. Numbers are plain decimal strings."""
    package = ZipFile(io.BytesIO(content))
    workbook_part = _find_workbook_part(package)
    relationships = _read_relationships(package, workbook_part)
    shared_strings = [
        _parse_string_item(item, _get_namespace(item))
        for rel_type, part in relationships.values()
        if rel_type == "sharedStrings"
        for item in _iter_children(package, part, "{*}sst")
    ]
    for sheet in ElementTree.fromstring(package.read(workbook_part)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        yield _iter_rows(package, relationships[rel_id][1], shared_strings)


def verify_checksums(content: bytes) -> None:
    """Raise an error if any part of the archive fails its CRC check, including parts that are never parsed."""
    if corrupt_part := ZipFile(io.BytesIO(content)).testzip():
        raise BadZipFile(f"{corrupt_part} is damaged")


def uses_1904_date_system(content: bytes) -> bool:
    """Return whether the workbook's serial dates count days from 1904 rather than from the end of 1899."""
    package = ZipFile(io.BytesIO(content))
    properties = ElementTree.fromstring(
        package.read(_find_workbook_part(package))
    ).find("{*}workbookPr")
    return properties is not None and properties.get("date1904") in ("1", "true")


def _find_workbook_part(package: ZipFile) -> str:
    return next(
        part
        for rel_type, part in _read_relationships(package, "").values()
        if rel_type == "officeDocument"
    )


def _read_relationships(package: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in ElementTree.fromstring(
            package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_children(
    package: ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``parent_path``, removing each from the tree once it is fully parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return the item's plain text or concatenated rich text runs, excluding phonetic guides."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _ESCAPED_CHARACTERS.sub(_unescape, text) if "_x" in text else text


def _unescape(codes: re.Match[str]) -> str:
    return bytes.fromhex(re.sub("[_x]", "", codes[0])).decode("utf-16-be", "replace")


def _parse_cell(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[str, str]:
    type_code = cell.get("t", "n")
    if type_code == "inlineStr":
        item = cell.find(f"{namespace}is")
        return TEXT, "" if item is None else _parse_string_item(item, namespace)
    value = cell.findtext(f"{namespace}v", "")
    if not value:
        return TEXT, ""
    if type_code == "s":
        return TEXT, shared_strings[int(value)]
    if type_code == "n":
        number = float(value)
        return NUMBER, (
            str(int(number))
            if number.is_integer()
            else format(Decimal(repr(number)), "f")
        )
    if type_code == "b":
        return BOOLEAN, "TRUE" if value in ("1", "true") else "FALSE"
    return {"e": ERROR, "d": ISO_DATE}.get(type_code, TEXT), value


def _parse_column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_no <= 16_384:
        raise ValueError(f"no cell has the address {address}")
    return column_no


def _iter_rows(
    package: ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    """Yield a sheet's non-empty rows. A row or cell without an address is positioned after the previous one."""
    row_no = 0
    for row in _iter_children(package, part, "{*}worksheet/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        namespace = _get_namespace(row)
        column_no, types, values = 0, {}, {}
        for cell in row.findall(f"{namespace}c"):
            column_no = (
                _parse_column_number(address)
                if (address := cell.get("r"))
                else column_no + 1
            )
            cell_type, value = _parse_cell(cell, namespace, shared_strings)
            if value:
                types[column_no], values[column_no] = cell_type, value
        if values:
            columns = range(1, max(values) + 1)
            yield row_no, list(map(types.get, columns)), list(map(values.get, columns))
