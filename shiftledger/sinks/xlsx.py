"""Write pre-rendered XML rows to an XLSX file. Runs in Python workers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DATE_STYLE, TIME_STYLE = 1, 2

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>'
    "</cellXfs></styleSheet>"
)
# XML cannot represent these characters, so XLSX escapes them as _xHHHH_.
_ILLEGAL_XML_CHARS = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")


def write_workbook(
    stream: BinaryIO, header: str, chunks: Iterable[pa.Array], rows_per_sheet: int
) -> int:
    """Stream row chunks into as many sheets as needed, repeating the header on each. Return the data row count."""
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as package:
        row_counts = [
            _write_sheet(
                package, sheet_no, header, (chunk for _, chunk in sheet_chunks)
            )
            for sheet_no, sheet_chunks in groupby(
                _split_chunks_by_sheet(chunks, rows_per_sheet), itemgetter(0)
            )
        ]
        if not row_counts:
            row_counts.append(_write_sheet(package, 1, header, []))
        for name, xml in _build_metadata_parts(len(row_counts)).items():
            package.writestr(name, _XML_DECLARATION + xml)
    return sum(row_counts)


def _split_chunks_by_sheet(
    chunks: Iterable[pa.Array], rows_per_sheet: int
) -> Iterator[tuple[int, pa.Array]]:
    """Split chunks at sheet boundaries and yield each slice with its 1-based sheet number."""
    row_count = 0
    for chunk in chunks:
        while len(chunk):
            full_sheets, rows_used = divmod(row_count, rows_per_sheet)
            sheet_chunk = chunk[: rows_per_sheet - rows_used]
            chunk = chunk[rows_per_sheet - rows_used :]
            row_count += len(sheet_chunk)
            yield full_sheets + 1, sheet_chunk


def _encode_rows(chunk: pa.Array) -> bytes:
    """Concatenate rows without creating a Python string per row. Printable ASCII, the common case, skips escaping."""
    list_array = pa.ListArray.from_arrays([0, len(chunk)], chunk.cast(pa.binary()))
    xml_bytes = pc.binary_join(list_array, b"")[0].as_py()
    if np.frombuffer(xml_bytes, np.int8).min() >= ord(" "):
        return xml_bytes
    return _ILLEGAL_XML_CHARS.sub(
        lambda match: f"_x{ord(match[0]):04X}_", xml_bytes.decode(errors="replace")
    ).encode()


def _write_sheet(
    package: ZipFile, sheet_no: int, header: str, chunks: Iterable[pa.Array]
) -> int:
    row_count = 0
    with package.open(f"xl/worksheets/sheet{sheet_no}.xml", "w") as part:
        part.write(f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}">'.encode())
        part.write(
            f'<sheetFormatPr defaultColWidth="22" defaultRowHeight="15"/><sheetData>{header}'.encode()
        )
        for chunk in chunks:
            part.write(_encode_rows(chunk))
            row_count += len(chunk)
        part.write(b"</sheetData></worksheet>")
    return row_count


def _render_relationships(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'


def _build_metadata_parts(sheet_count: int) -> dict[str, str]:
    sheet_numbers = range(1, sheet_count + 1)
    parts = [
        ("worksheet", f"worksheets/sheet{sheet_no}.xml") for sheet_no in sheet_numbers
    ] + [("styles", "styles.xml")]
    sheets_xml = "".join(
        f'<sheet name="Sheet{sheet_no}" sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
        for sheet_no in sheet_numbers
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" '
        f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part_type, path in [("sheet.main", "workbook.xml"), *parts]
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types"><Default Extension="rels" '
            f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _render_relationships(parts),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": _STYLES_XML,
    }
