"""Read workbooks into a single DataFrame. Python only extracts cell values; Spark names, binds and casts columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shiftledger.functions.dates import (
    from_excel_serial,
    parse_with_formats,
    parse_long_date,
    parse_timestamp,
    parse_work_date,
)
from shiftledger.functions.headers import normalize_header_array
from shiftledger.operators.relational import add_pushdown_barrier
from shiftledger.schemas import CLOCK_TIME_COLUMNS, EXPORT_FIELDS, WORK_DATE
from shiftledger.sources.binding import (
    bind_fields,
    extra_columns,
    get_undeclared_columns,
    resolve_column_positions,
)
from shiftledger.sources.xlsx import (
    ERROR,
    ISO_DATE,
    NUMBER,
    TEXT,
    SheetRow,
    verify_checksums,
    uses_1904_date_system,
    read_sheets,
)

# Helper columns left over from filtering and numbering a sheet.
_IGNORED_COLUMNS = ("filter_date", "x1")
_ROWS_PER_BLOCK = 5_000
_STRING_LIST_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "problem": pa.string(),
        "from_1904": pa.bool_(),
        "header_row_no": pa.int32(),
        "header": _STRING_LIST_TYPE,
        "column_places": pa.list_(pa.int32()),
        "rows": pa.list_(
            pa.struct(
                {
                    "row_no": pa.int32(),
                    "cell_types": _STRING_LIST_TYPE,
                    "cells": _STRING_LIST_TYPE,
                }
            )
        ),
    }
)


def _build_block(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"header": [], "column_places": [], "rows": [], **values}], _BLOCK_SCHEMA
    )


def _iter_sheet_blocks(
    sheet: Iterator[SheetRow], **file_metadata: object
) -> Iterator[pa.RecordBatch]:
    header_metadata = None
    while rows := list(islice(sheet, _ROWS_PER_BLOCK)):
        if header_metadata is None:
            row_no, _, cells = rows[0]
            indices = [i for i, cell in enumerate(cells) if cell]
            header_metadata = {
                "header_row_no": row_no,
                "header": [cells[i] for i in indices],
                "column_places": indices,
            }
        yield _build_block(rows=rows, **file_metadata, **header_metadata)


def _decode_workbook(
    path: str, content: bytes, sheet_count: int | None
) -> list[pa.RecordBatch]:
    """Decode a workbook, buffering all blocks so that a corrupt file produces no partial rows."""
    try:
        verify_checksums(content)
        sheets = islice(read_sheets(content), sheet_count)
        uses_1904_dates = uses_1904_date_system(content)
        blocks = [
            block
            for sheet in sheets
            for block in _iter_sheet_blocks(
                sheet, file_path=path, from_1904=uses_1904_dates
            )
        ]
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, zlib and XML modules.
        return [
            _build_block(file_path=path, problem=f"{type(error).__name__}: {error}")
        ]
    return blocks or [_build_block(file_path=path)]


def decode_workbooks(files: DataFrame, sheet_count: int | None = 1) -> DataFrame:
    """Decode the first ``sheet_count`` sheets of each file (all if ``None``) into row blocks for the functions below.

    Each block includes its sheet's header, which is the first non-empty row. Every file produces at
    least one block; for an unreadable file, ``problem`` holds the error message.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["file_bytes"]):
                yield from _decode_workbook(path.as_py(), content.as_py(), sheet_count)

    blocks_df = files.select("file_path", "file_bytes").mapInArrow(
        decode_batches, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return blocks_df.withColumn("column_names", normalize_header_array("header"))


def get_unreadable_workbooks(blocks_df: DataFrame) -> DataFrame:
    """Return the path and error message of each file that failed to decode."""
    return blocks_df.where(F.isnotnull("problem")).select("file_path", "problem")


def extract_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, including header cells, with its position and type."""
    rows_df = blocks_df.select("file_path", F.inline("rows"))
    cells_df = rows_df.select(
        "file_path",
        "row_no",
        F.posexplode(F.arrays_zip("cell_types", "cells")).alias("place", "cell"),
    )
    cell_type = F.col("cell.cell_types")
    value = F.col("cell.cells")
    return cells_df.where(value.isNotNull()).select(
        "file_path",
        "row_no",
        (F.col("place") + 1).alias("column_no"),
        F.when(cell_type == ISO_DATE, TEXT).otherwise(cell_type).alias("cell_type"),
        F.when(cell_type != NUMBER, value).alias("text_value"),
        F.when(cell_type == NUMBER, value.try_cast("double")).alias("number_value"),
    )


def extract_records(
    blocks_df: DataFrame, columns: Sequence[str], *extra_exprs: Column
) -> DataFrame:
    """Return each data row with the requested columns as strings. Missing and error cells are null.

    ``extra_exprs`` are additional output columns, derived from the row's ``cells`` and ``cell_types`` and its block.
    """
    resolved_df = blocks_df.withColumn("places", resolve_column_positions(columns))
    rows_df = resolved_df.select("*", F.inline("rows")).where("row_no > header_row_no")
    fields = F.zip_with(
        "cell_types",
        "cells",
        lambda cell_type, value: F.when(cell_type != ERROR, value),
    )
    bound_columns = [field.alias(name) for name, field in bind_fields(columns).items()]
    return rows_df.withColumn("fields", fields).select(
        "file_path", "row_no", *bound_columns, *extra_exprs
    )


def extract_records_with_extra_columns(blocks_df: DataFrame) -> DataFrame:
    """Return each row's export fields, with all other columns except ``_IGNORED_COLUMNS`` in ``extra_columns``."""

    def get_text_and_number(position: Column) -> tuple[Column, Column]:
        is_number = F.get("cell_types", position) == NUMBER
        value = F.get("fields", position)
        return F.when(~is_number, value), F.when(is_number, value.try_cast("double"))

    blocks_df = blocks_df.withColumn(
        "others", get_undeclared_columns([*EXPORT_FIELDS, *_IGNORED_COLUMNS])
    )
    return extract_records(blocks_df, EXPORT_FIELDS, extra_columns(get_text_and_number))


def extract_records_with_typed_dates(
    blocks_df: DataFrame, formats: Sequence[str] = ()
) -> DataFrame:
    """Return each row's export fields, parsing the work date and the four clock times according to cell type.

    Numbers are treated as Excel serial dates, regardless of display format. Text is parsed in the time clock's
    format, falling back to long-form dates and then to ``formats``.
    """

    def parse_datetime_cell(name: str) -> Column:
        cell_type = F.get("cell_types", F.col("places")[EXPORT_FIELDS.index(name)])
        value = F.col(name)
        parsed = (
            parse_work_date(name).cast("timestamp_ntz")
            if name == WORK_DATE
            else parse_timestamp(name)
        )
        return (
            F.when(
                cell_type == NUMBER,
                from_excel_serial(value.try_cast("double"), F.col("from_1904")),
            )
            .when(
                (cell_type == ISO_DATE) & value.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"),
                value.try_cast("timestamp_ntz"),
            )
            .otherwise(
                F.coalesce(
                    parsed,
                    parse_long_date(name, name != WORK_DATE),
                    parse_with_formats(name, formats),
                )
            )
        )

    metadata_columns = ("cell_types", "places", "from_1904")
    records_df = add_pushdown_barrier(
        extract_records(blocks_df, EXPORT_FIELDS, *map(F.col, metadata_columns)),
        WORK_DATE,
        *CLOCK_TIME_COLUMNS,
    )
    typed_columns = {
        WORK_DATE: parse_datetime_cell(WORK_DATE).cast("date"),
        **{name: parse_datetime_cell(name) for name in CLOCK_TIME_COLUMNS},
    }
    return records_df.withColumns(typed_columns).drop(*metadata_columns)
