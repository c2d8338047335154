"""Rebuild the merged timecards from the raw file share, preserving columns outside the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from shiftledger.operators.cleaning import (
    clean_detail_fields,
    clean_employee_day,
    clean_timecards,
    normalize_date_formats,
)
from shiftledger.operators.relational import add_missing_columns
from shiftledger.operators.snapshots import (
    select_preferred_lines,
    select_preferred_files,
)
from shiftledger.plans.loading import load_workbooks
from shiftledger.plans.outputs import resolve_output_path, overwrite_table
from shiftledger.schemas import EXPORT_FIELDS, TIMECARD_HISTORY_SCHEMA
from shiftledger.sources.binding import build_extra_column_entry
from shiftledger.sources.dropped_csv import read_records
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.share import EXPORT
from shiftledger.sources.workbooks import extract_records_with_extra_columns
from shiftledger.storage.scratch import materialize

_OUTPUT_COLUMNS = (
    "file_path",
    "line_no",
    *TIMECARD_HISTORY_SCHEMA.names,
    "extra_columns",
)
_EXTRA_COLUMNS_TYPE = (
    "array<struct<name: string, text_value: string, number_value: double>>"
)


def _to_extra_column_entry(field: StructField) -> Column:
    """Build an ``extra_columns`` entry for a field.

    Numeric values are also stored as text, since a double cannot represent every long or decimal exactly.
    """
    value = F.col(f"`{field.name}`")
    numeric_value = value if isinstance(field.dataType, NumericType) else F.lit(None)
    return build_extra_column_entry(
        F.lit(field.name), value.cast("string"), numeric_value.cast("double")
    )


def _pack_extra_columns(history: DataFrame) -> DataFrame:
    """Pack a stored history's undeclared columns into ``extra_columns``, after any existing entries."""
    lines = add_missing_columns(history, ["file_path", "line_no"])
    entries = F.array(
        *[
            _to_extra_column_entry(field)
            for field in lines.schema
            if field.name not in _OUTPUT_COLUMNS
        ]
    )
    existing_extras = ["extra_columns"] if "extra_columns" in lines.columns else []
    extra_columns = F.concat(*existing_extras, entries.cast(_EXTRA_COLUMNS_TYPE))
    return lines.withColumns(
        {"line_no": F.col("line_no").try_cast("int"), "extra_columns": extra_columns}
    )


def rebuild_timecards(
    inputs: Inputs, output: str, stored_history: bool = False
) -> DataFrame:
    """Merge the file share's month-end workbooks and all CSV exports into ``rebuilt_timecards``, keeping every column.

    Each employee-day comes entirely from the workbooks if present there, otherwise from its preferred export.
    Undeclared columns are preserved in ``extra_columns`` and do not affect which lines are selected.
    If ``stored_history`` is true, the stored history is used instead of the workbooks.
    """
    if stored_history:
        history = _pack_extra_columns(inputs.history_as_stored)
    else:
        history = clean_timecards(
            extract_records_with_extra_columns(load_workbooks(inputs, output))
        )
        history = history.withColumnRenamed("row_no", "line_no")
    records = read_records(
        inputs.share.contents(EXPORT), EXPORT_FIELDS, keep_others=True
    )
    lines = materialize(
        clean_employee_day(normalize_date_formats(records, inputs.rules.date_layouts)),
        "export-lines",
    )
    additions = clean_detail_fields(
        select_preferred_lines(lines, select_preferred_files(lines, history))
    ).withColumnRenamed("record_no", "line_no")
    merged = history.select(*_OUTPUT_COLUMNS).union(additions.select(*_OUTPUT_COLUMNS))
    return overwrite_table(
        merged, resolve_output_path(inputs, output, "rebuilt_timecards")
    )
