"""Parse raw time clock exports into typed timecard lines.

Each step parses only the columns that are still strings, so the steps can be chained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftledger.functions.dates import (
    parse_with_formats,
    parse_timestamp,
    parse_work_date,
    year_month,
)
from shiftledger.functions.numbers import parse_double, parse_hours, parse_whole
from shiftledger.functions.text import clean_text
from shiftledger.operators.ordering import add_row_numbers
from shiftledger.operators.relational import add_pushdown_barrier, require_columns
from shiftledger.schemas import (
    CLOCK_TIME_COLUMNS,
    EMPLOYEE_DAY_KEY,
    EXPORT_FIELDS,
    HOURS,
    TIMECARD_HISTORY_SCHEMA,
    WORK_DATE,
)

# Fields without a parser remain strings and only go through clean_text.
_PARSERS = {
    WORK_DATE: parse_work_date,
    **dict.fromkeys(CLOCK_TIME_COLUMNS, parse_timestamp),
    HOURS: parse_hours,
    "dept": parse_whole,
    "project_code": parse_double,
}


def _get_string_columns(raw: DataFrame, fields: Sequence[str]) -> list[str]:
    require_columns(raw.columns, fields, "the timecard export")
    return [
        name for name in fields if isinstance(raw.schema[name].dataType, StringType)
    ]


def _parse_fields(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    return raw.withColumns(
        {
            name: _PARSERS.get(name, clean_text)(name)
            for name in _get_string_columns(raw, fields)
        }
    )


def normalize_date_formats(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert dates and times that only the extra ``formats`` can parse to the default format, at minute precision."""

    def normalize_column(name: str) -> Column:
        ts = parse_with_formats(name, formats)
        default_format = "%d/%d/%04d" if name == WORK_DATE else "%d/%d/%04d %d:%02d"
        formatted = F.format_string(
            default_format, F.month(ts), F.day(ts), F.year(ts), F.hour(ts), F.minute(ts)
        )
        return F.when(
            F.isnull(_PARSERS[name](name)) & ts.isNotNull(), formatted
        ).otherwise(F.col(name))

    return (
        raw.withColumns(
            {name: normalize_column(name) for name in (WORK_DATE, *CLOCK_TIME_COLUMNS)}
        )
        if formats
        else raw
    )


def clean_numeric_fields(raw: DataFrame) -> DataFrame:
    """Parse only the hours, cost centre and project code, which source files may store as numbers or strings."""
    return _parse_fields(raw, [HOURS, "dept", "project_code"])


def clean_employee_day(raw: DataFrame) -> DataFrame:
    """Parse only the employee ID and work date, so lines can be filtered before full cleaning."""
    return add_pushdown_barrier(_parse_fields(raw, EMPLOYEE_DAY_KEY), *EMPLOYEE_DAY_KEY)


def clean_detail_fields(lines: DataFrame) -> DataFrame:
    """Parse the fields remaining after :func:`clean_employee_day`. Spark prunes any that are unused downstream."""
    parsed = _parse_fields(
        lines, [name for name in EXPORT_FIELDS if name not in EMPLOYEE_DAY_KEY]
    )
    extra_columns = [
        name for name in lines.columns if name not in TIMECARD_HISTORY_SCHEMA.names
    ]
    return parsed.withColumn("year_month", year_month(WORK_DATE)).select(
        *extra_columns, *TIMECARD_HISTORY_SCHEMA.names
    )


def clean_timecards(raw: DataFrame) -> DataFrame:
    """Parse the export fields of a batch or streaming DataFrame and add ``year_month``.

    Unparseable values become null. Extra columns pass through and come first in the output.
    """
    return clean_detail_fields(clean_employee_day(raw))


def add_raw_struct(raw: DataFrame) -> DataFrame:
    """Copy the original export fields into a ``raw`` struct so they are available for quarantine after cleaning."""
    return raw.withColumn("raw", F.struct(*EXPORT_FIELDS))


def has_employee_day() -> Column:
    """Check whether a cleaned line has a non-null employee ID and work date."""
    return F.isnotnull("employee_id") & F.isnotnull(WORK_DATE)


def get_unattributed_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines whose employee ID or work date is missing or unparseable."""
    return raw.filter(
        F.isnull(clean_text("employee_id")) | F.isnull(parse_work_date(WORK_DATE))
    )


def add_date_sort_order(lines: DataFrame) -> DataFrame:
    """Add a ``sort_no`` row number to cleaned lines, ordered by work date (nulls last), then by ingestion order."""
    return add_row_numbers(lines, [WORK_DATE, "line_id"], "sort_no")
