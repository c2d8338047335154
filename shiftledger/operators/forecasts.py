"""Convert wide-format monthly forecast sheets to daily rates.

Month columns are detected from their headers, so a sheet for a new year needs no code changes.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.errors import InputError
from shiftledger.functions.dates import MONTH_NAMES
from shiftledger.functions.headers import snake_case
from shiftledger.functions.numbers import daily_rate, parse_planned_hours
from shiftledger.functions.text import recode
from shiftledger.operators.classification import map_title_to_department
from shiftledger.operators.relational import (
    null_safe_join,
    require_columns,
    union_by_name,
)
from shiftledger.rules import TitleRule
from shiftledger.schemas import BIN, FORECAST_KEY, TEAM_KEY

_MONTH_PATTERN = f"(?P<month>{'|'.join(MONTH_NAMES)})"
_YEAR_PATTERN = r"(?P<year>\d\d|\d{4})"
_MONTH_HEADER_PATTERNS = (
    re.compile(f"{_MONTH_PATTERN}_{_YEAR_PATTERN}"),
    re.compile(f"x{_YEAR_PATTERN}_{_MONTH_PATTERN}"),
)


def parse_month_header(header: str) -> tuple[int, int] | None:
    """Return (year, month) for a header such as ``Jan-25``, ``jan_2024`` or ``24-Jan``, or None for other headers."""
    for pattern in _MONTH_HEADER_PATTERNS:
        if match := pattern.fullmatch(snake_case(header)):
            century = 2000 if len(match["year"]) == 2 else 0
            return century + int(match["year"]), MONTH_NAMES.index(match["month"]) + 1
    return None


def unpivot_months(sheet: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot month columns into rows, including empty cells, with each cell's text in ``raw_value``."""
    require_columns(sheet.columns, id_columns, "a forecast sheet")
    months = {
        header: month
        for header in sheet.columns
        if (month := parse_month_header(header))
    }
    if not months:
        raise InputError(
            f"a forecast sheet has no month among its columns {', '.join(sheet.columns)}"
        )
    stack_args = ", ".join(
        f"'{year:04d}-{month:02d}', {calendar.monthrange(year, month)[1]}, CAST(`{header}` AS STRING)"
        for header, (year, month) in months.items()
    )
    return sheet.selectExpr(
        *id_columns,
        f"stack({len(months)}, {stack_args}) AS (year_month, days_in_month, raw_value)",
    )


def harmonize_labels(
    df: DataFrame,
    departments: Mapping[str, str] = rules.FORECAST_DEPARTMENT_LABELS,
    categories: Mapping[str, str] = rules.FORECAST_CATEGORY_LABELS,
) -> DataFrame:
    """Map forecast departments and categories to their timecard labels. Unmapped labels are unchanged."""
    require_columns(df.columns, ["department", "category"], "an hours forecast")
    mapped_columns = {
        "department": recode(F.col("department"), departments),
        BIN: recode(F.col("category"), categories),
    }
    return df.withColumns(mapped_columns).drop("category")


def attach_job_department(
    df: DataFrame,
    title_rules: Sequence[TitleRule] = rules.FORECAST_TITLE_RULES,
    overrides: Mapping[str, str] = rules.JOB_KEY_OVERRIDES,
) -> DataFrame:
    """Add each job's department from its key override, falling back to the title rules; null if ``job_key`` is null."""
    require_columns(df.columns, ["job_desc", "job_key"], "an overtime forecast")
    department = recode(
        F.col("job_key"),
        overrides,
        otherwise=map_title_to_department(F.col("job_desc"), title_rules),
    )
    return df.withColumn("department", F.when(F.isnotnull("job_key"), department))


def parse_monthly_hours(cells: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into ``monthly_hours``. Anything other than an unsigned integer becomes null."""
    return cells.withColumn("monthly_hours", parse_planned_hours("raw_value"))


def _unpivot_sheets(labelled_sheets: Iterable[DataFrame]) -> DataFrame:
    return parse_monthly_hours(
        union_by_name(
            unpivot_months(sheet, [*TEAM_KEY, BIN]) for sheet in labelled_sheets
        )
    )


def hours_forecast_long(
    sheets: Iterable[DataFrame],
    departments: Mapping[str, str] = rules.FORECAST_DEPARTMENT_LABELS,
    categories: Mapping[str, str] = rules.FORECAST_CATEGORY_LABELS,
) -> DataFrame:
    """Unpivot the hours forecasts to one row per cell, using timecard labels."""
    return _unpivot_sheets(
        harmonize_labels(sheet, departments, categories) for sheet in sheets
    )


def overtime_forecast_long(
    sheets: Iterable[DataFrame],
    title_rules: Sequence[TitleRule] = rules.FORECAST_TITLE_RULES,
    overrides: Mapping[str, str] = rules.JOB_KEY_OVERRIDES,
) -> DataFrame:
    """Unpivot the overtime forecasts to one row per cell, keeping jobs without a department."""
    labelled_sheets = (
        attach_job_department(sheet, title_rules, overrides) for sheet in sheets
    )
    return _unpivot_sheets(
        sheet.withColumn(BIN, F.lit(rules.TOTAL_OVERTIME)) for sheet in labelled_sheets
    )


def daily_forecast(
    cells: DataFrame,
    combine: Literal["mean", "sum"] = "mean",
    bins: Sequence[str] = rules.FORECAST_BINS,
) -> DataFrame:
    """Compute the daily forecast in whole hours for each station, department, month and forecast bin.

    Cells with the same key are averaged, matching the report's historical behaviour; ``combine="sum"`` sums them.
    """
    monthly_hours = {"mean": F.avg, "sum": F.sum}[combine]("monthly_hours")
    grouped = cells.filter(F.col(BIN).isin(list(bins))).groupBy(*FORECAST_KEY)
    return grouped.agg(
        daily_rate(monthly_hours, F.max("days_in_month")).alias("forecast_hours")
    )


def attach_forecast(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join daily rates on month, bin, station and department. Unmatched rows get a null rate."""
    return null_safe_join(df, rates, FORECAST_KEY, "left")
