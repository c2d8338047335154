"""Classify timecard lines by hours bin, station and department.

Lookups use exact, null-safe joins, so a duplicate lookup key duplicates the matching lines;
:mod:`shiftledger.analytics.lookup_checks` detects such keys. Each lookup is joined directly from its
source file, so Spark has size statistics: small lookups are broadcast, while a cost centre table
above the broadcast threshold uses a shuffle join with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.operators.relational import (
    filter_not_null,
    join_lookup,
    null_safe_join,
    union_by_name,
)
from shiftledger.rules import TitleRule
from shiftledger.schemas import BIN, TIME_CODE_KEY, EMPLOYEE_DAY_KEY, LINE_START


@dataclass(frozen=True)
class Lookups:
    """Reference data for classification: three manually maintained lookup tables and the title rules."""

    time_codes: DataFrame
    hour_bins: DataFrame
    stations: DataFrame
    title_rules: Sequence[TitleRule] = rules.TIMECARD_TITLE_RULES

    def report_bins(self) -> DataFrame:
        """Return the report bins with their broad categories."""
        return self.hour_bins.select(F.col("as_categories").alias(BIN), "broad_cat")

    def binned_codes(self) -> DataFrame:
        """Return the time code pairs that map to a non-null bin, with that bin and its broad category."""
        return _attach_bin(
            self.time_codes.select(*TIME_CODE_KEY, "as_code_key"), self.hour_bins
        )


def _attach_bin(df: DataFrame, hour_bins: DataFrame) -> DataFrame:
    bins = filter_not_null(hour_bins, "as_categories").select(
        "bin_key", F.col("as_categories").alias(BIN), "broad_cat"
    )
    return null_safe_join(df, bins, {"as_code_key": "bin_key"}).drop("as_code_key")


def map_title_to_department(
    title: Column, title_rules: Sequence[TitleRule] = rules.TIMECARD_TITLE_RULES
) -> Column:
    """Return the department of the last rule matching the job title, or null if no rule matches."""
    department = F.lit(None).cast("string")
    for rule in title_rules:
        conditions = [title.contains(substring) for substring in rule.contains] + [
            title.isin(list(rule.equals))
        ]
        department = F.when(reduce(or_, conditions), rule.department).otherwise(
            department
        )
    return department


def bin_time_codes(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Add each line's bin and broad category, dropping lines whose time codes do not map to a bin."""
    with_code_key = null_safe_join(
        lines, lookups.time_codes.select(*TIME_CODE_KEY, "as_code_key"), TIME_CODE_KEY
    )
    return _attach_bin(with_code_key, lookups.hour_bins)


def attach_station(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Add each line's station and workgroup, dropping lines whose cost centre is not in the lookup."""
    stations = lookups.stations.select("dept_name", "station", "workgroup")
    return join_lookup(
        lines, stations, {"dept": "dept_name"}, varied=[*EMPLOYEE_DAY_KEY, LINE_START]
    )


def attach_department(
    lines: DataFrame, title_rules: Sequence[TitleRule] = rules.TIMECARD_TITLE_RULES
) -> DataFrame:
    """Add each line's department, dropping lines whose job title matches no rule."""
    return filter_not_null(
        lines.withColumn(
            "department", map_title_to_department(F.col("job_desc"), title_rules)
        ),
        "department",
    )


def classify_timecards(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Add bin, broad category, station, workgroup and department, keeping the lines that have all matches."""
    return attach_department(
        attach_station(bin_time_codes(lines, lookups), lookups), lookups.title_rules
    )


def filter_worked_lines(classified: DataFrame) -> DataFrame:
    """Filter classified lines to worked hours, excluding leave and training."""
    return classified.filter(F.col("broad_cat") == rules.WORKED_HOURS)


def filter_by_worked_code(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep lines with a worked-hours time code, regardless of station or title, without duplicating them."""
    return null_safe_join(
        lines,
        filter_worked_lines(lookups.binned_codes()).select(*TIME_CODE_KEY),
        TIME_CODE_KEY,
        "left_semi",
    )


def is_overtime_bin() -> Column:
    """Check whether a classified line or report cell is in an overtime bin."""
    return F.col(BIN).isin(*rules.OVERTIME_BINS)


def to_forecast_bin() -> Column:
    """Return a line's forecast bin: overtime bins roll up to total overtime, and other bins are unchanged."""
    return F.when(is_overtime_bin(), rules.TOTAL_OVERTIME).otherwise(F.col(BIN))


def add_match_flags(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Flag which classification steps each line passes, without dropping or duplicating lines.

    Adds the non-null columns ``has_code``, ``has_bin``, ``has_station`` and ``has_department``.
    """
    binned_codes = lookups.binned_codes().selectExpr(*TIME_CODE_KEY, "true AS has_bin")
    all_codes = union_by_name(
        [lookups.time_codes.select(*TIME_CODE_KEY), binned_codes], fill_missing=True
    )
    code_flags = all_codes.groupBy(*TIME_CODE_KEY).agg(
        F.lit(True).alias("has_code"), F.max("has_bin").alias("has_bin")
    )
    dept_flags = lookups.stations.selectExpr(
        "dept_name AS dept", "true AS has_station"
    ).distinct()
    joined = null_safe_join(
        null_safe_join(lines, code_flags, TIME_CODE_KEY, "left"),
        dept_flags,
        ["dept"],
        "left",
    )
    joined = joined.withColumn(
        "has_department",
        map_title_to_department(F.col("job_desc"), lookups.title_rules),
    )
    flags = ["has_code", "has_bin", "has_station", "has_department"]
    return joined.withColumns({flag: F.isnotnull(flag) for flag in flags})
