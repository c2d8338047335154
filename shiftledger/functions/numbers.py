"""Numeric parsing for manually entered text, and rate calculations.

Spark's casts are too permissive (they accept ``12d``, ``1e2`` and ``NaN``), so text is validated
against a regex before casting. Values that do not match, or that overflow, become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.schemas import LINE_HOURS_TYPE

PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it matches ``pattern``, otherwise null. Outer spaces and tabs are allowed, as casts ignore them."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"^[ \t]*{pattern}[ \t]*\z"), text)


def parse_hours(text: Column | str) -> Column:
    """Parse a plain number as decimal hours, rounded half up to six places."""
    return _null_unless_matches(text, PLAIN_NUMBER_PATTERN).try_cast(LINE_HOURS_TYPE)


def parse_double(text: Column | str) -> Column:
    """Parse a plain number as a finite double."""
    number = _null_unless_matches(text, PLAIN_NUMBER_PATTERN).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_whole(text: Column | str) -> Column:
    """Parse an integer value as a long, accepting ``510`` and ``510.0`` but not ``510.5``."""
    return F.substring_index(
        _null_unless_matches(text, r"[+-]?[0-9]+(?:\.0+)?"), ".", 1
    ).try_cast("long")


def parse_planned_hours(text: Column | str) -> Column:
    """Parse planned hours: unsigned digits with optional thousands separators, within the 32-bit integer range."""
    return (
        F.replace(_null_unless_matches(text, ",*[0-9][0-9,]*"), F.lit(","))
        .try_cast("int")
        .cast("long")
    )


def daily_rate(monthly_hours: Column | str, days: Column | str) -> Column:
    """Return whole hours per day, rounded half to even, or null if ``days`` is zero or null."""
    return F.rint(F.try_divide(monthly_hours, days)).try_cast("long")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid the scale limits of decimal division. A zero denominator returns null."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
