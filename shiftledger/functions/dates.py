"""Month-first date and timestamp parsing, and calendar arithmetic.

Timestamps are wall-clock values without a time zone (``TIMESTAMP_NTZ``). Nothing here uses the
session time zone, so a punch inside a daylight-saving gap is not shifted.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.text import WHITE_SPACE, squish

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_FULL_MONTH_NAMES = "january february march april may june july august september october november december".split()

_SECONDS_TO_YEAR_10000 = 253_402_300_800
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MINUTES_PER_DAY = 24 * 60

# The time clock's fixed-width format, "Jan  5 2025  6:30AM". Most lines use it, and it can be parsed by position.
_CLOCK_DATE_PATTERN = r"[A-Z][a-z][a-z] [ \d]\d [1-9]\d{3}"
_CLOCK_TIME_PATTERN = r"(?:1[0-2]| [1-9]):[0-5]\d[AP]M"

# All supported formats (a space matches any whitespace): Jan 5 2025, 1/5/2025, 1/5/25, 1-5-2025; 6:30AM, 6:30 AM, 18:30.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ANY_DATE_PATTERN = rf"(?:[A-Za-z]{{3}} +\d\d? +{_YEAR_PATTERN}|\d\d?/\d\d?/(?:{_YEAR_PATTERN}|\d\d)|\d\d?-\d\d?-{_YEAR_PATTERN})"
_ANY_TIME_PATTERN = (
    r"(?:(?:1[0-2]|0?[1-9]):[0-5]\d *[AaPp][Mm]|(?:2[0-3]|[01]?\d):[0-5]\d)"
)

_MONTH_LIST = ",".join(MONTH_NAMES)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _build_fixed_width_parse_sql(text: str, hour: str = "0", minute: str = "0") -> str:
    """Build SQL for a timestamp from the leading fixed-width date in ``text`` and the given hour and minute."""
    month = f"find_in_set(substr({text}, 1, 3), '{_MONTH_LIST.title()}')"
    return f"try_make_timestamp_ntz(substr({text}, 8, 4), {month}, substr({text}, 5, 2), {hour}, {minute}, 0)"


def _build_tokenized_parse_sql(text: str, pattern: str) -> str:
    """Build SQL that tokenizes ``text`` and parses it as a timestamp, or yields null if it does not match ``pattern``."""
    anchored_pattern = rf"^ *{pattern} *\z".replace(" ", WHITE_SPACE)
    # Use translate() because lower() makes each executor spend seconds loading the Unicode case tables.
    month_name = f"translate(word[0], '{ascii_uppercase}', '{ascii_lowercase}')"
    timestamp = f"""try_make_timestamp_ntz(
        lpad(word[2], 4, '20'),
        if(length(word[0]) = 3, find_in_set({month_name}, '{_MONTH_LIST}'), int(word[0])),
        word[1],
        if(size(word) = 6, int(word[3]) % 12 + if(word[5] RLIKE '[Pp]', 12, 0), int(coalesce(get(word, 3), '0'))),
        coalesce(get(word, 4), '0'),
        0
    )"""
    tokens = rf"regexp_extract_all({text}, r'\d+|[A-Za-z]+', 0)"
    # Wrap the tokens in a one-element array so the text is tokenized once instead of once per field.
    return f"if({text} RLIKE r'{anchored_pattern}', transform(array({tokens}), word -> {timestamp})[0], NULL)"


def parse_date(column: str) -> Column:
    """Parse a month-first date, ignoring case and extra whitespace. Unsupported formats and invalid dates return null."""
    return F.expr(f"date({_build_tokenized_parse_sql(column, _ANY_DATE_PATTERN)})")


def parse_work_date(column: str) -> Column:
    """Parse a month-first date from the first 11 characters, ignoring the placeholder time that the time clock appends."""
    date_prefix = f"left(trim(regexp_replace({column}, r'{WHITE_SPACE}+', ' ')), 11)"
    return F.expr(
        f"date(if({column} RLIKE r'^{_CLOCK_DATE_PATTERN} ', {_build_fixed_width_parse_sql(column)}, {_build_tokenized_parse_sql(date_prefix, _ANY_DATE_PATTERN)}))"
    )


def parse_timestamp(column: str) -> Column:
    """Parse a month-first date followed by a time of day. Unsupported formats and invalid values return null."""
    hour = f"int(substr({column}, 13, 2)) % 12 + if(endswith({column}, 'PM'), 12, 0)"
    fixed_width_sql = _build_fixed_width_parse_sql(
        column, hour, minute=f"substr({column}, 16, 2)"
    )
    fallback_sql = _build_tokenized_parse_sql(
        column, f"{_ANY_DATE_PATTERN} +{_ANY_TIME_PATTERN}"
    )
    return F.expr(
        rf"if({column} RLIKE r'^{_CLOCK_DATE_PATTERN} {_CLOCK_TIME_PATTERN}\z', {fixed_width_sql}, {fallback_sql})"
    )


def parse_long_date(column: str, require_time: bool) -> Column:
    """Parse ``January 5, 2025`` or ``Jan 5, 2025`` as a timestamp, in any case and with or without the comma.

    A trailing time of day is optional unless ``require_time`` is set.
    """
    month_pattern = "|".join([*_FULL_MONTH_NAMES, *MONTH_NAMES])
    prefix_pattern = rf"(?i)^ *(?=(...))(?:{month_pattern}) +(\d\d?),? ".replace(
        " ", WHITE_SPACE
    )
    pattern = rf"[A-Za-z]{{3}} +\d\d? +{_YEAR_PATTERN}(?: +{_ANY_TIME_PATTERN}){'' if require_time else '?'}"
    return F.expr(
        _build_tokenized_parse_sql(
            f"regexp_replace({column}, r'{prefix_pattern}', '$1 $2 ')", pattern
        )
    )


def parse_with_formats(column: str, formats: Sequence[str]) -> Column:
    """Normalize whitespace and parse with the first matching Spark datetime pattern, such as ``dd.MM.yyyy HH:mm``."""
    utc_text = F.concat(squish(column), F.lit(" Z"))
    candidates = [
        F.unix_micros(F.try_to_timestamp(utc_text, F.lit(f"{fmt} X")))
        for fmt in formats
    ]
    return from_micros(F.coalesce(*candidates, F.lit(None).cast("long")))


def from_excel_serial(serial: Column, is_1904_system: Column) -> Column:
    """Convert an Excel serial date in the 1900 or 1904 date system to a timestamp, rounded to the second.

    Serials below 61 return null because they are time-only values or are affected by Excel's 1900 leap year bug.
    Dates after the year 9999 also return null.
    """
    epoch_offset_days = F.when(is_1904_system, 24_107).otherwise(25_569).cast("long")
    seconds = (
        F.floor(F.when(serial.between(61, 3_000_000), serial) * 86_400 + 0.5)
        - epoch_offset_days * 86_400
    )
    return from_micros(F.when(seconds < _SECONDS_TO_YEAR_10000, seconds) * 1_000_000)


def file_date(path_column: str) -> Column:
    """Extract the date from a ``_YYYYMMDD.csv`` path suffix, or return null if it is missing or invalid."""
    suffix = f"substr({path_column}, -13)"
    return F.expr(
        rf"try_to_date(regexp_replace({suffix}, r'(?s)^_({_YEAR_PATTERN})(\d\d)(\d\d)\.csv|^.*', '$1-$2-$3'))"
    )


def year_month(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(day, "yyyy-MM")


def days_in_month(month: Column | str) -> Column:
    """Return the number of days in a month given as ``YYYY-MM``."""
    return F.dayofmonth(F.last_day(F.try_to_date(month)))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the Unix epoch."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a wall-clock timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity, so negative (pre-epoch) values also round down."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
