"""String cleaning, pattern matching and value mapping."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
NULL_TEXT = "NA"
# Quotes are escaped by doubling. Without the second option, Spark drops NUL characters from values that contain a quote.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs. Values without a tab use ``trim``, which is three times as fast."""
    return F.when(F.contains(text, F.lit("\t")), F.btrim(text, F.lit(" \t"))).otherwise(
        F.trim(text)
    )


def clean_text(text: Column | str) -> Column:
    """Trim spaces and tabs, then convert empty strings and ``NA`` to null."""
    stripped = strip_padding(text)
    return F.when(~stripped.isin("", NULL_TEXT), stripped)


def squish(text: Column | str) -> Column:
    """Trim Unicode whitespace and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def matches_any(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether the text fully matches any wildcard pattern, where ``*`` matches any characters, including slashes.

    Spark optimizes the common ``LIKE`` patterns into simple prefix, suffix and substring checks.
    """
    like_patterns = [
        re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%") for pattern in patterns
    ]
    return reduce(or_, map(text.like, like_patterns), F.lit(False))


def is_one_of(value: Column, members: Iterable[str]) -> Column:
    """Null-safe ``isin`` that returns false instead of null for a null value."""
    return F.coalesce(value.isin(list(members)), F.lit(False))


def recode(
    value: Column, mapping: Mapping[str, str], otherwise: Column | None = None
) -> Column:
    """Replace values using ``mapping``. Unmapped values become ``otherwise`` if given, and are unchanged if not."""
    replacements = [F.when(value == old, new) for old, new in mapping.items()]
    return F.coalesce(*replacements, value if otherwise is None else otherwise)
