"""Normalization of hand-written headers into unique snake_case column names.

The same rules are implemented twice: in Python, to build a schema from one table's header, and as
a Spark expression, for a column that holds the headers of many files.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Applied in order. Each regex behaves the same in Python and in Spark.
_SNAKE_CASE_REPLACEMENTS = (
    ("'", ""),
    ("(?<=[a-z])(?=[A-Z])", "_"),
    ("[^A-Za-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^(?![A-Za-z])", "x"),
)


def snake_case(header: str) -> str:
    """``Work Detail Hours`` gives ``work_detail_hours``, and ``1`` gives ``x1``."""
    for pattern, replacement in _SNAKE_CASE_REPLACEMENTS:
        header = re.sub(pattern, replacement, header)
    return header.lower()


def column_names(headers: Iterable[str]) -> list[str]:
    """Convert a table's headers to unique column names, suffixing duplicates with ``_2``, ``_3`` and so on."""
    names = [snake_case(header) for header in headers]
    while len(set(names)) < len(names):
        counts: Counter[str] = Counter()
        for index, name in enumerate(names):
            counts[name] += 1
            if counts[name] > 1:
                names[index] = f"{name}_{counts[name]}"
    return names


def normalize_header_array(headers: Column | str) -> Column:
    """Apply the :func:`column_names` rules to an array column, treating null headers as empty strings."""

    def to_snake_case(header: Column) -> Column:
        header = F.coalesce(header, F.lit(""))
        for pattern, replacement in _SNAKE_CASE_REPLACEMENTS:
            header = F.regexp_replace(header, pattern, replacement)
        return F.lower(header)

    def suffix_duplicates(names: Column, _: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            prior_count = F.size(
                F.filter(F.slice(names, 1, index), lambda other: other == name)
            )
            return F.concat_ws("_", name, F.when(prior_count > 0, prior_count + 1))

        return F.when(F.array_distinct(names) == names, names).otherwise(
            F.transform(names, add_suffix)
        )

    # Run multiple passes, because a suffixed name can collide with a header that already has that suffix.
    return F.aggregate(
        headers,
        F.transform(headers, to_snake_case).cast("array<string>"),
        suffix_duplicates,
    )
