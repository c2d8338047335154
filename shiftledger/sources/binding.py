"""Resolve columns by name across files with different headers.

Column positions are resolved once per file, before it is exploded into records, and each record's
fields are then selected by position. This lets all file layouts share one query plan without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_column_positions(columns: Sequence[str]) -> Column:
    """Look up each column's position from a file's ``column_names`` and ``column_places``; null if missing."""
    return F.transform(
        F.lit(list(columns)).cast("array<string>"),
        lambda name: F.get(
            "column_places", F.array_position("column_names", name).cast("int") - 1
        ),
    )


def bind_fields(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its text value, using the record's ``fields`` and the file's ``places``."""
    return {
        name: F.expr(f"get(fields, places[{index}])")
        for index, name in enumerate(columns)
    }


def build_extra_column_entry(
    name: Column, text_value: Column, number_value: Column
) -> Column:
    """Build one struct element of the ``extra_columns`` array."""
    return F.struct(
        name.alias("name"),
        text_value.alias("text_value"),
        number_value.alias("number_value"),
    )


def get_undeclared_columns(declared_columns: Sequence[str]) -> Column:
    """Return the ``name`` and position (``place``) of each undeclared column in a file, in header order."""
    columns = F.arrays_zip(
        F.col("column_names").alias("name"), F.col("column_places").alias("place")
    )
    return F.filter(columns, lambda column: ~column["name"].isin(*declared_columns))


def extra_columns(get_values: Callable[[Column], tuple[Column, Column]]) -> Column:
    """Collect a record's text and numeric values for each column in ``others``. An array supports any set of columns."""
    entries = F.transform(
        "others",
        lambda column: build_extra_column_entry(
            column["name"], *get_values(column["place"])
        ),
    )
    return entries.alias("extra_columns")
