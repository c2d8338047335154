"""Cast CSV string columns to declared or inferred types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

_GROUPED_DIGITS_PATTERN = r"[1-9]\d{0,2}(?:,\d{3})+"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
# The pattern that every value in a column must match for each type to be inferred, narrowest type first.
# Values with a leading zero, such as 0630, are codes and remain strings.
_TYPE_PATTERNS = {
    BooleanType(): "(?i:true|false)",
    LongType(): rf"[+-]?(?:0|[1-9]\d*|{_GROUPED_DIGITS_PATTERN})",
    DoubleType(): rf"[+-]?(?:0|[1-9]\d*|{_GROUPED_DIGITS_PATTERN})(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity",
    DateType(): _ISO_DATE_PATTERN,
    TimestampNTZType(): rf"{_ISO_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?",
}


def cast_from_text(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values.

    Spreadsheets and statistics packages write the number 100000 as ``100,000`` or ``1e+05``, so both are accepted.
    """
    text = F.col(column)
    if not isinstance(data_type, NumericType):
        return text.try_cast(data_type)
    has_thousands_separator = text.contains(",") & text.rlike(
        rf"^[+-]?{_GROUPED_DIGITS_PATTERN}(?![\d,])"
    )
    normalized = F.when(has_thousands_separator, F.replace(text, F.lit(","))).otherwise(
        text
    )
    if not isinstance(data_type, IntegralType):
        return normalized.try_cast(data_type)
    number = normalized.try_cast("decimal(38,18)")
    return F.coalesce(
        normalized.try_cast(data_type),
        F.when(number % 1 == 0, number.try_cast(data_type)),
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. All-null columns remain strings.

    Eagerly scans all rows in a single pass. Unlike inferring from the first rows, this never loses a value.
    """
    values_df = df.unpivot([], df.columns, "name", "value").filter("value IS NOT NULL")
    type_checks = [
        F.bool_and(
            F.col("value").rlike(rf"^(?:{pattern})\z")
            & F.isnotnull(cast_from_text("value", data_type))
        )
        for data_type, pattern in _TYPE_PATTERNS.items()
    ]
    inferred_types = {
        name: next(
            (
                data_type
                for data_type, all_match in zip(_TYPE_PATTERNS, results)
                if all_match
            ),
            StringType(),
        )
        for name, *results in values_df.groupBy("name").agg(*type_checks).collect()
    }
    return df.withColumns(
        {
            name: cast_from_text(name, data_type)
            for name, data_type in inferred_types.items()
        }
    )
