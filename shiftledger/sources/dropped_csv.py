"""Parse many small CSV files from their bytes, tolerating schema drift between files.

Spark's CSV source maps columns by position for all files in a scan, so it would silently swap
reordered columns. This module parses files with regular expressions in the JVM and resolves columns
by name. For files too large to fit in a single value, see :mod:`shiftledger.sources.headed_csv`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.headers import normalize_header_array
from shiftledger.functions.numbers import PLAIN_NUMBER_PATTERN, parse_double
from shiftledger.functions.text import clean_text, strip_padding
from shiftledger.operators.cleaning import clean_timecards
from shiftledger.schemas import EXPORT_FIELDS
from shiftledger.sources.binding import (
    bind_fields,
    extra_columns,
    get_undeclared_columns,
    resolve_column_positions,
)

DROPPED_CSV_COLUMNS = (*EXPORT_FIELDS, "leads_note_free_text")

# An opening quote is recognized only at the start of a field; if unclosed, it runs to the end of the file.
# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_TYPES_BY_WIDTH = ("empty", "number", "text")
_RESERVED_COLUMNS = ("file_path", "record_no", "year_month")


def _unquote(field: Column) -> Column:
    quoted, remainder = (
        F.regexp_extract(field, f'(?s)^(?:"({_QUOTED_TEXT_PATTERN})"?)?+(.*)', group)
        for group in (1, 2)
    )
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), remainder)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def split_csv_files(files: DataFrame) -> DataFrame:
    """Split each file into its raw ``header``, ``column_names``, ``column_places`` and unparsed data ``records``.

    Expects UTF-8 with LF or CRLF line endings. Invalid bytes are replaced and empty lines are skipped.
    """
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("file_bytes").cast("string")), r"^\uFEFF|\r(?=\n)", ""
    )
    split_df = files.select(
        "file_path",
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    with_header_df = split_df.select(
        "file_path",
        F.coalesce(_split_fields(F.get("records", 0)), F.array()).alias("header"),
        F.slice("records", 2, F.size("records")).alias("records"),
    )
    positions = F.transform("header", lambda _, place: place)
    return with_header_df.withColumns(
        {"column_names": normalize_header_array("header"), "column_places": positions}
    )


def read_records(
    files: DataFrame,
    columns: Sequence[str] = DROPPED_CSV_COLUMNS,
    keep_others: bool = False,
) -> DataFrame:
    """Return one row per record with ``file_path``, ``record_no`` and the requested columns as strings.

    A value is null if the file lacks the column, the record is too short, or the text is empty or ``NA``.
    Names that collide with a column added here or during cleaning get an ``_in_file`` suffix.
    ``keep_others`` collects the file's remaining columns in ``extra_columns``.
    """
    resolved_df = split_csv_files(files).withColumn(
        "places", resolve_column_positions(columns)
    )
    value_exprs = [
        clean_text(field).alias(_rename_if_reserved(name))
        for name, field in bind_fields(columns).items()
    ]
    if keep_others:
        resolved_df = resolved_df.withColumn("others", get_undeclared_columns(columns))
        value_exprs.append(extra_columns(_parse_text_and_number))
    # With a non-outer explode, Spark would infer a non-empty filter and split each file twice.
    records_df = resolved_df.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    )
    records_df = records_df.filter(F.isnotnull("index")).withColumn(
        "fields", _split_fields(F.col("record"))
    )
    return records_df.select(
        "file_path", (F.col("index") + 1).alias("record_no"), *value_exprs
    )


def _parse_text_and_number(place: Column) -> tuple[Column, Column]:
    return clean_text(F.get("fields", place)), parse_double(F.get("fields", place))


def _rename_if_reserved(name: str) -> str:
    return f"{name}_in_file" if name in _RESERVED_COLUMNS else name


def _infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, as an index into ``_TYPES_BY_WIDTH``."""

    def widen_type(width: Column, field: Column) -> Column:
        is_number = clean_text(field).rlike(rf"^{PLAIN_NUMBER_PATTERN}\z")
        return F.greatest(width, F.when(is_number, 1).when(~is_number, 2))

    widths = F.aggregate(
        "records",
        F.array().cast("array<int>"),
        lambda acc, record: F.zip_with(acc, _split_fields(record), widen_type),
    )
    columns_df = split_csv_files(files).withColumn("widths", widths)
    columns_df = columns_df.select(
        "file_path",
        "header",
        "widths",
        F.posexplode_outer("column_names").alias("place", "name"),
    )
    return columns_df.filter(F.isnotnull("place")).select(
        "file_path",
        (F.col("place") + 1).alias("column_no"),
        strip_padding(F.get("header", "place")).alias("raw_header"),
        F.col("name").alias("column_name"),
        F.coalesce(F.get("widths", "place"), F.lit(0)).alias("width"),
    )


def describe_headers(files: DataFrame) -> DataFrame:
    """List each file's columns with their raw header, snake_case name and type inferred from all values."""
    return (
        _infer_column_types(files)
        .withColumn("guessed_type", F.get(F.lit(list(_TYPES_BY_WIDTH)), "width"))
        .drop("width")
    )


def read_with_all_columns(files: DataFrame) -> DataFrame:
    """Read all records into one typed DataFrame in a single pass, preserving every source column.

    Timecard fields get the standard cleaning and are null if missing from a file. ``extra_columns`` holds the
    remaining columns in header order, each with a ``name``, a ``text_value`` and, if numeric, a ``number_value``.
    """
    timecards_df = clean_timecards(read_records(files, EXPORT_FIELDS, keep_others=True))
    return timecards_df.selectExpr("* EXCEPT (extra_columns)", "extra_columns")
