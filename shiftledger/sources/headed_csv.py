"""Read CSV files of any size with Spark's CSV source, resolving columns by header name.

A scan maps columns by position for all its files, so files are grouped by header with one scan per
group. Files that may contain quoted line breaks are not splittable and are each read by one task.
Files declared ``single_line`` are split across tasks. In both cases each file is scanned once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shiftledger.errors import InputError
from shiftledger.functions.headers import column_names
from shiftledger.functions.text import CSV_QUOTING, clean_text, matches_any
from shiftledger.operators.relational import (
    add_pushdown_barrier,
    require_columns,
    union_by_name,
)
from shiftledger.sources.dropped_csv import read_records, split_csv_files
from shiftledger.sources.file_tree import list_files, load_files
from shiftledger.storage.files import Location

# Only match gzipped files that are Spark part files; any other may be a backup of a sibling CSV.
_CSV_FILE_PATTERN = r"(?:\.csv|(?:^|/)part-[^/]*\.csv\.gz)\z"
_BYTES_PER_READ = 4 * 1024
_FIRST_RECORD_PATTERN = re.compile(
    rb'(?:\xef\xbb\xbf)?+[\r\n]*+(?:[^"\n]++|"[^"]*+")++\n'
)


def list_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """List a single file, or all CSV files under a directory, with ``file_path`` relative to the location's parent."""
    source = Location(spark, location)
    base_name = source.qualified().rpartition("/")[2]
    if not source.is_folder():
        return _paths_to_dataframe(spark, [base_name])
    files = list_files(spark, location).filter(
        F.col("file_path").rlike(_CSV_FILE_PATTERN)
    )
    # Skip uncommitted job output, which Spark stages under _temporary.
    files = files.filter("file_path NOT RLIKE '(^|/)_temporary/'")
    return files.select(
        F.concat(F.lit(f"{base_name}/"), "file_path").alias("file_path")
    )


def read_headed_csv(
    spark: SparkSession,
    location: str,
    required_columns: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Read all files from :func:`list_csv_files` with :func:`read_listed_csv`. At least one must have a header."""
    df = read_listed_csv(
        list_csv_files(spark, location),
        location,
        required_columns,
        aliases,
        single_line,
    )
    if df.columns == ["file_path"]:
        raise InputError(f"{location} holds no headed CSV file")
    return df


def read_listed_csv(
    files: DataFrame,
    location: str,
    required_columns: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Read a subset of the files from :func:`list_csv_files` into ``file_path`` and snake_case string columns.

    Values are trimmed of spaces and tabs, and are null if empty, ``NA`` or missing from their file.
    ``aliases`` renames a column unless the file already has the target name. The job fails if a file then lacks
    any of ``required_columns``. ``single_line`` lists path patterns for files with one line per record.
    """
    spark = files.sparkSession
    parent = Location(spark, location).qualified().rpartition("/")[0]
    scans = []
    for header, is_hidden, multiline, paths in _group_files_by_header(
        files, parent, single_line
    ):
        records_df = (
            _load_csv_records(spark, parent, paths, header)
            if is_hidden
            else _scan(spark, parent, paths, header, multiline)
        )
        scan_df = records_df.toDF(
            "file_path",
            *_resolve_column_names(
                header, {"file_path": "file_path_in_file", **(aliases or {})}
            ),
        )
        require_columns(scan_df.columns, required_columns, paths[0])
        scans.append(scan_df)
    return (
        union_by_name(scans, fill_missing=True)
        if scans
        else _paths_to_dataframe(spark, [])
    )


def _resolve_column_names(
    header: Sequence[str], aliases: Mapping[str, str]
) -> list[str]:
    names = column_names(header)
    return [
        name if aliases.get(name, name) in names else aliases[name] for name in names
    ]


def _paths_to_dataframe(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def _group_files_by_header(
    files: DataFrame, parent: str, single_line: Sequence[str]
) -> list[Row]:
    """Group file paths by header and read mode, collecting one row per scan."""
    header_bytes_df = load_files(files, parent, _read_header_bytes, unzip=True)
    headers_df = add_pushdown_barrier(
        split_csv_files(header_bytes_df), "header"
    ).filter("size(header) > 0")
    # Spark's CSV source skips names starting with "_" or "." even when the path is passed explicitly.
    is_hidden = F.col("file_path").rlike(r"(?:^|/)[_.][^/]*\z").alias("hidden")
    layouts = headers_df.groupBy(
        "header",
        is_hidden,
        (~matches_any(F.col("file_path"), single_line)).alias("whole_files"),
    )
    return sorted(
        layouts.agg(F.sort_array(F.collect_list("file_path"))).collect(),
        key=lambda layout: layout[-1][0],
    )


def _read_header_bytes(stream: BinaryIO) -> bytes:
    """Read enough bytes to cover the first record, which ends at the first unquoted line break."""
    buffer = b""
    while not _FIRST_RECORD_PATTERN.match(buffer) and (
        chunk := stream.read(max(len(buffer), _BYTES_PER_READ))
    ):
        buffer += chunk
    return buffer


def _escape_glob_paths(parent: str, paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{parent}/{path}") for path in paths]


def _relative_path(parent: str) -> Column:
    """Return a row's source file path relative to ``parent``, decoding Spark's percent-encoding."""
    scheme_pattern = "^[^:]+:/*"
    decoded_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    start = len(re.sub(scheme_pattern, "", f"{parent}/")) + 1
    return F.substr(
        F.regexp_replace(decoded_path, scheme_pattern, ""), F.lit(start)
    ).alias("file_path")


def _scan(
    spark: SparkSession,
    parent: str,
    paths: Sequence[str],
    header: Sequence[str],
    multiline: bool,
) -> DataFrame:
    names = column_names(header)
    # Spark warns for each file whose header differs from the schema, but rejects duplicate names in a schema.
    is_unique = len({field.lower() for field in header}) == len(header)
    schema = StructType(
        [StructField(field, StringType()) for field in (header if is_unique else names)]
    )
    reader = spark.read.schema(schema).options(
        header=True, multiLine=multiline, **CSV_QUOTING
    )
    raw_df = reader.csv(_escape_glob_paths(parent, paths))
    fields = [f"field_{index}" for index in range(len(header))]
    return (
        raw_df.select(_relative_path(parent), "*")
        .toDF("path", *fields)
        .select("path", *map(clean_text, fields))
    )


def _load_csv_records(
    spark: SparkSession, parent: str, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    return read_records(
        load_files(_paths_to_dataframe(spark, paths), parent), column_names(header)
    ).drop("record_no")
