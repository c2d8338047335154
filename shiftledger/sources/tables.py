"""Readers for tables stored as Parquet or as CSV with a header row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger.errors import InputError
from shiftledger.functions.dates import file_date
from shiftledger.functions.headers import column_names
from shiftledger.operators.relational import (
    null_safe_join,
    require_columns,
    add_missing_columns,
)
from shiftledger.operators.snapshots import eligible_exports
from shiftledger.schemas import (
    EMPLOYEE_DAY_KEY,
    EXPORT_FIELDS,
    HEADER_ALIASES,
    get_required_columns,
)
from shiftledger.sources.headed_csv import (
    list_csv_files,
    read_headed_csv,
    read_listed_csv,
)
from shiftledger.sources.text_types import cast_from_text, infer_types
from shiftledger.storage.files import Location
from shiftledger.storage.scratch import materialize


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or otherwise its first data file, has a ``.parquet`` extension."""
    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"there is no input at {path}")
    if path.rstrip("/").endswith(".parquet"):
        return True
    return next(
        (name for name in location.file_names() if not name.startswith(("_", "."))), ""
    ).endswith(".parquet")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_extra: bool = False,
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Read a table with its declared schema. Fail on missing required columns, which Spark would read as null."""
    if is_parquet(spark, path):
        file_schema = spark.read.parquet(path).schema
        require_columns(file_schema.names, get_required_columns(schema), path)
        fields = [
            *schema,
            *(
                field
                for field in file_schema
                if keep_extra and field.name not in schema.names
            ),
        ]
        df = spark.read.schema(StructType(fields)).parquet(path)
        # Restore the column order, since Spark moves partition columns to the end.
        return df.selectExpr(*[f"`{field.name}`" for field in fields])
    aliases = {
        header: name for header, name in HEADER_ALIASES.items() if name in schema.names
    }
    raw_df = read_headed_csv(
        spark, path, get_required_columns(schema), aliases, single_line
    ).drop("file_path")
    extra_columns = [
        name for name in raw_df.columns if keep_extra and name not in schema.names
    ]
    typed_columns = [
        cast_from_text(field.name, field.dataType).alias(field.name) for field in schema
    ]
    return add_missing_columns(raw_df, schema.names).select(
        *typed_columns, *extra_columns
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, single_line: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file or directory, converting headers to snake_case and inferring column types."""
    return infer_types(
        read_headed_csv(spark, path, single_line=single_line).drop("file_path")
    )


def read_csv_archive(
    spark: SparkSession,
    path: str,
    file_filter: Callable[[DataFrame], DataFrame] = eligible_exports,
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Read daily exports recursively as raw lines, with a ``line_id`` ordered by file date, path and line.

    Only files selected by ``file_filter`` are opened. They are read once, eagerly, and materialized in columnar
    format. Every file must have the employee and work date columns; other missing fields are filled with null.
    """
    raw_df = read_listed_csv(
        file_filter(list_csv_files(spark, path)),
        path,
        EMPLOYEE_DAY_KEY,
        single_line=single_line,
    )
    id_columns = {
        "_task": F.spark_partition_id(),
        "line_id": F.monotonically_increasing_id(),
    }
    lines_df = materialize(
        add_missing_columns(raw_df, EXPORT_FIELDS).withColumns(id_columns),
        "export-lines",
    )
    # IDs are consecutive within each file split. Compute one offset per split to put them in global file order.
    splits_df = lines_df.groupBy("file_path", "_task").agg(
        F.min("line_id").alias("first"), F.max("line_id").alias("last")
    )
    file_order_window = Window.orderBy(
        file_date("file_path").asc_nulls_last(), "file_path", "_task"
    )
    offset = F.sum(F.expr("last - first + 1")).over(file_order_window) - F.col("last")
    offsets_df = materialize(
        splits_df.select("file_path", "_task", offset.alias("_shift")), "file-shifts"
    )
    joined_df = null_safe_join(lines_df, offsets_df, ["file_path", "_task"])
    return joined_df.withColumn("line_id", F.expr("line_id + _shift")).drop(
        "_task", "_shift"
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def read_catalog(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ("*.csv",)
) -> dict[str, DataFrame]:
    """Read each matching file in a directory as a table named after the file. CSV columns remain strings."""
    files = [
        name
        for name in Location(spark, folder).child_names()
        if any(fnmatchcase(name, p) for p in patterns)
    ]
    tables = {}
    for table_name, file_name in zip(
        column_names(name.rpartition(".")[0] for name in files), files
    ):
        if file_name.endswith(".parquet"):
            tables[table_name] = spark.read.parquet(f"{folder}/{file_name}")
        else:
            tables[table_name] = read_headed_csv(spark, f"{folder}/{file_name}").drop(
                "file_path"
            )
    return tables
