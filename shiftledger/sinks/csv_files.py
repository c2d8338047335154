"""Read and write CSV with headers, nulls as ``NA``, ISO dates and second-precision timestamps without a time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shiftledger.functions.text import CSV_QUOTING, NULL_TEXT, clean_text

RUN_STAMP = "run_stamp"

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    **CSV_QUOTING,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Writer-only options: on read, Spark uses a faster ISO parser when no format is specified.
_DATE_FORMAT_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# Keep files small because multiline CSV is not splittable: each file is read by a single task.
_ROWS_PER_FILE = 1_000_000
# The fastest compression level already removes most of the redundancy between CSV rows.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``df`` as CSV, overwriting ``path``. Strings are trimmed of spaces and tabs and become null if empty.

    Uncompressed CSV can be over ten times the size of a stored table. Set ``compressed`` to write ``part-*.csv.gz``.
    """
    cleaned_columns = {
        name: clean_text(name) for name, data_type in df.dtypes if data_type == "string"
    }
    writer = df.withColumns(cleaned_columns).write.options(
        **_CSV_OPTIONS, **_DATE_FORMAT_OPTIONS, **(_GZIP_OPTIONS if compressed else {})
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing if a header or value does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_snapshot(df: DataFrame, archive_path: str, run_date: date) -> None:
    """Write a snapshot as gzipped CSV, overwriting only the ``run_stamp`` partition for ``run_date``."""
    write_csv(df, f"{archive_path}/{RUN_STAMP}={run_date:%Y%m%d}", compressed=True)


def read_snapshots(
    spark: SparkSession, archive_path: str, schema: StructType
) -> DataFrame:
    """Read all snapshots in an archive, including the ``run_stamp`` partition column."""
    return read_csv(
        spark, archive_path, StructType([*schema, StructField(RUN_STAMP, StringType())])
    )
