"""Check incoming files for corruption and schema drift before ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.schemas import EXPORT_FIELDS
from shiftledger.sources.dropped_csv import split_csv_files
from shiftledger.sources.share import EXPORT, WORKBOOK, Share
from shiftledger.sources.workbooks import decode_workbooks


def check_intake(
    share: Share, expected_columns: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Return one row per workbook or export with its ``status``, data row count, and missing and extra columns."""
    data_row_count = F.size(
        F.filter("rows.row_no", lambda row_no: row_no > F.col("header_row_no"))
    )
    workbooks_df = (
        decode_workbooks(share.contents(WORKBOOK))
        .groupBy("file_path", "column_names", F.isnull("problem").alias("readable"))
        .agg(F.sum(data_row_count).alias("data_rows"), F.lit(WORKBOOK).alias("kind"))
    )
    exports_df = split_csv_files(share.contents(EXPORT)).select(
        "file_path",
        "column_names",
        F.lit(True).alias("readable"),
        F.size("records").cast("long").alias("data_rows"),
        F.lit(EXPORT).alias("kind"),
    )

    is_readable = F.col("readable")
    expected = F.lit(list(expected_columns))
    missing = F.array_except(expected, "column_names")
    extra = F.array_except("column_names", expected)

    def format_column_list(names: Column) -> Column:
        return F.when(is_readable, F.array_join(F.sort_array(names), ","))

    status = (
        F.when(~is_readable, "unreadable")
        .when(F.col("data_rows") == 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return workbooks_df.unionByName(exports_df).select(
        "file_path",
        "kind",
        status.alias("status"),
        F.when(is_readable, F.col("data_rows")).alias("data_rows"),
        format_column_list(missing).alias("missing_columns"),
        format_column_list(extra).alias("extra_columns"),
    )
