"""Parse manually maintained CSV sheets that contain the time-code and hour-bin lookups side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.schemas import HOUR_BINS_SCHEMA, TIME_CODES_SCHEMA
from shiftledger.sources.dropped_csv import read_records
from shiftledger.storage.scratch import materialize

LOOKUP_COLUMNS = {
    "time_codes": (*TIME_CODES_SCHEMA.names, "paid_unpaid"),
    "hour_bins": tuple(HOUR_BINS_SCHEMA.names),
}
_SHEET_COLUMNS = [name for names in LOOKUP_COLUMNS.values() for name in names]


def split_sheets(files: DataFrame) -> DataFrame:
    """Return one row per file, record and non-empty ``lookup``, with the other lookup's columns set to null.

    The lookups are identified by their headers and parsed independently, so blank cells below the shorter one yield
    no rows and a gap does not end either. Values remain strings, and duplicate and incomplete entries are kept.
    """
    records_df = read_records(
        files, ["key" if name == "bin_key" else name for name in _SHEET_COLUMNS]
    )
    lookup_structs = [
        F.struct(
            F.lit(lookup).alias("lookup"),
            "record_no",
            *[
                (F.col(name) if name in columns else F.lit(None).cast("string")).alias(
                    name
                )
                for name in _SHEET_COLUMNS
            ],
        )
        for lookup, columns in LOOKUP_COLUMNS.items()
    ]
    entries_df = records_df.withColumnRenamed("key", "bin_key").select(
        "file_path", F.inline(F.array(*lookup_structs))
    )
    return entries_df.filter(F.coalesce(*_SHEET_COLUMNS).isNotNull())


def get_latest_entries(files: DataFrame) -> DataFrame:
    """Return the entries of the latest non-empty sheet by ``modified_at``, breaking ties by ascending path."""
    entries_df = materialize(split_sheets(files), "sheet-entries")
    non_empty_df = files.select("file_path", "modified_at").join(
        entries_df, "file_path", "left_semi"
    )
    latest_file = non_empty_df.orderBy(F.desc("modified_at"), "file_path").first()
    return entries_df.filter(
        F.col("file_path") == (latest_file and latest_file.file_path)
    )


def extract_lookup(entries_df: DataFrame, name: str) -> DataFrame:
    """Extract the ``time_codes`` or ``hour_bins`` lookup as a separate DataFrame."""
    return entries_df.filter(F.col("lookup") == name).select(*LOOKUP_COLUMNS[name])
