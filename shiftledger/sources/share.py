"""Source for the file share that holds station exports and month-end payroll workbooks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.dates import file_date
from shiftledger.functions.text import base_name, matches_any
from shiftledger.operators.sizing import repartition_for_parallelism
from shiftledger.sources.file_tree import list_files, load_files

WORKBOOK = "workbook"
EXPORT = "export"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ShareLayout:
    """Rules for selecting input files. Paths are relative to the share, and ``*`` in a pattern matches any text.

    Workbooks must be directly in a listed folder and are matched by name; names starting with ``~`` are lock files.
    """

    workbook_folders: Sequence[str] = ("month_end/final", "month_end/final/archive")
    workbook_names: Sequence[str] = ("*.xlsx",)
    excluded_workbooks: Sequence[str] = ("~*",)
    export_paths: Sequence[str] = ("drops/*.csv",)
    excluded_exports: Sequence[str] = rules.EXCLUDED_EXPORT_PATTERNS

    def names_a_workbook(self, path: Column) -> Column:
        name = base_name(path)
        return matches_any(name, self.workbook_names) & ~matches_any(
            name, self.excluded_workbooks
        )

    def kind_of(self, path: Column) -> Column:
        """Classify a path as ``workbook``, ``export`` or ``skipped``."""
        folder = F.regexp_extract(path, "(?s)^(.*)/", 1)
        in_workbook_folder = folder.isin(
            [workbook_folder.strip("/") for workbook_folder in self.workbook_folders]
        )
        is_workbook = in_workbook_folder & self.names_a_workbook(path)
        is_export = matches_any(path, self.export_paths) & ~matches_any(
            path, self.excluded_exports
        )
        return F.when(is_workbook, WORKBOOK).when(is_export, EXPORT).otherwise(SKIPPED)


@dataclass(frozen=True)
class Share:
    """A file share backed by a DataFrame of ``file_path`` and ``file_bytes``, or by a file listing of ``root``."""

    files: DataFrame
    layout: ShareLayout = ShareLayout()
    root: str | None = None

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, layout: ShareLayout = ShareLayout()
    ) -> Share:
        return cls(list_files(spark, root), layout, root)

    def manifest(self) -> DataFrame:
        """Return each file's path, name, kind, date (parsed from the name) and size."""
        size = F.col("size_bytes") if self.root else F.length("file_bytes").cast("long")
        return self.files.select(
            "file_path",
            base_name("file_path").alias("file_name"),
            self.layout.kind_of(F.col("file_path")).alias("kind"),
            file_date("file_path").alias("file_date"),
            size.alias("size_bytes"),
        )

    def contents(self, kind: str) -> DataFrame:
        """Return the path and bytes of each file of the given kind."""
        return self.contents_where(self.layout.kind_of(F.col("file_path")) == kind)

    def all_workbooks(self) -> DataFrame:
        """Return the path and bytes of every workbook, regardless of folder."""
        return self.contents_where(self.layout.names_a_workbook(F.col("file_path")))

    def contents_where(self, condition: Column) -> DataFrame:
        """Return the path and bytes of each matching file, partitioned for parallel decoding."""
        filtered_df = self.files.filter(condition)
        if self.root:
            return load_files(filtered_df, self.root)
        # Repartition because a table of files has a few large row groups, each readable by only one task.
        return repartition_for_parallelism(
            filtered_df.select("file_path", "file_bytes")
        )
