"""Locate and load the input datasets for a run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger import schemas
from shiftledger.errors import InputError
from shiftledger.functions.text import matches_any
from shiftledger.operators.classification import Lookups
from shiftledger.operators.cleaning import normalize_date_formats
from shiftledger.operators.relational import add_missing_columns
from shiftledger.operators.snapshots import eligible_exports
from shiftledger.rules import Rules
from shiftledger.sources.file_tree import load_files
from shiftledger.sources.headed_csv import list_csv_files
from shiftledger.sources.lookup_sheets import extract_lookup, split_sheets
from shiftledger.sources.share import EXPORT, Share, ShareLayout
from shiftledger.sources.tables import (
    is_parquet,
    read_parquet_stream,
    read_catalog,
    read_csv_archive,
    read_table,
)
from shiftledger.sources.warehouse import Warehouse, fetch_crew_records
from shiftledger.sources.watched_folder import watch_folder
from shiftledger.storage.files import Location
from shiftledger.storage.scratch import materialize

INPUT_NAMES = (
    "timecard_history",
    "timecard_exports",
    "share_files",
    "station_workbooks",
    "planning_files",
    "time_codes",
    "hour_bins",
    "lookup_sheet",
    "stations",
    "forecasts",
    "labor_budget",
    "flight_history",
    "rules",
)
_CODE_SHEET_PATTERNS = ("codes/*.csv",)
# Columns added by the jobs. Undeclared source columns with these names get an ``_in_file`` suffix.
_ADDED_COLUMNS = {
    *schemas.CELL_KEY,
    *"workgroup as_code_key year_month line_id file_path priority source_file".split(),
}
_STREAMING_SCHEMAS = {
    "timecard_history": schemas.TIMECARD_HISTORY_SCHEMA,
    "timecard_exports": schemas.TIMECARD_EXPORTS_SCHEMA,
    "flight_history": schemas.FLIGHT_HISTORY_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Input datasets for a run, each loaded and validated on first access.

    Inputs are resolved in ``folder`` as ``<name>.parquet``, ``<name>.csv`` or ``<name>``, unless
    overridden in ``locations``. Forecast sheets are the CSV files in ``forecasts``, falling back to
    the ``hours_forecast_*`` and ``overtime_forecast_*`` tables. Flights are read from the
    ``warehouse`` if configured. A ``lookup_sheet``, one CSV file with both lookups side by side,
    overrides ``time_codes`` and ``hour_bins``. ``rules.toml`` is optional.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    warehouse: Warehouse | None = None
    share_layout: ShareLayout | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.locations) - set(INPUT_NAMES)):
            raise InputError(
                f"unknown input(s) {', '.join(unknown)}; the inputs are {', '.join(INPUT_NAMES)}"
            )

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        base_path = f"{self.folder}/{name}"
        return next(
            (
                base_path + ext
                for ext in (".parquet", ".csv")
                if Location(self.spark, base_path + ext).exists()
            ),
            base_path,
        )

    @cached_property
    def rules(self) -> Rules:
        rules_file = Location(
            self.spark, self.locations.get("rules", f"{self.folder}/rules.toml")
        )
        if rules_file.exists():
            return Rules.from_toml(rules_file.read_text())
        if "rules" in self.locations:
            raise InputError(f"there is no input at {self.locations['rules']}")
        return Rules()

    def _table(
        self, name: str, schema: StructType, keep_others: bool = False
    ) -> DataFrame:
        return read_table(
            self.spark,
            self.location(name),
            schema,
            keep_others,
            self.rules.single_line_csv,
        )

    def _with_extra_columns(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Select the schema columns, followed by the extra columns enabled in the rules, cast to string."""
        extra_columns = self.rules.extra_timecard_columns
        cast_exprs = [f"CAST(`{name}` AS STRING)" for name in extra_columns]
        if self.rules.keep_all_columns:
            undeclared_columns = [
                name
                for name in df.columns
                if name not in (*schema.names, *extra_columns)
            ]
            aliases = {
                name: f"{name}_in_file" if name in _ADDED_COLUMNS else name
                for name in undeclared_columns
            }
            cast_exprs += [
                f"string(`{name}`) AS `{alias}`" for name, alias in aliases.items()
            ]
        return add_missing_columns(df, extra_columns).selectExpr(
            *schema.names, *cast_exprs
        )

    def _as_exports(self, df: DataFrame) -> DataFrame:
        return normalize_date_formats(
            self._with_extra_columns(df, schemas.TIMECARD_EXPORTS_SCHEMA),
            self.rules.date_layouts,
        )

    @cached_property
    def history_as_stored(self) -> DataFrame:
        """Timecard history with all stored columns, regardless of which ones the rules retain."""
        return self._table(
            "timecard_history", schemas.TIMECARD_HISTORY_SCHEMA, keep_others=True
        )

    @cached_property
    def history(self) -> DataFrame:
        return self._with_extra_columns(
            self.history_as_stored, schemas.TIMECARD_HISTORY_SCHEMA
        )

    @cached_property
    def exports(self) -> DataFrame:
        """Raw records from the export archive. For a CSV directory, only eligible files are read."""
        if not is_parquet(self.spark, self.location("timecard_exports")):
            return self.needed_exports(lambda files: files)
        raw_df = self._table(
            "timecard_exports", schemas.TIMECARD_EXPORTS_SCHEMA, keep_others=True
        )
        return self._as_exports(raw_df)

    @cached_property
    def eligible_exports(self) -> DataFrame:
        return eligible_exports(self.exports, self.rules.excluded_exports)

    def needed_exports(
        self, file_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the eligible exports, using ``file_filter`` to prune the file listing.

        Pruned CSV files are never opened. A Parquet table returns all eligible rows, leaving pruning to the job.
        """
        location = self.location("timecard_exports")
        excluded = self.rules.excluded_exports
        if is_parquet(self.spark, location):
            return self.eligible_exports
        raw_df = read_csv_archive(
            self.spark,
            location,
            lambda files: file_filter(eligible_exports(files, excluded)),
            self.rules.single_line_csv,
        )
        return self._as_exports(raw_df)

    @cached_property
    def layout(self) -> ShareLayout:
        return self.share_layout or ShareLayout(
            excluded_exports=self.rules.excluded_exports
        )

    def _files(self, name: str) -> Share:
        location = self.location(name)
        if location.rstrip("/").endswith(".parquet"):
            return Share(
                read_table(self.spark, location, schemas.SHARE_FILES_SCHEMA),
                self.layout,
            )
        return Share.in_folder(self.spark, location, self.layout)

    @cached_property
    def share(self) -> Share:
        return self._files("share_files")

    @cached_property
    def station_workbooks(self) -> DataFrame:
        return self._files("station_workbooks").all_workbooks()

    @cached_property
    def code_sheets(self) -> DataFrame:
        """All versions of the two code lookups in the planning files, with their bytes and ``modified_at``."""
        planning_share = self._files("planning_files")
        is_code_sheet = matches_any(F.col("file_path"), _CODE_SHEET_PATTERNS)
        listing_df = planning_share.files.filter(is_code_sheet)
        return (
            planning_share.contents_where(is_code_sheet).join(listing_df, "file_path")
            if planning_share.root
            else listing_df
        )

    @cached_property
    def _sheet_entries(self) -> DataFrame | None:
        location = self.location("lookup_sheet")
        sheet = Location(self.spark, location)
        if sheet.exists():
            files = load_files(
                list_csv_files(self.spark, location),
                sheet.qualified().rpartition("/")[0],
                unzip=True,
            )
            return materialize(split_sheets(files), "lookup-sheet")
        if "lookup_sheet" in self.locations:
            raise InputError(f"there is no input at {location}")
        return None

    def _lookup(self, name: str, schema: StructType) -> DataFrame:
        if self._sheet_entries is None:
            return self._table(name, schema)
        return extract_lookup(self._sheet_entries, name).select(*schema.names)

    @cached_property
    def time_codes(self) -> DataFrame:
        return self._lookup("time_codes", schemas.TIME_CODES_SCHEMA)

    @cached_property
    def hour_bins(self) -> DataFrame:
        return self._lookup("hour_bins", schemas.HOUR_BINS_SCHEMA)

    @cached_property
    def stations(self) -> DataFrame:
        return self._table("stations", schemas.STATIONS_SCHEMA)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(
            self.time_codes, self.hour_bins, self.stations, self.rules.timecard_titles
        )

    @cached_property
    def budget(self) -> DataFrame:
        return self._table(
            "labor_budget", schemas.LABOR_BUDGET_SCHEMA, keep_others=True
        )

    @cached_property
    def flights(self) -> DataFrame:
        if self.warehouse:
            return fetch_crew_records(
                self.spark,
                self.warehouse,
                self.rules.flights_after,
                self.rules.crew_position,
            )
        return self._table("flight_history", schemas.FLIGHT_HISTORY_SCHEMA)

    def arrivals(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream history, exports or flights from the Parquet files that land in the input's directory."""
        landing_dir = Location(self.spark, self.location(name))
        if not landing_dir.is_folder():
            raise InputError(
                f"there is no folder {self.location(name)} for {name} to arrive in"
            )
        stream_df = read_parquet_stream(
            self.spark,
            self.location(name),
            _STREAMING_SCHEMAS[name],
            max_files_per_batch,
        )
        return (
            normalize_date_formats(stream_df, self.rules.date_layouts)
            if name == "timecard_exports"
            else stream_df
        )

    def dropped_exports(self, journal_path: str) -> DataFrame:
        """Stream the raw CSV exports that land on the file share, tracking discovered files in ``journal_path``."""
        files = watch_folder(
            self.spark, self.location("share_files"), journal_path, ".csv"
        )
        return files.filter(self.layout.kind_of(F.col("file_path")) == EXPORT)

    @cached_property
    def hours_sheets(self) -> list[DataFrame]:
        return self._sheets("hours_forecast", told_by="category")

    @cached_property
    def overtime_sheets(self) -> list[DataFrame]:
        return self._sheets("overtime_forecast", told_by="job_key")

    @cached_property
    def _csv_forecasts(self) -> dict[str, DataFrame]:
        return read_catalog(self.spark, self.location("forecasts"))

    def _sheets(self, forecast_type: str, told_by: str) -> list[DataFrame]:
        """Load forecast sheets of one type. CSV file names are arbitrary, so the ``told_by`` column identifies it."""
        if self._csv_forecasts or "forecasts" in self.locations:
            sheets = [
                sheet
                for sheet in self._csv_forecasts.values()
                if told_by in sheet.columns
            ]
        else:
            sheets = list(
                read_catalog(
                    self.spark,
                    self.folder,
                    [f"{forecast_type}_*.parquet", f"{forecast_type}_*.csv"],
                ).values()
            )
        if not sheets:
            raise InputError(f"found no {forecast_type} sheet")
        return sheets
