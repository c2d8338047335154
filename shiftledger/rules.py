"""Business rules: the names, labels and thresholds used by jobs, with overrides through :class:`Rules`."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from shiftledger.errors import InputError


@dataclass(frozen=True)
class TitleRule:
    """Maps job titles to a department by substring or exact match. Matching is case-sensitive."""

    department: str
    contains: Sequence[str] = ()
    equals: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.contains, str) or isinstance(self.equals, str):
            raise TypeError(
                f"the texts of the rule for {self.department} must be given as a list"
            )


# Department rules for time clock job titles. The last matching rule takes precedence.
TIMECARD_TITLE_RULES = (
    TitleRule("RAMP", contains=("RAMP",)),
    TitleRule("CLEANER", contains=("CLEANER",)),
    TitleRule(
        "GS",
        equals=(
            "J9-AGENTSPECIALIST",
            "Y61-CHIEF MAINLAND CSR",
            "J3E2-CUSTOMER SVC CHIEF AGENT",
            "J5E2-CUSTOMER SVC AGENT",
        ),
    ),
    TitleRule("WEIGHT", contains=("WEIGHT",)),
    TitleRule("LINE SERVICEMAN", contains=("LINE SERVICEMAN",)),
)

# Equivalent rules for the job titles in the overtime forecast.
FORECAST_TITLE_RULES = (
    TitleRule("RAMP", contains=("Ramp",)),
    TitleRule("CLEANER", contains=("Cleaner",)),
    TitleRule("GS", contains=("CSR", "Customer", "Agent/Specialist")),
    TitleRule("WEIGHT", contains=("Weight",)),
    TitleRule("LINE SERVICEMAN", contains=("Line",)),
)

# Department overrides by overtime forecast job key, applied regardless of job title.
JOB_KEY_OVERRIDES = {"QHNK700200R6P": "GS"}

# Mappings from planner labels in the hours forecast to their timecard equivalents.
FORECAST_DEPARTMENT_LABELS = {
    "Wt/Bal": "WEIGHT",
    "LS": "LINE SERVICEMAN",
    "Cabin": "CLEANER",
    "CSA": "GS",
    "CSR": "GS",
    "Ramp": "RAMP",
}
FORECAST_CATEGORY_LABELS = {
    "Sick Hours": "Sick Leave",
    "Total Hours": "Regular Hours",
    "Cabin": "Cleaner",
}

# Broad categories and bins that jobs refer to by name.
WORKED_HOURS = "Worked Hours"
BROAD_CATEGORIES = (WORKED_HOURS, "Unworked Hours", "Training Hours")
REGULAR_HOURS = "Regular Hours"
SICK_LEAVE = "Sick Leave"
TOTAL_OVERTIME = "Total Overtime"
OVERTIME_BINS = ("Overtime 1.5", "Overtime 2.0")
FORECAST_BINS = (REGULAR_HOURS, SICK_LEAVE, "Training", "Vacation", TOTAL_OVERTIME)

# Bins whose forecast appears in the daily report even on days with no actuals, and bins that are never forecast.
ALWAYS_FORECAST_BINS = ("Training",)
UNFORECAST_BINS = (
    "All Other",
    "Holiday Not Worked",
    "Holiday Worked",
    "Overtime 1.5",
    "Overtime 2.0",
    "Trainers",
    "Coaches",
    "Schedulers",
)

# Mapping from budget measure column to bin.
BUDGET_BINS = {
    "total_hours_bud": "Regular Hours",
    "total_sick_hours_bud": "Sick Leave",
    "total_vac_hours_bud": "Vacation",
    "total_training_hours_bud": "Training",
}
# Matches the names of the budget's part-time and full-time breakdown columns.
BUDGET_BREAKDOWN_PATTERN = "pt|ft"

# Display names for bins and measures in reports.
BIN_CAPTIONS = {
    "Regular Hours": "Regular",
    "Overtime 1.5": "OT 1.5",
    "Overtime 2.0": "OT 2.0",
    "Total Overtime": "Total OT",
    "Sick Leave": "Sick",
}
MEASURE_CAPTIONS = {"actual_hours": "Actual Hours", "forecast_hours": "Forecast Hours"}

# Glob patterns for export paths that are never loaded: the dummy file, month-end copies and the 2022 directory.
EXCLUDED_EXPORT_PATTERNS = ("*Fake Data.csv", "*EOM Archive*", "*/2022/*")
RECENT_EXPORT_COUNT = 45

REPORT_MONTHS = 12
WORKGROUP_EXCLUDED_CODES = ("CHIEF",)

# Departure counts use only records for this crew position dated after the cutoff.
CAPTAIN_POSITION = "CA"
FLIGHT_CUTOFF_DATE = date(2022, 12, 31)


@dataclass(frozen=True)
class Rules:
    """Business rules configurable per site. The defaults preserve the existing report behaviour."""

    timecard_titles: Sequence[TitleRule] = TIMECARD_TITLE_RULES
    forecast_titles: Sequence[TitleRule] = FORECAST_TITLE_RULES
    job_key_overrides: Mapping[str, str] = field(default_factory=JOB_KEY_OVERRIDES.copy)
    forecast_departments: Mapping[str, str] = field(
        default_factory=FORECAST_DEPARTMENT_LABELS.copy
    )
    forecast_categories: Mapping[str, str] = field(
        default_factory=FORECAST_CATEGORY_LABELS.copy
    )
    combine_forecasts: Literal["mean", "sum"] = "mean"
    always_forecast_bins: Sequence[str] = ALWAYS_FORECAST_BINS
    skip_null_hours: bool = False
    report_months: int = REPORT_MONTHS
    workgroup_excluded_codes: Sequence[str] = WORKGROUP_EXCLUDED_CODES
    recent_exports: int = RECENT_EXPORT_COUNT
    excluded_exports: Sequence[str] = EXCLUDED_EXPORT_PATTERNS
    extra_timecard_columns: Sequence[str] = ()
    keep_all_columns: bool = False
    date_layouts: Sequence[str] = ()
    single_line_csv: Sequence[str] = ()
    crew_position: str = CAPTAIN_POSITION
    flights_after: date = FLIGHT_CUTOFF_DATE

    def __post_init__(self) -> None:
        if self.combine_forecasts not in ("mean", "sum"):
            raise ValueError("combine_forecasts must be 'mean' or 'sum'")
        if self.report_months < 1 or self.recent_exports < 0:
            raise ValueError(
                "report_months must be at least 1, and recent_exports at least 0"
            )

    @classmethod
    def from_toml(cls, text: str) -> Rules:
        """Parse field overrides from TOML. Raise ``InputError`` for an unknown key or a value of the wrong type."""
        try:
            return cls(
                **{
                    name: cls._setting(name, value)
                    for name, value in tomllib.loads(text).items()
                }
            )
        except (TypeError, ValueError) as error:
            raise InputError(f"the rules file is not valid: {error}") from error

    @classmethod
    def _setting(cls, name: str, value: object) -> object:
        defaults = vars(cls())
        if name not in defaults:
            raise ValueError(
                f"there is no rule {name}; the rules are {', '.join(defaults)}"
            )
        value = tuple(value) if isinstance(value, list) else value
        if type(value) is not type(defaults[name]):
            raise TypeError(
                f"{name} must be of the same kind as its default, {defaults[name]!r}"
            )
        return (
            tuple(TitleRule(**rule) for rule in value)
            if name.endswith("_titles")
            else value
        )
