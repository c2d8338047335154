"""Input table schemas, and the column names and keys shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WORK_DATE = "work_summary_work_date"
HOURS = "work_detail_hours"
LINE_START = "work_detail_start_time"
LINE_END = "work_detail_end_time"
BIN = "as_task_bins"

CLOCK_TIME_COLUMNS = (
    "work_summary_start_time",
    "work_summary_end_time",
    LINE_START,
    LINE_END,
)
TIME_CODE_KEY = ("hour_type_name", "time_code_name")
EMPLOYEE_DAY_KEY = ("employee_id", WORK_DATE)
TEAM_KEY = ("station", "department")
# The grain of the daily actuals, and the coarser grain of forecasts and budgets.
CELL_KEY = (WORK_DATE, BIN, "broad_cat", *TEAM_KEY)
FORECAST_KEY = (*TEAM_KEY, "year_month", BIN)

# Hours use decimals because a sum of doubles, and therefore its truncated value, depends on row order.
LINE_HOURS_TYPE = DecimalType(18, 6)
TOTAL_HOURS_TYPE = DecimalType(28, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TIMECARD_HISTORY_SCHEMA = build_schema(
    employee_id=StringType(),
    work_summary_work_date=DateType(),
    year_month=StringType(),
    work_summary_start_time=TimestampNTZType(),
    work_summary_end_time=TimestampNTZType(),
    work_detail_start_time=TimestampNTZType(),
    work_detail_end_time=TimestampNTZType(),
    work_detail_hours=LINE_HOURS_TYPE,
    hour_type_name=StringType(),
    time_code_name=StringType(),
    dept=LongType(),
    job_desc=StringType(),
    project_code=DoubleType(),
)

# Time clock export columns: the history columns except the derived year_month.
EXPORT_FIELDS = tuple(
    name for name in TIMECARD_HISTORY_SCHEMA.names if name != "year_month"
)

TIMECARD_EXPORTS_SCHEMA = build_schema(
    line_id=LongType(),
    file_path=StringType(),
    **{name: LongType() if name == "dept" else StringType() for name in EXPORT_FIELDS},
)

SHARE_FILES_SCHEMA = build_schema(
    file_path=StringType(), modified_at=TimestampNTZType(), file_bytes=BinaryType()
)

TIME_CODES_SCHEMA = build_schema(
    hour_type_name=StringType(), time_code_name=StringType(), as_code_key=StringType()
)

HOUR_BINS_SCHEMA = build_schema(
    bin_key=StringType(), as_categories=StringType(), broad_cat=StringType()
)

STATIONS_SCHEMA = build_schema(
    dept_name=LongType(), station=StringType(), workgroup=StringType()
)

LABOR_BUDGET_SCHEMA = build_schema(
    station=StringType(),
    department=StringType(),
    budget_month=StringType(),
    days_in_month=IntegerType(),
    total_hours_bud=DoubleType(),
    total_sick_hours_bud=DoubleType(),
    total_vac_hours_bud=DoubleType(),
    total_training_hours_bud=DoubleType(),
)

FLIGHT_HISTORY_SCHEMA = build_schema(
    flight_no=StringType(),
    flight_date=DateType(),
    departing_city=StringType(),
    arrival_city=StringType(),
    flight_leg_no=IntegerType(),
    sched_departure_date=DateType(),
    sched_departure_time_raw=StringType(),
    sched_arrival_date=DateType(),
    sched_arrival_time=StringType(),
    crew_position=StringType(),
    crew_id=LongType(),
)

# The columns that identify a flight leg, regardless of crew.
LEG_KEY = tuple(
    name for name in FLIGHT_HISTORY_SCHEMA.names if not name.startswith("crew_")
)

# Mapping from alternative headers in manually maintained CSV files to schema column names.
HEADER_ALIASES = {
    "key": "bin_key",
    "month": "budget_month",
    "position": "crew_position",
}
# Schema columns that no report requires. They default to null when missing from an input.
OPTIONAL_COLUMNS = ("crew_id",)


def get_required_columns(schema: StructType) -> list[str]:
    """Return the schema columns that an input must contain to pass validation."""
    return [name for name in schema.names if name not in OPTIONAL_COLUMNS]
