"""Staffing levels by hour and relative to flight departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import total_hours
from shiftledger.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    floor_div,
    from_micros,
    year_month,
)
from shiftledger.functions.numbers import safe_divide
from shiftledger.operators.classification import filter_worked_lines
from shiftledger.operators.intervals import (
    split_at_midnight,
    build_valid_spans,
    non_overlapping_start,
)
from shiftledger.operators.relational import filter_not_null, union_by_name
from shiftledger.schemas import HOURS, TEAM_KEY, WORK_DATE
from shiftledger.storage.scratch import materialize

# Matches times such as 630, 0630, 6:30 or 06:30.
_SCHEDULED_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):?[0-5][0-9]\z"


def monthly_hours_per_departure(
    classified: DataFrame, departures: DataFrame
) -> DataFrame:
    """Compute worked hours per departure by month and team, plus the network-wide rate for stations with flights."""
    month = year_month(WORK_DATE).alias("year_month")
    lines = filter_not_null(filter_worked_lines(classified), WORK_DATE, "station")
    monthly_hours = lines.groupBy(month, *TEAM_KEY).agg(
        total_hours().alias("worked_hours")
    )
    monthly_departures = departures.groupBy(month, "station").agg(
        F.sum("dep_flights_per_day").alias("departures")
    )
    team_months = materialize(
        monthly_hours.join(
            monthly_departures, ["year_month", "station"], "left"
        ).fillna(0, "departures"),
        "team-months",
    )

    network_rates = team_months.filter("departures > 0").groupBy(
        "year_month", "department"
    )
    network_rates = network_rates.agg(
        safe_divide(F.sum("worked_hours"), F.sum("departures")).alias(
            "network_hours_per_departure"
        )
    )
    return team_months.join(network_rates, ["year_month", "department"], "left").select(
        *team_months.columns,
        safe_divide("worked_hours", "departures").alias("hours_per_departure"),
        "network_hours_per_departure",
    )


def daily_hours_per_departure(classified: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute worked hours per departure for each day and station with hours or departures.

    Lines and legs are unioned and aggregated rather than joined, so neither streaming input waits for the other.
    """
    hours = filter_worked_lines(classified).select(WORK_DATE, "station", HOURS)
    flights = legs.selectExpr(
        f"flight_date AS {WORK_DATE}", "departing_city AS station", "true AS is_leg"
    )
    by_station_day = filter_not_null(
        union_by_name([hours, flights], fill_missing=True), WORK_DATE, "station"
    ).groupBy(WORK_DATE, "station")
    totals = by_station_day.agg(
        total_hours().alias("worked_hours"), F.count("is_leg").alias("departures")
    )
    return totals.withColumn(
        "hours_per_departure", safe_divide("worked_hours", "departures")
    )


def hourly_staffing(classified: DataFrame) -> DataFrame:
    """Compute minutes worked and headcount per team and clock hour.

    Each employee-day is shuffled as one row with a column per hour. Hours are exploded only after the last shuffle.
    """
    daily_spans = split_at_midnight(
        build_valid_spans(filter_worked_lines(classified)), MICROS_PER_DAY
    )
    hour_offsets = {f"hour_{hour}": hour * MICROS_PER_HOUR for hour in range(24)}
    overlap_exprs = [
        F.expr(
            f"sum(double(greatest(least(end, {offset + MICROS_PER_HOUR}) - greatest(start, {offset}), 0))) AS {hour_col}"
        )
        for hour_col, offset in hour_offsets.items()
    ]
    employee_days = daily_spans.groupBy(*TEAM_KEY, "day", "employee_id").agg(
        *overlap_exprs
    )

    hourly_total_exprs = [
        F.expr(
            f"struct({offset}L AS opens, sum({hour_col}) AS micros, count(if({hour_col} > 0, employee_id, NULL)) AS people)"
        )
        for hour_col, offset in hour_offsets.items()
    ]
    team_days = employee_days.groupBy(*TEAM_KEY, "day").agg(
        F.array(*hourly_total_exprs).alias("hours")
    )
    team_hours = team_days.select(*TEAM_KEY, "day", F.inline("hours")).filter(
        "micros > 0"
    )
    return team_hours.select(
        *TEAM_KEY,
        from_micros(F.col("day") * MICROS_PER_DAY + F.col("opens")).alias("hour_start"),
        (F.col("micros") / MICROS_PER_MINUTE).alias("staff_minutes"),
        F.col("people").alias("headcount"),
    )


def _build_on_duty_deltas(classified: DataFrame, ramp_department: str) -> DataFrame:
    """Return headcount deltas by station, day and minute: +1 when an employee goes on duty, -1 when they go off."""
    # Departures fall on whole minutes, so round both span boundaries up to a whole minute.
    rounded_bounds = {
        bound: floor_div(F.col(bound) + (MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE)
        for bound in ("start", "end")
    }
    spans = build_valid_spans(
        filter_not_null(filter_worked_lines(classified), "employee_id", "station")
    ).withColumns(rounded_bounds)
    daily_spans = split_at_midnight(spans.filter("start < end"), MINUTES_PER_DAY)

    partition_cols = ["station", "day", "employee_id"]
    spans_by_start = daily_spans.groupBy(*partition_cols, "start").agg(
        F.max("end").alias("all_end"),
        F.max(F.when(F.col("department") == ramp_department, F.col("end"))).alias(
            "ramp_end"
        ),
    )
    # Trim any overlap with the employee's earlier spans so that each employee is counted once.
    trimmed_spans = spans_by_start.withColumns(
        {
            f"{scope}_start": non_overlapping_start(partition_cols, f"{scope}_end")
            for scope in ("all", "ramp")
        }
    )
    deltas = trimmed_spans.selectExpr(
        "station",
        "day",
        """stack(4,
            all_start < all_end, all_start, 1, 0,
            all_start < all_end, all_end, -1, 0,
            ramp_start < ramp_end, ramp_start, 0, 1,
            ramp_start < ramp_end, ramp_end, 0, -1
        ) AS (happens, minute, all_staff, ramp_staff)""",
    )
    return deltas.filter("happens").drop("happens")


def staff_at_departure(
    classified: DataFrame, legs: DataFrame, ramp_department: str = "RAMP"
) -> DataFrame:
    """Count total and ramp staff on duty at each station's scheduled departure times.

    Uses a sweep line instead of a range join between lines and departures: per-minute headcount deltas are
    accumulated for each station and day, and each departure takes the running total at its minute.
    """
    hhmm = F.replace(
        F.regexp_substr("sched_departure_time_raw", F.lit(_SCHEDULED_TIME_PATTERN)),
        F.lit(":"),
    ).cast("long")
    departures = legs.select(
        F.col("departing_city").alias("station"),
        F.unix_date("sched_departure_date").cast("long").alias("day"),
        (floor_div(hhmm, 100) * 60 + hhmm % 100).alias("minute"),
        F.lit(True).alias("is_leg"),
    )
    event_key = ["station", "day", "minute"]
    events = union_by_name(
        [
            _build_on_duty_deltas(classified, ramp_department),
            filter_not_null(departures, *event_key),
        ],
        fill_missing=True,
    )
    staff_cols = ["all_staff", "ramp_staff"]
    minute_totals = events.groupBy(*event_key).agg(
        F.count("is_leg").alias("legs"), *[F.sum(c).alias(c) for c in staff_cols]
    )
    cumulative_window = Window.partitionBy("station", "day").orderBy("minute")
    running_totals = minute_totals.withColumns(
        {
            name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
            for name in staff_cols
        }
    )
    departure_time = from_micros(
        (F.col("day") * MINUTES_PER_DAY + F.col("minute")) * MICROS_PER_MINUTE
    )
    return running_totals.filter("legs > 0").select(
        "station", departure_time.alias("departure_time"), "legs", *staff_cols
    )
