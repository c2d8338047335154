"""Derive flight legs and departure counts from crew-level flight records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.operators.ordering import add_row_numbers
from shiftledger.operators.relational import join_lookup
from shiftledger.schemas import LEG_KEY, WORK_DATE


def filter_crew_records(
    flights: DataFrame,
    cutoff_date: date = rules.FLIGHT_CUTOFF_DATE,
    position: str = rules.CAPTAIN_POSITION,
) -> DataFrame:
    """Return the records for one crew position on flights after ``cutoff_date``."""
    return flights.filter(
        (F.col("flight_date") > cutoff_date) & (F.col("crew_position") == position)
    )


def get_station_legs(
    flights: DataFrame,
    stations: DataFrame,
    cutoff_date: date = rules.FLIGHT_CUTOFF_DATE,
    position: str = rules.CAPTAIN_POSITION,
) -> DataFrame:
    """Return the distinct legs departing from a station in the lookup. Accepts batch or streaming input."""
    records = filter_crew_records(flights, cutoff_date, position).select(*LEG_KEY)
    known_stations = stations.select("station").distinct()
    return join_lookup(
        records, known_stations, {"departing_city": "station"}, LEG_KEY, "left_semi"
    ).distinct()


def count_departures(legs: DataFrame) -> DataFrame:
    """Count legs per day and station. Days without departures produce no row."""
    grouped = legs.groupBy(
        F.col("flight_date").alias(WORK_DATE), F.col("departing_city").alias("station")
    )
    return grouped.agg(F.count("*").alias("dep_flights_per_day"))


def daily_departures(
    flights: DataFrame,
    stations: DataFrame,
    cutoff_date: date = rules.FLIGHT_CUTOFF_DATE,
    position: str = rules.CAPTAIN_POSITION,
) -> DataFrame:
    """Compute daily departure counts from crew records for each station in the lookup."""
    return count_departures(get_station_legs(flights, stations, cutoff_date, position))


def deduplicate_and_number_legs(records: DataFrame) -> DataFrame:
    """Return one row per leg, numbered in key order, with its minimum crew ID and record count."""
    legs = records.groupBy(*LEG_KEY).agg(
        F.min("crew_id").alias("crew_id"), F.count("*").alias("row_count")
    )
    return add_row_numbers(legs, LEG_KEY, "leg_id")
