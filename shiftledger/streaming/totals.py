"""Streaming daily totals. The batch operators are applied to streams, with running sums in Spark's state store.

State size is proportional to the output, except that the flight streams also keep every leg for
deduplication. That is why :mod:`shiftledger.session` uses the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.staffing import daily_hours_per_departure
from shiftledger.analytics.variance import (
    forecast_overruns,
    sum_daily_hours_by_forecast_bin,
)
from shiftledger.functions.dates import year_month
from shiftledger.operators.actuals import daily_actuals
from shiftledger.operators.flights import count_departures
from shiftledger.operators.relational import null_safe_join, union_by_name
from shiftledger.schemas import BIN, CELL_KEY, FORECAST_KEY, TEAM_KEY, WORK_DATE
from shiftledger.storage.store import (
    StagedWrite,
    TableStore,
    month_partition,
    collect_month_partitions,
)
from shiftledger.streaming.live_table import (
    CURRENT_TABLE,
    LiveTable,
    upsert_streaming_totals,
)

_STATION_DAY_KEY = (WORK_DATE, "station")
_DAILY_HOURS, _RATES = "daily_hours", "rates"


def stream_daily_actuals(
    classified: DataFrame, folder: str, skip_nulls: bool = False
) -> LiveTable:
    """Maintain daily actuals from a stream of classified lines. Sums are exact in state and truncated on output."""
    return upsert_streaming_totals(
        daily_actuals(classified, skip_nulls), CELL_KEY, folder
    )


def stream_daily_departures(legs: DataFrame, folder: str) -> LiveTable:
    """Maintain departure counts per day and station from a stream of deduplicated legs."""
    return upsert_streaming_totals(count_departures(legs), _STATION_DAY_KEY, folder)


def stream_hours_per_departure(
    classified: DataFrame, legs: DataFrame, folder: str
) -> LiveTable:
    """Maintain worked hours per departure for each day and station, updated from either input stream."""
    return upsert_streaming_totals(
        daily_hours_per_departure(classified, legs), _STATION_DAY_KEY, folder
    )


def stream_forecast_overruns(
    classified: DataFrame, rates: DataFrame, folder: str
) -> LiveTable:
    """Maintain the active alerts for monthly forecast overruns, using the rates stored on the first run.

    Each batch re-evaluates the affected forecast keys from their daily hours, so a late line can change an
    alert's date and a line with negative hours can retract the alert.
    """
    daily_hours = sum_daily_hours_by_forecast_bin(classified)

    def init_tables(store: TableStore) -> None:
        if _RATES not in store:
            store.commit(store.draft(_RATES, rates))
        store.create(_DAILY_HOURS, daily_hours.schema)
        store.create(
            CURRENT_TABLE,
            forecast_overruns(store.read(_DAILY_HOURS), store.read(_RATES)).schema,
        )

    def merge_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        months = collect_month_partitions(batch_df)
        daily_key = [WORK_DATE, *TEAM_KEY, BIN]
        updates_df = batch_df.withColumn("year_month", year_month(WORK_DATE))
        affected_keys = updates_df.select(*FORECAST_KEY).distinct()
        stored_df = store.read(_DAILY_HOURS, months).withColumn(
            "year_month", year_month(WORK_DATE)
        )
        stored_df = null_safe_join(stored_df, affected_keys, FORECAST_KEY, "left_semi")
        merged_df = union_by_name(
            [
                updates_df,
                null_safe_join(
                    stored_df, batch_df.select(*daily_key), daily_key, "left_anti"
                ),
            ]
        )
        alerts = forecast_overruns(merged_df, store.read(_RATES))
        stale_alerts = null_safe_join(
            store.read(CURRENT_TABLE, months), affected_keys, FORECAST_KEY, "left_semi"
        )
        return [
            store.amend(_DAILY_HOURS, batch_df, daily_key, month_partition()),
            store.amend(
                CURRENT_TABLE, alerts, FORECAST_KEY, F.col("year_month"), stale_alerts
            ),
        ]

    return LiveTable(daily_hours, folder, init_tables, merge_batch)
