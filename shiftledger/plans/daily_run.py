"""Run the daily job in checkpointed stages so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import total_hours
from shiftledger.operators.relational import union_by_name
from shiftledger.plans import derived
from shiftledger.schemas import HOURS
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.store import TableStore

# Stages in execution order, each mapped to the column summed for its control total.
STAGE_MEASURES = {
    "merge": HOURS,
    "forecast": "forecast_hours",
    "actuals": "actual_hours",
    "departures": "dep_flights_per_day",
    "report": "actual_hours",
}


def run_daily(
    inputs: Inputs,
    output: str,
    run_date: date,
    should_stop: Callable[[str], bool] = lambda stage: False,
) -> TableStore:
    """Start or resume the run for ``run_date`` and return the store of its completed stages.

    A stage is complete only once committed, so partial output from an interrupted attempt is never read.
    ``should_stop`` is called just before each commit; if it returns true, the run stops without committing the stage.
    """
    store = TableStore(inputs.spark, f"{output}/daily_runs/{run_date:%Y%m%d}")
    pending_stages = [stage for stage in STAGE_MEASURES if stage not in store]
    if not pending_stages:
        return store
    attempt = store.notes.get("attempts", 0) + 1
    store.commit(attempts=attempt)

    stage_builders = {
        "merge": lambda: derived.merged_timecards(inputs),
        "forecast": lambda: derived.build_forecast_rates(inputs),
        "actuals": lambda: derived.build_actuals_with_overtime(
            inputs, store.read("merge")
        ),
        "departures": lambda: derived.build_departures(inputs),
        "report": lambda: derived.build_report_from_aggregates(
            inputs,
            store.read("actuals"),
            store.read("forecast"),
            store.read("departures"),
            run_date,
        ),
    }
    for stage in pending_stages:
        draft = store.draft(stage, stage_builders[stage]())
        if should_stop(stage):
            break
        store.commit(
            draft, finished_by=store.notes.get("finished_by", {}) | {stage: attempt}
        )
    return store


def describe_run(store: TableStore) -> DataFrame:
    """Return one row per stage of a completed run, with its successful attempt number, row count and control total."""
    return union_by_name(
        store.read(stage).agg(
            F.lit(stage).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            F.lit(store.notes["finished_by"][stage]).alias("attempt"),
            F.count("*").alias("row_count"),
            total_hours(measure).alias("total"),
        )
        for stage_no, (stage, measure) in enumerate(STAGE_MEASURES.items(), 1)
    )
