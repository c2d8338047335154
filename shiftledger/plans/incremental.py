"""Update the daily actuals incrementally as export files arrive, without re-aggregating the history.

Truncated or null totals cannot be adjusted later, so each report cell stores exact hours, a line
count and a null count, all of which accept signed deltas. The selected export lines are also
stored, so they can be retracted when a preferred file arrives for the same employee-day.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftledger.functions.aggregates import total_hours
from shiftledger.operators.actuals import to_actuals_schema
from shiftledger.operators.cleaning import clean_timecards
from shiftledger.operators.relational import union_by_name
from shiftledger.operators.snapshots import reconcile_export_lines, without_files
from shiftledger.plans import derived
from shiftledger.schemas import (
    CELL_KEY,
    TIME_CODE_KEY,
    EMPLOYEE_DAY_KEY,
    HOURS,
    build_schema,
)
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import materialize
from shiftledger.storage.store import (
    TableStore,
    month_partition,
    collect_month_partitions,
)

STORE_NAME = "current_actuals"
CELLS = "cells"
HELD_LINES = "held_lines"
APPLIED_FILES = "applied_files"
# The columns required to reconcile and classify a line.
_LINE_COLUMNS = (
    *EMPLOYEE_DAY_KEY,
    "file_path",
    HOURS,
    *TIME_CODE_KEY,
    "dept",
    "job_desc",
)


def _compute_deltas(classified_lines: DataFrame) -> DataFrame:
    """Return each line's delta to its report cell: an addition if ``wins`` is true, otherwise a retraction."""
    return classified_lines.selectExpr(
        *CELL_KEY,
        f"if(wins, {HOURS}, -{HOURS}) AS hours",
        "if(wins, 1, -1) AS lines",
        f"if({HOURS} IS NULL, if(wins, 1, -1), 0) AS null_lines",
    )


def _aggregate_deltas(deltas: DataFrame, skip_nulls: bool) -> DataFrame:
    cell_totals = deltas.groupBy(*CELL_KEY).agg(
        total_hours("hours").alias("hours"),
        F.sum("lines").alias("lines"),
        F.sum("null_lines").alias("null_lines"),
    )
    has_valid_total = F.expr("null_lines < lines" if skip_nulls else "null_lines = 0")
    return cell_totals.filter("lines > 0").withColumn(
        "actual_hours", F.when(has_valid_total, F.col("hours").cast("long"))
    )


def update_actuals(
    inputs: Inputs, output: str, exports: DataFrame | None = None
) -> DataFrame:
    """Apply unprocessed files from ``exports``, which defaults to the eligible files in the archive.

    Cell totals, selected lines and the list of applied files are updated in a single commit that
    rewrites only the affected months. Returns the stored daily actuals. The history, lookups and
    rules must match those of the first run; use a new output folder if they change.
    """
    store = TableStore(inputs.spark, f"{output}/{STORE_NAME}")
    if CELLS not in store:
        store.create(APPLIED_FILES, build_schema(file_path=StringType()))
        history = derived.build_classified_lines(inputs).withColumn("wins", F.lit(True))
        cell_totals = _aggregate_deltas(
            _compute_deltas(history), inputs.rules.skip_null_hours
        )
        store.commit(store.draft(CELLS, cell_totals, month_partition()))

    exclude_applied = partial(without_files, files=store.read(APPLIED_FILES))
    new_exports = exclude_applied(
        inputs.needed_exports(exclude_applied) if exports is None else exports
    )
    new_lines = materialize(
        clean_timecards(new_exports).select(*_LINE_COLUMNS), "arrived-lines"
    )
    store.create(HELD_LINES, new_lines.schema)
    if months := collect_month_partitions(new_lines):
        _apply(store, inputs, new_lines, months)
    return to_actuals_schema(store.read(CELLS))


def _apply(
    store: TableStore, inputs: Inputs, new_lines: DataFrame, months: list[str]
) -> None:
    reconciled_lines = reconcile_export_lines(
        store.read(HELD_LINES, months), new_lines, inputs.history
    )
    reconciled_lines = materialize(reconciled_lines, "contested-lines")
    changes = reconciled_lines.filter("held != wins")
    drafts = [
        store.draft(
            APPLIED_FILES,
            new_lines.select("file_path").distinct(),
            f"after-commit-{store.version}",
        )
    ]
    if changed_months := collect_month_partitions(changes):
        selected_lines = reconciled_lines.filter(
            F.col("wins") & month_partition().isin(changed_months)
        ).drop("held", "wins")
        totals_and_deltas = [
            store.read(CELLS, changed_months).drop("actual_hours"),
            _compute_deltas(derived.build_classified_lines(inputs, changes)),
        ]
        cell_totals = _aggregate_deltas(
            union_by_name(totals_and_deltas), inputs.rules.skip_null_hours
        )
        drafts.append(
            store.draft(
                HELD_LINES, selected_lines, month_partition(), replaces=changed_months
            )
        )
        drafts.append(
            store.draft(CELLS, cell_totals, month_partition(), replaces=changed_months)
        )
    store.commit(*drafts)
