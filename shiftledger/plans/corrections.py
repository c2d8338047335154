"""Upsert late corrections, which the daily refresh ignores, into a stored history by replacing whole employee-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.cleaning import (
    clean_detail_fields,
    clean_employee_day,
    has_employee_day,
    add_raw_struct,
)
from shiftledger.operators.relational import null_safe_join, union_by_name
from shiftledger.operators.snapshots import (
    to_history_schema,
    select_preferred_lines,
    select_preferred_files,
)
from shiftledger.plans.outputs import resolve_output_path, overwrite_table
from shiftledger.schemas import EMPLOYEE_DAY_KEY
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import materialize
from shiftledger.storage.store import (
    TableStore,
    month_partition,
    collect_month_partitions,
)

STORE, TABLE = "corrected_history", "lines"


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames."""
    signed_rows = union_by_name(
        [old_df.withColumn("sign", F.lit(-1)), new_df.withColumn("sign", F.lit(1))]
    )
    return (
        signed_rows.groupBy(*old_df.columns)
        .agg(F.sum("sign").alias("excess"))
        .filter("excess != 0")
    )


def apply_corrections(inputs: Inputs, output: str) -> DataFrame:
    """Upsert each exported employee-day from its preferred file and return the stored history.

    The first run copies the history into the store. Only changed month partitions are rewritten, in
    a single commit, so retrying an interrupted run neither loses nor duplicates rows. Lines
    missing an employee or work date are written to ``uncorrectable_lines``.
    """
    store = TableStore(inputs.spark, f"{output}/{STORE}")
    if TABLE not in store:
        history = inputs.history.withColumn("source_file", F.lit(None).cast("string"))
        store.commit(store.draft(TABLE, history, month_partition()))

    lines = clean_employee_day(add_raw_struct(inputs.eligible_exports))
    invalid_lines = lines.filter(~has_employee_day()).select(
        "line_id", "file_path", "raw.*"
    )
    overwrite_table(
        invalid_lines, resolve_output_path(inputs, output, "uncorrectable_lines")
    )
    lines = lines.filter(has_employee_day()).drop("raw")
    preferred_files = select_preferred_files(lines)
    corrections = materialize(
        to_history_schema(
            clean_detail_fields(select_preferred_lines(lines, preferred_files))
        ),
        "corrections",
    )

    upsert_keys = preferred_files.select(*EMPLOYEE_DAY_KEY)
    matched_lines = null_safe_join(
        store.read(TABLE, collect_month_partitions(upsert_keys)),
        upsert_keys,
        EMPLOYEE_DAY_KEY,
        "left_semi",
    )
    if changed_months := collect_month_partitions(
        _diff_rows(matched_lines, corrections)
    ):
        unmatched_lines = null_safe_join(
            store.read(TABLE, changed_months),
            upsert_keys,
            EMPLOYEE_DAY_KEY,
            "left_anti",
        )
        merged = union_by_name(
            [
                corrections.filter(month_partition().isin(changed_months)),
                unmatched_lines,
            ]
        )
        store.commit(store.draft(TABLE, merged, month_partition()))
    return store.read(TABLE)
