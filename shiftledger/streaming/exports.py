"""Streaming jobs that clean and merge timecard export lines."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators.cleaning import (
    clean_detail_fields,
    clean_employee_day,
    clean_timecards,
    has_employee_day,
    get_unattributed_lines,
)
from shiftledger.operators.relational import null_safe_join, union_by_name
from shiftledger.operators.snapshots import (
    to_history_schema,
    select_preferred_lines,
    select_preferred_files,
)
from shiftledger.schemas import EMPLOYEE_DAY_KEY
from shiftledger.storage.scratch import materialize
from shiftledger.storage.store import (
    StagedWrite,
    TableStore,
    month_partition,
    collect_month_partitions,
)
from shiftledger.streaming.live_table import CURRENT_TABLE, LiveTable, start_query


@dataclass(frozen=True)
class CleanExportsJob:
    """Appends each export line exactly once, either cleaned to ``accepted`` or unmodified to ``quarantine``."""

    exports: DataFrame
    folder: str

    def _accepted(self) -> DataFrame:
        return clean_timecards(self.exports).filter(has_employee_day())

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        writers = {
            "accepted": self._accepted()
            .writeStream.format("parquet")
            .partitionBy("year_month"),
            "quarantine": get_unattributed_lines(self.exports).writeStream.format(
                "parquet"
            ),
        }
        return [
            start_query(
                writer.option("path", f"{self.folder}/{name}"),
                f"{self.folder}/progress/{name}",
                trigger,
            )
            for name, writer in writers.items()
        ]

    def read(self) -> DataFrame:
        schema = self._accepted().schema
        return (
            self.exports.sparkSession.read.schema(schema)
            .parquet(f"{self.folder}/accepted")
            .select(*schema.names)
        )

    def read_quarantine(self) -> DataFrame:
        return self.exports.sparkSession.read.schema(self.exports.schema).parquet(
            f"{self.folder}/quarantine"
        )


def _resolve_preferred_lines(
    stored_df: DataFrame, batch_df: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the preferred lines, stored or incoming, for each employee-day in the batch."""
    matched_df = null_safe_join(
        stored_df,
        batch_df.select(*EMPLOYEE_DAY_KEY).distinct(),
        EMPLOYEE_DAY_KEY,
        "left_semi",
    )
    matched_df = materialize(matched_df, "held-lines")
    preferred_files = select_preferred_files(
        union_by_name(
            df.select(*EMPLOYEE_DAY_KEY, "file_path") for df in (matched_df, batch_df)
        ),
        history,
    )
    return union_by_name(
        [
            select_preferred_lines(matched_df, preferred_files),
            clean_detail_fields(select_preferred_lines(batch_df, preferred_files)),
        ],
        fill_missing=True,
    )


def stream_export_additions(
    records: DataFrame, history: DataFrame, folder: str
) -> LiveTable:
    """Maintain the cleaned lines of each employee-day missing from the history, from the preferred file so far.

    A higher-priority file replaces all of a day's lines; a lower-priority one is ignored, even if it arrives later.
    """

    def merge_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        lines = _resolve_preferred_lines(
            store.read(CURRENT_TABLE, collect_month_partitions(batch_df)),
            batch_df,
            history,
        )
        return [store.amend(CURRENT_TABLE, lines, EMPLOYEE_DAY_KEY, month_partition())]

    schema = clean_timecards(records).schema
    return LiveTable(
        clean_employee_day(records),
        folder,
        lambda store: store.create(CURRENT_TABLE, schema),
        merge_batch,
    )


def stream_merged_timecards(
    exports: DataFrame, history: DataFrame, folder: str
) -> LiveTable:
    """Merge the history with the preferred file's lines for every other employee-day, regardless of arrival order.

    The output table also serves as state: each batch is compared with the stored export lines for its
    employee-days. The history is written once, to its own partition, and never rewritten.
    """

    def init_tables(store: TableStore) -> None:
        if CURRENT_TABLE not in store:
            store.commit(
                store.draft(
                    CURRENT_TABLE,
                    history.withColumn("source_file", F.lit(None).cast("string")),
                    "history",
                )
            )

    def merge_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        stored_df = store.read(
            CURRENT_TABLE, collect_month_partitions(batch_df)
        ).withColumnRenamed("source_file", "file_path")
        lines = to_history_schema(
            _resolve_preferred_lines(stored_df, batch_df, history)
        )
        return [store.amend(CURRENT_TABLE, lines, EMPLOYEE_DAY_KEY, month_partition())]

    return LiveTable(
        clean_employee_day(exports).drop("line_id"), folder, init_tables, merge_batch
    )
