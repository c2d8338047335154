"""Streaming sessionization of timecard lines into work sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.workforce import (
    SESSION_GAP_MINUTES,
    merge_sessions,
    lines_to_sessions,
)
from shiftledger.operators.relational import union_by_name
from shiftledger.storage.scratch import materialize
from shiftledger.storage.store import (
    StagedWrite,
    TableStore,
    month_partition,
    collect_month_partitions,
)
from shiftledger.streaming.live_table import CURRENT_TABLE, LiveTable


def stream_work_sessions(
    worked_lines: DataFrame, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> LiveTable:
    """Maintain each employee's work sessions, including open ones, partitioned by the month in which they end.

    Spark's session windows emit a session only after a watermark closes it, and drop late data.
    Here the stored sessions serve as state, so a late line can still extend or merge them.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"
    end_month = month_partition(F.to_date("session_end"))

    def merge_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        bounds_df = batch_df.groupBy("employee_id").agg(
            F.expr(f"min(session_start) - {gap} AS earliest"),
            F.expr(f"max(session_end) + {gap} AS latest"),
        )
        # Stored sessions are more than one gap apart, so only those within one gap of a new line can change.
        first_month = min(
            collect_month_partitions(
                batch_df.selectExpr(f"session_start - {gap} AS earliest"), "earliest"
            ),
            default=None,
        )
        if first_month is None:
            return []
        stored_df = store.read(
            CURRENT_TABLE,
            [
                month
                for month in store.partitions(CURRENT_TABLE)
                if month >= first_month
            ],
        )
        affected_df = stored_df.join(bounds_df, "employee_id").filter(
            "session_end >= earliest AND session_start <= latest"
        )
        affected_df = materialize(
            affected_df.select(*batch_df.columns), "reached-sessions"
        )
        sessions = merge_sessions(union_by_name([affected_df, batch_df]), gap_minutes)
        return [
            store.amend(
                CURRENT_TABLE,
                sessions,
                ["employee_id", "session_end"],
                end_month,
                withdrawn=affected_df,
            )
        ]

    stream = lines_to_sessions(worked_lines)
    return LiveTable(
        stream,
        folder,
        lambda store: store.create(CURRENT_TABLE, stream.schema),
        merge_batch,
    )
