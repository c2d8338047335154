"""Stored tables that are updated incrementally from a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shiftledger.errors import InputError
from shiftledger.storage.scratch import new_scratch_path, temporary_scratch
from shiftledger.storage.store import StagedWrite, TableStore, month_partition

CURRENT_TABLE = "current"


class StreamJob(Protocol):
    """Common interface for streaming jobs."""

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: dict[str, Any]
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()


@dataclass(frozen=True)
class LiveTable:
    """Merges each micro-batch of a stream into a store, whose ``current`` table holds the result.

    ``fold`` stages the rows that a batch changes. They are committed together with the batch ID,
    which makes writes idempotent when Spark replays a batch after a restart.
    """

    stream: DataFrame
    folder: str
    prepare: Callable[[TableStore], None]
    fold: Callable[[TableStore, DataFrame], Sequence[StagedWrite]]

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        store = self.store()
        self.prepare(store)
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            partial(self._apply_batch, store)
        )
        return [start_query(writer, f"{self.folder}/progress", trigger)]

    def read(self) -> DataFrame:
        return self.store().read(CURRENT_TABLE)

    def store(self) -> TableStore:
        return TableStore(self.stream.sparkSession, self.folder)

    def _apply_batch(
        self, store: TableStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        last_batch_id = store.notes.get("batch_no", -1)
        if batch_id < last_batch_id:
            raise InputError(
                f"the saved progress in {self.folder} is older than its tables; start a new folder"
            )
        with temporary_scratch(store.spark):
            # Spark commits its state store when a batch is evaluated, so evaluate it exactly once, even on replay.
            batch_path = new_scratch_path(store.spark, "batch")
            batch_df.write.parquet(batch_path)
            if batch_id > last_batch_id:
                materialized_df = store.spark.read.schema(batch_df.schema).parquet(
                    batch_path
                )
                store.commit(*self.fold(store, materialized_df), batch_no=batch_id)
                store.tidy()


def upsert_streaming_totals(
    totals: DataFrame, key: Sequence[str], folder: str
) -> LiveTable:
    """Upsert a streaming aggregation by work date into a table, writing only the totals that each batch changes."""

    def merge_batch(store: TableStore, batch_df: DataFrame) -> list[StagedWrite]:
        return [store.amend(CURRENT_TABLE, batch_df, key, month_partition())]

    return LiveTable(
        totals,
        folder,
        lambda store: store.create(CURRENT_TABLE, totals.schema),
        merge_batch,
    )
