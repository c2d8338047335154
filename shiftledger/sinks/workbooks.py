"""Export a report as one XLSX workbook per station or other grouping key.

Spark partitions, sorts and renders the rows. Tasks stream them to temporary files, so a workbook
is never held in memory, and rename each file only once it is complete. A lost executor therefore
never publishes a partial workbook, and the retried task simply rewrites the file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from shiftledger import rules
from shiftledger.functions.dates import MICROS_PER_DAY, to_micros
from shiftledger.operators.sizing import repartition_for_parallelism
from shiftledger.sinks.xlsx import DATE_STYLE, TIME_STYLE, write_workbook
from shiftledger.sources.file_tree import list_entries
from shiftledger.storage.files import Location, resolve_worker_filesystem
from shiftledger.storage.scratch import materialize

ROWS_PER_SHEET = 1_048_575
# Excel serial dates count days from the end of 1899.
_UNIX_EPOCH_SERIAL = 25_569
_TEXT_CELL_TAGS = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_MANIFEST_SCHEMA = pa.schema(
    {"group": pa.string(), "file_name": pa.string(), "data_rows": pa.int64()}
)


def serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial number to a date."""
    return F.date_from_unix_date(serial.cast("int") - _UNIX_EPOCH_SERIAL)


def _render_cell_xml(column: StructField) -> Column:
    value = F.col(f"`{column.name}`")
    data_type = column.dataType
    open_tag, close_tag = "<c><v>", "</v></c>"
    if isinstance(data_type, DateType):
        open_tag = f'<c s="{DATE_STYLE}"><v>'
        value = F.unix_date(value) + _UNIX_EPOCH_SERIAL
    elif isinstance(data_type, TimestampNTZType):
        open_tag = f'<c s="{TIME_STYLE}"><v>'
        value = to_micros(value) / MICROS_PER_DAY + _UNIX_EPOCH_SERIAL
    elif isinstance(data_type, BooleanType):
        open_tag = '<c t="b"><v>'
        value = value.cast("int")
    elif isinstance(data_type, (DoubleType, FloatType)):
        value = F.when(F.abs(value) < float("inf"), value)
    elif not isinstance(data_type, NumericType):
        open_tag, close_tag = _TEXT_CELL_TAGS
        value = value.cast("string")
        for raw, escaped in (
            ("&", "&amp;"),
            ("<", "&lt;"),
            (">", "&gt;"),
            ("_x", "_x005F_x"),
        ):
            value = F.replace(value, F.lit(raw), F.lit(escaped))
    return F.coalesce(
        F.concat(F.lit(open_tag), value.cast("string"), F.lit(close_tag)), F.lit("<c/>")
    )


def _split_batch_by_group(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str | None, pa.Array]]:
    """Yield each group key and its XML rows from a batch sorted by group."""
    runs = pc.run_end_encode(batch["group"])
    run_ends = runs.run_ends.to_pylist()
    for group, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
        yield group, batch["xml"][start:end]


@dataclass(frozen=True)
class _ExportContext:
    """Settings and file operations shared by the tasks of one export."""

    folder: str
    drafts: str
    name: str
    header: str
    rows_per_sheet: int

    def file_name(self, group: str | None) -> str:
        """Build a group's file name. The hash avoids collisions on case or on characters lost in sanitizing."""
        if group is None:
            return f"{self.name}-none-{'0' * 16}.xlsx"
        slug = re.sub("[^A-Za-z0-9]+", "_", group)[:40]
        return (
            f"{self.name}-{slug}-{hashlib.sha256(group.encode()).hexdigest()[:16]}.xlsx"
        )

    @property
    def own_entries(self) -> str:
        """Regex matching the workbooks and staging directories from any run of this export."""
        return rf"^(?:\Q{self.name}\E-\w*-[0-9a-f]{{16}}\.xlsx|\.writing-\w+)\z"

    def publish(self, file_name: str, chunks: Iterable[pa.Array]) -> int:
        fs, base_path = resolve_worker_filesystem(self.folder)
        temp_path = f"{base_path}/{self.drafts}/{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            row_count = write_workbook(stream, self.header, chunks, self.rows_per_sheet)
        fs.move(temp_path, f"{base_path}/{file_name}")
        return row_count

    def write_groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in _split_batch_by_group(batch))
        for group, group_runs in groupby(runs, itemgetter(0)):
            row_count = self.publish(
                self.file_name(group), (xml for _, xml in group_runs)
            )
            yield pa.record_batch(
                [[group], [self.file_name(group)], [row_count]], schema=_MANIFEST_SCHEMA
            )

    def set_aside(
        self, archive_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (fs, base_path), (_, archive_dir) = resolve_worker_filesystem(
            self.folder
        ), resolve_worker_filesystem(archive_dir)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                # On a task retry, some entries may already have been moved.
                if fs.get_file_info(f"{base_path}/{name}").type != FileType.NotFound:
                    fs.create_dir(archive_dir)
                    fs.move(f"{base_path}/{name}", f"{archive_dir}/{name}")
            yield batch


def export_workbooks(
    rows: DataFrame,
    output_dir: str,
    name: str,
    by: str = "station",
    order_by: Sequence[str] = (),
    captions: Mapping[str, str] = rules.MEASURE_CAPTIONS,
    rows_per_sheet: int = ROWS_PER_SHEET,
    already_grouped: bool = False,
) -> DataFrame:
    """Eagerly write one workbook per value of ``by`` and return a manifest with ``file_name`` and ``data_rows``.

    Stale output from earlier exports with this ``name`` (workbooks for groups that no longer exist and staging
    files from killed runs) is moved to ``<output_dir>_superseded``. Concurrent exports to one directory are not
    supported. Set ``already_grouped`` to skip the shuffle when each group is already in a single partition.
    """
    spark = rows.sparkSession
    target = Location(spark, output_dir)
    target_existed = target.exists()
    header_cells = "".join(
        escape(captions.get(column, column)).join(_TEXT_CELL_TAGS)
        for column in rows.columns
    )
    row_xml = F.concat(
        F.lit("<row>"), *map(_render_cell_xml, rows.schema), F.lit("</row>")
    )
    sorted_df = (
        rows if already_grouped else repartition_for_parallelism(rows, by)
    ).sortWithinPartitions(by, *(order_by or rows.columns))
    rendered_df = sorted_df.select(
        F.col(by).cast("string").alias("group"), row_xml.alias("xml")
    )

    with target.temporary_child() as staging_dir:
        context = _ExportContext(
            target.qualified(),
            staging_dir,
            name,
            f"<row>{header_cells}</row>",
            rows_per_sheet,
        )
        manifest_df = rendered_df.mapInArrow(
            context.write_groups, "group string, file_name string, data_rows long"
        )
        manifest_df = materialize(manifest_df, "workbooks")
    if target_existed:
        existing_df = list_entries(spark, output_dir).select(
            F.col("file_path").alias("file_name")
        )
        stale_df = existing_df.filter(
            F.col("file_name").rlike(context.own_entries)
        ).join(manifest_df, "file_name", "left_anti")
        archive_entries = partial(
            context.set_aside, f"{target.qualified()}_superseded/{uuid.uuid4().hex}"
        )
        stale_df.mapInArrow(archive_entries, stale_df.schema).write.save(
            format="noop", mode="append"
        )
    return manifest_df.withColumnRenamed("group", by)
