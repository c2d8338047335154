"""Streaming data source that reads whole files from a directory tree.

Spark's built-in file sources skip names starting with ``_``, which do occur in user files. This source includes
them. As with any file stream, each file must be added atomically, by a rename, and is read once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from shiftledger.errors import InputError
from shiftledger.operators.sizing import get_target_parallelism
from shiftledger.storage.files import Location, resolve_worker_filesystem


class _FolderStreamReader(DataSourceStreamReader):
    """Stream reader that logs any new paths from each poll as a numbered journal page. The offset is the page count."""

    def __init__(self, root: str, journal: str, suffix: str, tasks: int) -> None:
        self.root = root
        self.journal = journal
        self.suffix = suffix
        self.tasks = tasks

    @cached_property
    def pages(self) -> list[list[str]]:
        fs, journal_dir = resolve_worker_filesystem(self.journal)
        entries = fs.get_file_info(FileSelector(journal_dir))
        pages = []
        for path in sorted(
            entry.path for entry in entries if entry.extension == "json"
        ):
            with fs.open_input_stream(path) as stream:
                pages.append(json.loads(stream.read()))
        return pages

    def _add_page(self, paths: list[str]) -> None:
        fs, journal_dir = resolve_worker_filesystem(self.journal)
        page_path = f"{journal_dir}/{len(self.pages):010d}"
        with fs.open_output_stream(f"{page_path}.draft") as stream:
            stream.write(json.dumps(paths).encode())
        fs.move(f"{page_path}.draft", f"{page_path}.json")
        self.pages.append(paths)

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        fs, root = resolve_worker_filesystem(self.root)
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        paths = {
            entry.path[len(root) + 1 :]
            for entry in entries
            if entry.is_file and entry.path.endswith(self.suffix)
        }
        if new_paths := paths.difference(*self.pages):
            self._add_page(sorted(new_paths))
        return {"pages": len(self.pages)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        paths = [
            path for page in self.pages[start["pages"] : end["pages"]] for path in page
        ]
        return [
            InputPartition(paths[task :: self.tasks])
            for task in range(min(self.tasks, len(paths)) or 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_worker_filesystem(self.root)
        for path in partition.value:
            with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                yield pa.record_batch(
                    {"file_path": [path], "file_bytes": [stream.read()]}
                )


class _FolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "watched_folder"

    def schema(self) -> str:
        return "file_path string, file_bytes binary"

    def streamReader(self, schema: StructType) -> _FolderStreamReader:
        options = self.options
        return _FolderStreamReader(
            options["root"],
            options["journal"],
            options["suffix"],
            int(options["tasks"]),
        )


def watch_folder(
    spark: SparkSession, root: str, journal: str, suffix: str
) -> DataFrame:
    """Stream the relative ``file_path`` and ``file_bytes`` of each file under ``root`` that ends with ``suffix``.

    Each stream needs its own ``journal`` directory, which must be retained as long as the stream's checkpoint.
    """
    root_dir = Location(spark, root)
    journal_dir = Location(spark, journal)
    if not root_dir.is_folder():
        raise InputError(f"there is no folder {root} to watch")
    journal_dir.make_folder()
    # Without this, an availableNow run stops after one batch, even if that batch only replays an uncommitted one.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(_FolderDataSource)
    options = {
        "root": root_dir.qualified(),
        "journal": journal_dir.qualified(),
        "suffix": suffix,
        "tasks": get_target_parallelism(spark),
    }
    return spark.readStream.format(_FolderDataSource.name()).options(**options).load()
