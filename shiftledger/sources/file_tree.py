"""List and load a directory tree on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. On a
file share that receives manual uploads, these must be treated as regular inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from operator import methodcaller
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.functions.dates import from_micros
from shiftledger.operators.sizing import repartition_for_parallelism
from shiftledger.storage.files import Location, resolve_worker_filesystem

_LISTING_SCHEMA = "file_path string, size_bytes long, modified_ns long"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
# Directories down to this depth are distributed across tasks, which then list their subtrees recursively.
_FAN_OUT_DEPTH = 2


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry, identified by a null size, with its contents."""
    fs, base_path = resolve_worker_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING_ARROW_SCHEMA)
        for directory in batch.filter(batch["size_bytes"].is_null())[
            "file_path"
        ].to_pylist():
            entries = fs.get_file_info(
                FileSelector(
                    f"{base_path}/{directory}".rstrip("/"), recursive=recursive
                )
            )
            entries = [
                entry
                for entry in entries
                if entry.type in (FileType.File, FileType.Directory)
            ]
            paths = [entry.path[len(base_path) + 1 :] for entry in entries]
            sizes = [entry.size for entry in entries]
            mtimes = [entry.mtime_ns for entry in entries]
            yield pa.record_batch([paths, sizes, mtimes], schema=_LISTING_ARROW_SCHEMA)


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` of each file and directory directly under ``root``."""
    location = Location(spark, root)
    if not location.exists():
        raise InputError(f"there is no folder {root}")
    root_df = spark.sql(
        "SELECT '' AS file_path, bigint(NULL) AS size_bytes, bigint(NULL) AS modified_ns"
    )
    return root_df.mapInArrow(
        partial(_expand_folders, location.qualified(), False), _LISTING_SCHEMA
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files with their relative, unescaped ``file_path``, ``size_bytes`` and UTC ``modified_at``."""
    entries_df = list_entries(spark, root)
    qualified_root = Location(spark, root).qualified()
    for depth in range(1, _FAN_OUT_DEPTH + 1):
        expand_dirs = partial(_expand_folders, qualified_root, depth == _FAN_OUT_DEPTH)
        entries_df = repartition_for_parallelism(entries_df, "file_path").mapInArrow(
            expand_dirs, _LISTING_SCHEMA
        )
    modified_at = from_micros(F.expr("modified_ns div 1000")).alias("modified_at")
    return entries_df.filter(F.isnotnull("size_bytes")).select(
        "file_path", "size_bytes", modified_at
    )


def load_files(
    listing_df: DataFrame,
    root: str,
    read_fn: Callable[[BinaryIO], bytes] = methodcaller("read"),
    unzip: bool = False,
) -> DataFrame:
    """Load each listed file's ``file_bytes`` with ``read_fn`` (default: whole file). ``unzip`` decompresses ``*.gz``."""
    qualified_root = Location(listing_df.sparkSession, root).qualified()

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_worker_filesystem(qualified_root)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                compression = "gzip" if unzip and path.endswith(".gz") else None
                with fs.open_input_stream(
                    f"{base_path}/{path}", compression=compression
                ) as stream:
                    yield pa.record_batch(
                        {"file_path": [path], "file_bytes": [read_fn(stream)]}
                    )

    return repartition_for_parallelism(
        listing_df.select("file_path"), "file_path"
    ).mapInArrow(load_partition, "file_path string, file_bytes binary")
