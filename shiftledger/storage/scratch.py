"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shiftledger.errors import InputError
from shiftledger.session import is_local
from shiftledger.storage.files import Location

_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_temporary_parent: ContextVar[str | None] = ContextVar("temporary_parent", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path.

    Lazily evaluated DataFrames may still read from the path, so it is retained under a per-application
    directory unless it was requested inside :func:`temporary_scratch`.
    """
    parent = (
        _temporary_parent.get()
        or f"{get_checkpoint_dir(spark)}/shiftledger-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. Save or consume results before then."""
    with Location(spark, get_checkpoint_dir(spark)).temporary_child(
        "shiftledger"
    ) as name:
        token = _temporary_parent.set(f"{get_checkpoint_dir(spark)}/{name}")
        try:
            yield
        finally:
            _temporary_parent.reset(token)


def materialize(df: DataFrame, prefix: str, true_size: bool = False) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, for plans that reuse it or need stable results.

    Spark uses file size to decide whether to broadcast a table, and repetitive data can compress 100x in
    Parquet. Set ``true_size`` to disable compression and dictionary encoding.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**(_UNCOMPRESSED_OPTIONS if true_size else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
