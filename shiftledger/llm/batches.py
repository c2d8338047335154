"""Helpers for applying Python functions to text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_SLICE_LENGTH = 2**20
_MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(values: pa.Array, target_size: int = _SLICE_LENGTH) -> Iterator[slice]:
    """Split an array of texts or lists into slices of about ``target_size`` bytes or items. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_in_batches(
    make_batch_func: Callable[[], Callable[[list], list]],
    values: Column,
    return_type: pa.DataType,
) -> Column:
    """Map non-null texts or lists in batches. ``make_batch_func`` runs once per task and returns the batch function.

    Spark's default 64 MB batches would be held several times over in the executor's off-heap memory, so this lowers
    the batch size for the session unless the user has already configured one.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BYTES_PER_BATCH_KEY, None) is None:
        conf.set(_MAX_BYTES_PER_BATCH_KEY, "4m")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = make_batch_func()
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.array(batch_func(batch[batch_slice].to_pylist()), return_type)

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(values)


def map_texts(
    func: Callable[..., object], texts: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each text, passed as ``str`` or ``bytes`` depending on the column type. Texts must be non-null."""
    return map_in_batches(
        lambda: lambda batch: [func(text) for text in batch], texts, return_type
    )
