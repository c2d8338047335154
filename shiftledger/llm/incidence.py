"""The sparse document-shingle incidence matrix: building its rows and counting shingles unique to one row."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import map_texts, iter_slices
from shiftledger.llm.text import is_repeated, to_utf8, hash_ngrams, hash_words
from shiftledger.operators.sizing import get_target_parallelism

_TEXT_BYTES_PER_STRIP = 2**22
_ENTRIES_PER_COLUMN_BLOCK = 2**21
_MIN_COLUMN_BLOCKS = 64


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    word_hashes = hash_words(text.lower())
    if not len(word_hashes):
        return word_hashes.view(np.int64)
    shingles = np.sort(
        hash_ngrams(word_hashes, min(width, len(word_hashes))).view(np.int64)
    )
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles, with A-Z lower-cased.

    A text with fewer than ``width`` words forms a single shingle.
    """
    return map_texts(
        partial(_hash_shingles, width=width), to_utf8(text), pa.list_(pa.int64())
    )


def summarize_shingle_set(text: Column | str, width: int) -> Column:
    """Return the ``size`` of a text's shingle set and a 128-bit ``digest`` that is the same for identical sets."""

    def summarize(data: bytes) -> tuple[int, bytes]:
        shingles = _hash_shingles(data, width)
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes())

    return map_texts(
        summarize, to_utf8(text), pa.struct({"size": pa.int64(), "digest": pa.binary()})
    )


def _partition_strip(
    rows: pa.RecordBatch, width: int, num_blocks: int
) -> pa.RecordBatch:
    """Partition a strip of rows into column blocks. A shingle shared within the strip is emitted once, with no doc id."""
    shingle_sets = [_hash_shingles(text, width) for text in rows["text"].to_pylist()]
    doc_ids = np.repeat(
        rows["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    is_shared = is_repeated(shingles)
    doc_ids, shingles = doc_ids[~is_shared], np.concatenate(
        [shingles[~is_shared], np.unique(shingles[is_shared])]
    )
    block_ids = (shingles >> 32) % num_blocks
    sort_order = np.argsort(
        block_ids.astype(np.min_scalar_type(num_blocks)), kind="stable"
    )
    cells = [
        cell
        for cell in np.split(
            sort_order, np.flatnonzero(np.diff(block_ids[sort_order])) + 1
        )
        if len(cell)
    ]
    return pa.record_batch(
        {
            "block": pa.array([block_ids[cell[0]] for cell in cells], pa.int32()),
            "keys": pa.array(
                [shingles[cell].astype(np.int32).tobytes() for cell in cells],
                pa.binary(),
            ),
            "owners": pa.array(
                [doc_ids[cell[cell < len(doc_ids)]].tobytes() for cell in cells],
                pa.binary(),
            ),
        }
    )


def _count_private_keys(cells: pa.Table) -> pa.Table:
    """Count each document's keys that occur only once in the block. In each cell, keys with a doc id come first."""
    keys = [np.frombuffer(cell.as_buffer(), np.int32) for cell in cells["keys"]]
    owner_ids = [np.frombuffer(cell.as_buffer(), np.int64) for cell in cells["owners"]]
    has_owner = np.concatenate(
        [np.arange(len(cell)) < len(ids) for cell, ids in zip(keys, owner_ids)]
    )
    is_private = ~is_repeated(np.concatenate(keys))[has_owner]
    doc_ids, counts = np.unique(
        np.concatenate(owner_ids)[is_private], return_counts=True
    )
    return pa.table({"doc_id": doc_ids, "private": counts})


def count_private_shingles(docs: DataFrame, width: int, num_entries: int) -> DataFrame:
    """Return, per ``doc_id``, a lower bound on its number of ``private`` shingles: those that occur in no other row.

    Ids with none are omitted. ``num_entries``, the size of the matrix, determines the number of column blocks.
    Within a block, shingles are keyed by 32 bits of their hash; a collision can only make a private shingle look shared.
    """
    spark = docs.sparkSession
    num_blocks = max(
        _MIN_COLUMN_BLOCKS,
        get_target_parallelism(spark),
        math.ceil(num_entries / _ENTRIES_PER_COLUMN_BLOCK),
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strip in iter_slices(batch["text"], _TEXT_BYTES_PER_STRIP):
                yield _partition_strip(batch[strip], width, num_blocks)

    cells = docs.select("doc_id", to_utf8("text").alias("text")).mapInArrow(
        partition_batches, "block int, keys binary, owners binary"
    )
    cells_by_block = cells.repartitionById(num_blocks, "block").groupBy("block")
    partial_counts = cells_by_block.applyInArrow(
        _count_private_keys, "doc_id long, private long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("private").alias("private"))
