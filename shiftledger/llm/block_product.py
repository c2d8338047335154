"""Blocked product of an incidence matrix with its transpose, limited to tiles that may contain similar rows.

Rows have ``doc_id``, ``copies``, ``size`` and ``shingles``. Candidates are found by prefix filtering:
with columns ordered from rare to frequent, a row's prefix is all but its last ceil(t * size) - 1 columns,
and two rows with Jaccard similarity t share a prefix column (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006). Prefix columns determine which rows form a block and which
block pairs are multiplied, so a passage quoted by many documents adds no work. Every pair of rows
appears in at most one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.tables import stored
from shiftledger.operators.relational import null_safe_join
from shiftledger.operators.sizing import repartition_for_parallelism

_ENTRIES_PER_BLOCK = 2**18
_COLUMNS_PER_PANEL = 2**12


class Block(NamedTuple):
    """A set of matrix rows, with their column hashes concatenated into one flat array."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray


class Tile(NamedTuple):
    """The product of two blocks. For a block multiplied by itself, ``linked`` flags each pair only once."""

    left: Block
    right: Block
    overlap: np.ndarray
    linked: np.ndarray


def meets_threshold(
    numerator: Column | np.ndarray,
    denominator: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Check whether ``numerator / denominator`` is at least ``threshold``, using exact arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _filter_shared_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose shingle occurs in more than one row, adding its document frequency as ``holders``."""
    doc_frequencies = (
        entries.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return null_safe_join(entries, doc_frequencies, ["shingle"])


def _get_prefix_entries(rows: DataFrame, threshold: Fraction) -> DataFrame:
    entries = _filter_shared_entries(
        rows.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    )
    prefix_entries = entries.withColumn(
        "leads", meets_threshold(frequency_rank.cast("long"), F.col("size"), threshold)
    ).filter("leads")
    prefix_entries = stored(
        prefix_entries.select("doc_id", "size", "shingle"), "leading-columns"
    )
    return stored(_filter_shared_entries(prefix_entries), "shared-leading-columns")


def _assign_blocks(prefix_entries: DataFrame, rows_per_block: int) -> DataFrame:
    """Assign rows to blocks by their most frequent prefix column, salting oversized groups into several blocks."""
    blocking_keys = prefix_entries.groupBy("doc_id", "size").agg(
        F.max(F.struct("holders", "shingle"))["shingle"].alias("home")
    )
    group_size = F.sum(F.greatest("size", F.lit(_ENTRIES_PER_BLOCK // rows_per_block)))
    split_counts = blocking_keys.groupBy("home").agg(
        F.ceil(group_size / _ENTRIES_PER_BLOCK).alias("splits")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "splits"))
    return stored(
        null_safe_join(blocking_keys, split_counts, ["home"]).select(
            "doc_id", block_id.alias("block")
        ),
        "blocks",
    )


def _find_candidate_block_pairs(
    prefix_entries: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of distinct blocks that share a prefix column in rows whose sizes pass the length filter."""
    size_ranges = (
        prefix_entries.join(blocks, "doc_id")
        .groupBy("shingle", "block")
        .agg(F.min("size"), F.max("size"))
    )
    left, right = (
        size_ranges.toDF("shingle", f"{side}_block", f"{side}_min", f"{side}_max")
        for side in ("left", "right")
    )
    pairs = left.join(right, "shingle").filter("left_block < right_block")
    pairs = pairs.filter(
        meets_threshold(F.col("left_max"), F.col("right_min"), threshold)
    )
    pairs = pairs.filter(
        meets_threshold(F.col("right_max"), F.col("left_min"), threshold)
    )
    return pairs.select("left_block", "right_block").distinct()


def build_candidate_tiles(
    rows: DataFrame, threshold: Fraction, rows_per_block: int
) -> DataFrame:
    """Return the ``left`` and ``right`` rows of each tile that may contain a match. ``right`` is null on the diagonal."""
    prefix_entries = _get_prefix_entries(rows, threshold)
    blocks = _assign_blocks(prefix_entries, rows_per_block)
    packed_blocks = (
        rows.join(blocks, "doc_id")
        .groupBy("block")
        .agg(F.collect_list(F.struct("doc_id", "copies", "shingles")))
    )
    packed_blocks = stored(packed_blocks.toDF("left_block", "left"), "packed-blocks")
    off_diagonal = _find_candidate_block_pairs(prefix_entries, blocks, threshold).join(
        packed_blocks, "left_block"
    )
    off_diagonal = off_diagonal.join(
        packed_blocks.toDF("right_block", "right"), "right_block"
    )
    off_diagonal = repartition_for_parallelism(
        off_diagonal, "left_block", "right_block"
    ).select("left", "right")
    return off_diagonal.unionByName(
        packed_blocks.select("left").filter("size(left) > 1"), allowMissingColumns=True
    )


def _unpack_block(rows: pa.ListScalar) -> Block:
    ids, copies, shingles = rows.values.flatten()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    return Block(
        ids.to_numpy(), copies.to_numpy(), sizes, shingles.flatten().to_numpy()
    )


def _iter_dense_panels(block: Block, columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the block's entries in the given sorted columns as dense matrices of bounded width."""
    is_selected = np.isin(block.columns, columns)
    row_indices = np.repeat(np.arange(len(block.ids)), block.sizes)[is_selected]
    panel_ids, column_offsets = np.divmod(
        np.searchsorted(columns, block.columns[is_selected]), _COLUMNS_PER_PANEL
    )
    for panel_id, start in enumerate(range(0, len(columns), _COLUMNS_PER_PANEL)):
        panel = np.zeros(
            (len(block.ids), min(_COLUMNS_PER_PANEL, len(columns) - start)), np.float32
        )
        panel[
            row_indices[panel_ids == panel_id], column_offsets[panel_ids == panel_id]
        ] = 1
        yield panel


def _multiply_blocks(left: Block, right: Block, threshold: Fraction) -> Tile:
    common_columns = np.intersect1d(left.columns, right.columns)
    overlap = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for left_panel, right_panel in zip(
        _iter_dense_panels(left, common_columns),
        _iter_dense_panels(right, common_columns),
    ):
        overlap += (left_panel @ right_panel.T).astype(np.int64)
    linked = meets_threshold(
        overlap, left.sizes[:, None] + right.sizes - overlap, threshold
    )
    return Tile(left, right, overlap, np.triu(linked, 1) if left is right else linked)


def map_tiles(
    tiles: DataFrame,
    threshold: Fraction,
    extract_columns: Callable[[Tile], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Compute each tile's product and return the output of ``extract_columns`` for the tiles that contain a match."""

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_rows, right_rows in zip(batch["left"], batch["right"]):
                left = _unpack_block(left_rows)
                tile = _multiply_blocks(
                    left,
                    _unpack_block(right_rows) if right_rows.is_valid else left,
                    threshold,
                )
                if tile.linked.any():
                    yield pa.record_batch(extract_columns(tile))

    return tiles.mapInArrow(multiply_tiles, schema)
