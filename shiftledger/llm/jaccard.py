"""An exact Jaccard self-join on word shingles, as a blocked product of the incidence matrix with its transpose.

1. Documents with identical shingle sets are deduplicated into a single matrix row.
2. A row is pruned if so many of its shingles are unique to it that no overlap can reach the threshold.
3. The remaining rows are multiplied in tiles of bounded size (:mod:`shiftledger.llm.block_product`).

A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lower-cased, as
64-bit hashes. A shorter text forms a single shingle. A null, empty or blank text has no shingles and
matches nothing. Rows with a null ``doc_id`` are ignored. Rows with the same ``doc_id`` are treated as one
document; if their texts differ, the text with the lowest hash is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.block_product import (
    Tile,
    map_tiles,
    build_candidate_tiles,
    meets_threshold,
)
from shiftledger.llm.incidence import (
    count_private_shingles,
    summarize_shingle_set,
    shingle_set,
)
from shiftledger.llm.tables import (
    split_by_bloom_filter,
    stored,
    get_unique_column_name,
    with_struct_fields,
)
from shiftledger.operators.components import find_component_roots
from shiftledger.operators.ordering import top_n_per_group
from shiftledger.operators.relational import filter_not_null, null_safe_join


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _group_identical_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's shingle set ``size``, with the ``representative`` and number of ``copies`` of that set.

    ``row_count`` is the number of input rows with the document's id, and ``entries`` is the sum of their set sizes.
    """
    summaries = with_struct_fields(docs, summarize_shingle_set("text", width))
    min_hash_summary = F.min(F.struct("text_hash", "size", "digest")).alias("chosen")
    doc_sets = summaries.groupBy("doc_id").agg(
        min_hash_summary,
        F.sum("size").alias("entries"),
        F.count("*").alias("row_count"),
    )
    doc_sets = stored(
        doc_sets.select("doc_id", "entries", "row_count", "chosen.*"), "shingle-sets"
    )
    groups = (
        doc_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("count"))
    )
    members = null_safe_join(doc_sets, groups, ["digest"], "left").selectExpr(
        "* EXCEPT (digest, lowest, count)",
        "coalesce(lowest, doc_id) AS representative",
        "coalesce(count, 1) AS copies",
    )
    return stored(members, "set-members")


def _get_candidate_rows(
    docs: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the matrix rows of representatives that share enough shingles with other documents to match."""
    private_counts = count_private_shingles(
        docs, width, members.agg(F.sum("entries")).first()[0] or 0
    )
    shared_count = F.col("entries") - F.coalesce("private", F.lit(0))
    candidates = members.filter("doc_id = representative AND size > 0").join(
        private_counts, "doc_id", "left"
    )
    candidates = candidates.filter(
        meets_threshold(shared_count, F.col("size"), threshold)
    )
    candidates = stored(
        candidates.select("doc_id", "text_hash", "copies", "size"), "linkable"
    )
    prefiltered_docs, _ = split_by_bloom_filter(docs, candidates)
    candidate_docs = prefiltered_docs.join(
        candidates, ["doc_id", "text_hash"]
    ).dropDuplicates(["doc_id", "text_hash"])
    return stored(
        candidate_docs.select(
            "doc_id", "copies", "size", shingle_set("text", width).alias("shingles")
        ),
        "matrix",
    )


def _extract_linked_pairs(tile: Tile) -> dict[str, np.ndarray]:
    left, right = np.nonzero(tile.linked)
    pair_ids = (tile.left.ids[left], tile.right.ids[right])
    overlap = tile.overlap[left, right]
    jaccard = overlap / (tile.left.sizes[left] + tile.right.sizes[right] - overlap)
    return {
        "left_id": np.minimum(*pair_ids),
        "right_id": np.maximum(*pair_ids),
        "overlap": overlap,
        "jaccard": jaccard,
    }


def _extract_anchors_and_degrees(tile: Tile) -> dict[str, np.ndarray]:
    """Return each matched row's degree and the lowest id in its connected component within the tile."""
    left, right = np.nonzero(tile.linked)
    ids, node_indices = np.unique(
        np.concatenate([tile.left.ids, tile.right.ids]), return_inverse=True
    )
    left_nodes = node_indices[left]
    right_nodes = node_indices[len(tile.left.ids) + right]
    src = np.concatenate([left_nodes, right_nodes])
    dst = np.concatenate([right_nodes, left_nodes])
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(
        degrees, src, np.concatenate([tile.right.copies[right], tile.left.copies[left]])
    )
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return {
        "doc_id": ids[degrees > 0],
        "anchor": ids[roots][degrees > 0],
        "links": degrees[degrees > 0],
    }


@dataclass(frozen=True)
class JaccardJoin:
    """The result of :func:`jaccard_join`, available as matching pairs plus membership, or as connected components."""

    members: DataFrame
    tiles: DataFrame
    threshold: Fraction

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``: the lowest id with the same shingle set."""
        return self.members.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once: ``left_id`` < ``right_id``, ``overlap`` and ``jaccard``."""
        schema = "left_id long, right_id long, overlap long, jaccard double"
        return map_tiles(self.tiles, self.threshold, _extract_linked_pairs, schema)

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (its component's lowest id) and ``n_links``.

        Pairs are aggregated within each tile, so a large cluster of near-duplicates costs compute but emits few rows.
        """
        tile_links = map_tiles(
            self.tiles,
            self.threshold,
            _extract_anchors_and_degrees,
            "doc_id long, anchor long, links long",
        )
        tile_links = stored(tile_links, "tile-links")
        roots = find_component_roots(tile_links.select("doc_id", "anchor")).toDF(
            "representative", "root"
        )
        degrees = tile_links.groupBy(F.col("doc_id").alias("representative")).agg(
            F.sum("links").alias("links")
        )
        degrees = degrees.join(roots, "representative", "left")
        return null_safe_join(
            self.members, degrees, ["representative"], "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, representative) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    rows_per_block: int = 1024,
) -> JaccardJoin:
    """Match documents (``doc_id``, ``text``) whose Jaccard similarity is at least ``threshold``.

    ``rows_per_block`` controls the tile size and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise InputError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    docs = filter_not_null(docs, "doc_id").select(
        F.col("doc_id").cast("long"), "text", _text_hash()
    )
    members = _group_identical_sets(docs, shingle_words)
    candidate_rows = _get_candidate_rows(docs, members, shingle_words, exact_threshold)
    return JaccardJoin(
        members,
        build_candidate_tiles(candidate_rows, exact_threshold, rows_per_block),
        exact_threshold,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per connected component, that of its lowest ``doc_id``, with all its columns.

    Rows with a null ``doc_id`` are always kept.
    """
    join_result = jaccard_join(docs, shingle_words, threshold)
    duplicate_ids = stored(
        join_result.classes().filter("doc_id != component_id").select("doc_id"),
        "near-duplicates",
    )
    possible_duplicates, unaffected_docs = split_by_bloom_filter(
        docs,
        duplicate_ids.union(
            join_result.members.filter("row_count > 1").select("doc_id")
        ),
    )
    rank_col = get_unique_column_name(docs, "place")
    deduplicated = top_n_per_group(
        possible_duplicates.join(duplicate_ids, "doc_id", "left_anti"),
        ["doc_id"],
        [_text_hash()],
        1,
        rank_col,
    )
    return unaffected_docs.unionByName(deduplicated.drop(rank_col))
