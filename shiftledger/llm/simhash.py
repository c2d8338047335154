"""SimHash fingerprinting and near-duplicate search, using only built-in Spark functions.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.tables import stored, get_unique_column_name
from shiftledger.llm.text import split_words
from shiftledger.operators.relational import (
    add_pushdown_barrier,
    filter_not_null,
    null_safe_join,
)

FINGERPRINT_BITS = 64
# A word's weight is its length times its count, with length as a proxy for rarity. Both factors are capped
# so that neither a stop word like "the" nor a single very long string dominates the fingerprint.
_WORD_LENGTH_CAP = 12
_WORD_COUNT_CAP = 2


def compute_fingerprints(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and a 64-bit ``fingerprint`` of each ``text``, independent of other rows.

    Each bit is the weighted majority of that bit across the hashes of the lowercased words. Ties resolve to 0,
    so a text without words has fingerprint 0. Rows with the same keys and text yield a single row; null keys are
    treated like any other value. Weights are partially aggregated before the shuffle.
    """
    tokenized_df = docs_df.select(
        F.struct(*keys).alias("key"),
        F.xxhash64("text").alias("text_hash"),
        F.sort_array(split_words(F.lower("text"))).alias("words"),
    )
    capped_words = F.filter(
        "words",
        lambda word, index: ~word.eqNullSafe(F.get("words", index - _WORD_COUNT_CAP)),
    )
    key_cols = {f"key_{i}": F.col("key")[name] for i, name in enumerate(keys)}
    words_df = (
        add_pushdown_barrier(tokenized_df, "words")
        .withColumns(key_cols)
        .withColumn("word", F.explode_outer(capped_words))
    )
    weight = F.least(
        F.coalesce(F.length("word"), F.lit(0)), F.lit(_WORD_LENGTH_CAP)
    ).cast("long")
    words_df = words_df.select(
        *key_cols, "text_hash", F.xxhash64("word").alias("hash"), weight.alias("weight")
    )
    # Sign-extend each bit into an all-ones or all-zeros mask to avoid a branch per word and bit.
    bit_weights = [
        F.expr(
            f"sum(weight & (hash << {FINGERPRINT_BITS - 1 - bit} >> {FINGERPRINT_BITS - 1}))"
        )
        for bit in reversed(range(FINGERPRINT_BITS))
    ]
    weights_df = words_df.groupBy(*key_cols, "text_hash").agg(
        F.array(*bit_weights).alias("ayes"), F.sum("weight").alias("total")
    )
    fingerprint = F.expr(
        "aggregate(ayes, 0L, (bits, aye) -> bits << 1 | bigint(aye > total - aye))"
    )
    return weights_df.select(*key_cols, fingerprint).toDF(*keys, "fingerprint")


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for texts with no words in common."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def to_hex(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def _build_table_masks(radius: int, blocks: int) -> Column:
    """Build one bit mask per permuted table, selecting the blocks that form its prefix.

    ``radius`` differing bits affect at most ``radius`` blocks, so near-duplicates share a prefix in at least one table.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise InputError(
            f"the radius must be at least 0 and below the number of blocks, which is at most {FINGERPRINT_BITS}"
        )
    block_bounds = pairwise(FINGERPRINT_BITS * i // blocks for i in range(blocks + 1))
    prefix_masks = map(
        sum,
        combinations([2**high - 2**low for low, high in block_bounds], blocks - radius),
    )
    return F.array(
        *[
            F.lit(mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
                "long"
            )
            for mask in prefix_masks
        ]
    )


def _group_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    """Deduplicate fingerprints so that each is searched once, regardless of how many documents share it."""
    grouped = filter_not_null(fingerprints_df, "fingerprint").groupBy("fingerprint")
    return stored(
        grouped.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "fingerprint-groups",
    )


def _build_neighbour_lists(
    groups_df: DataFrame, radius: int, blocks: int, page_size: int
) -> DataFrame:
    """Return partial ``near`` lists for each ``fingerprint``. Each neighbouring group appears in exactly one of them.

    To handle skew, large buckets are split into pages, and each pair of pages is compared in the second one's partition.
    """
    masks = _build_table_masks(radius, blocks)
    bucket_keys = ["table", "front"]
    entries_df = groups_df.select("*", F.posexplode(masks).alias("table", "mask"))
    entries_df = entries_df.withColumn("front", F.expr("fingerprint & mask")).drop(
        "mask"
    )
    bucket_sizes_df = entries_df.groupBy(*bucket_keys).count().filter("count > 1")
    entries_df = null_safe_join(
        entries_df,
        bucket_sizes_df.select(
            *bucket_keys, F.ceil(F.col("count") / page_size).alias("pages")
        ),
        bucket_keys,
    )
    pages = entries_df.groupBy(
        *bucket_keys, "pages", F.pmod(F.xxhash64("fingerprint"), "pages").alias("page")
    )
    pages = stored(
        pages.agg(F.collect_list(F.struct(*groups_df.columns)).alias("others")),
        "table-pages",
    )
    target_page = F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page")
    probes_df = pages.select(
        *bucket_keys, F.col("others.fingerprint").alias("probes"), target_page
    )
    candidates_df = probes_df.join(pages, [*bucket_keys, "page"]).select(
        "table", "others", F.explode("probes").alias("fingerprint")
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        matched_in_earlier_table = F.exists(
            F.slice(masks, 1, F.col("table")),
            lambda mask: diff_bits.bitwiseAND(mask) == 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & ~matched_in_earlier_table

    return add_pushdown_barrier(
        candidates_df.select(
            "fingerprint", F.filter("others", is_new_neighbour).alias("near")
        ),
        "near",
    )


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, page_size: int = 512
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, as ``left``, ``right`` and ``distance``.

    ``fingerprints_df`` has ``doc_id`` and ``fingerprint``; join back to it to map pairs to documents. ``blocks``
    and ``page_size`` do not affect the result; more blocks produce more tables with smaller buckets.
    """
    neighbours_df = _build_neighbour_lists(
        _group_by_fingerprint(fingerprints_df), radius, blocks, page_size
    )
    pairs_df = neighbours_df.select(
        F.col("fingerprint").alias("left"), F.explode("near.fingerprint").alias("right")
    )
    return pairs_df.filter(pairs_df["left"] < pairs_df["right"]).withColumn(
        "distance", distance(pairs_df["left"], pairs_df["right"])
    )


def with_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, page_size: int = 512
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the lowest id among the row and its neighbours. Both columns are null if the fingerprint is
    null. Runs the same search as :func:`find_near_pairs` without producing a row per pair.
    """
    groups_df = _group_by_fingerprint(fingerprints_df)
    neighbours_df = _build_neighbour_lists(
        groups_df, radius, blocks, page_size
    ).selectExpr(
        "fingerprint",
        "array_min(near.first_id) AS first_id",
        "aggregate(near.copies, 0L, (a, b) -> a + b) AS copies",
    )
    stats_col = get_unique_column_name(fingerprints_df, "found")
    agg_exprs = {"n_near": F.sum("copies") - 1, "first_near_id": F.min("first_id")}
    totals = neighbours_df.unionByName(groups_df).groupBy("fingerprint")
    totals = totals.agg(
        F.struct(*[expr.alias(name) for name, expr in agg_exprs.items()]).alias(
            stats_col
        )
    )
    joined_df = null_safe_join(fingerprints_df, totals, ["fingerprint"], "left")
    return joined_df.withColumns(
        {name: F.col(stats_col)[name] for name in agg_exprs}
    ).drop(stats_col)
