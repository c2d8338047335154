"""Weighted source mixing by hash-threshold sampling, without sorting documents.

Each document gets a deterministic sample key (``draw``) by hashing its id. A source is repeated in full as often
as its target allows, and the remainder is filled with documents whose key is below a threshold. The threshold is
found with token histograms over the key's leading bits: each pass refines only the bucket where the previous one
crossed the target. A larger budget only raises thresholds, so its sample is a superset of every smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.tables import create_literal_table, stored
from shiftledger.llm.text import word_count
from shiftledger.operators.ordering import add_row_numbers
from shiftledger.operators.relational import (
    filter_not_null,
    null_safe_join,
    union_by_name,
)

_SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 12
_QUOTA_KEYS = ["source", "budget"]

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weight_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Sources missing from ``weights`` are not sampled."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left")

    return add_weights


def weight_round_robin(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
        return add_row_numbers(sources, ["source"], "place").withColumn(
            "weight", weight
        )

    return add_weights


def _sample_key(seed: int) -> Column:
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return F.shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS).alias("draw")


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate a budget by weight, redistributing the excess until no target exceeds its source's cap."""
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        remaining_tokens = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            target = F.least(weight * tokens_per_weight, cap).alias("target")
            return sources.select(
                "source", F.lit(float(budget)).alias("budget"), "source_size", target
            )
        tokens_per_weight = next_tokens_per_weight


def _find_boundary_buckets(
    sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """For each search, find the bucket within ``prefix`` where the cumulative token count reaches ``need``.

    A bucket with a single sample key determines the ``threshold``. That key is included if at least half of its
    tokens are needed.
    """
    candidates = sizes.withColumn("prefix", F.shiftright("draw", shift + _BUCKET_BITS))
    candidates = null_safe_join(candidates, searches, ["source", "prefix"])
    histogram = candidates.groupBy(
        *_QUOTA_KEYS, "need", F.shiftright("draw", shift).alias("prefix")
    ).agg(
        F.sum("size").alias("tokens"),
        F.when(F.min("draw") == F.max("draw"), F.min("draw")).alias("only_draw"),
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*_QUOTA_KEYS).orderBy("prefix")
    ) - F.col("tokens")
    boundary = histogram.withColumn("need", F.col("need") - preceding_tokens).filter(
        "need > 0 AND need <= tokens"
    )
    return boundary.selectExpr(
        *_QUOTA_KEYS,
        "prefix",
        "need",
        "only_draw + int(2 * need >= tokens) AS threshold",
    )


def _with_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``passes`` and the sample key ``threshold`` below which rows get an extra copy."""
    targets = targets.withColumn(
        "passes", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    searches = targets.selectExpr(
        *_QUOTA_KEYS,
        "0L AS prefix",
        "bigint(round(target - passes * source_size)) AS need",
    )
    searches = searches.filter("need > 0")
    thresholds = []
    for shift in range(_SAMPLE_KEY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = stored(
            _find_boundary_buckets(sizes, searches, shift), "boundary-buckets"
        )
        thresholds.append(
            filter_not_null(boundaries, "threshold").select(*_QUOTA_KEYS, "threshold")
        )
        searches = boundaries.filter("threshold IS NULL").drop("threshold")
        if searches.isEmpty():
            break
    return null_safe_join(
        targets, union_by_name(thresholds), _QUOTA_KEYS, "left"
    ).fillna(0, ["threshold"])


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`plan_mixture`. ``quotas`` has one row per source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise InputError(
                f"the mixture was planned for the budgets {self.budgets}, not for {budget}"
            )
        quotas = self.quotas.filter(F.col("budget") == budget)
        return null_safe_join(df, quotas, ["source"]).withColumn(
            "copies", F.expr("passes + int(draw < threshold)")
        )

    def allotments(self, budget: float | None = None) -> DataFrame:
        """Return each row's number of ``copies``, sizes and target for a budget (by default the largest)."""
        allocations = self._with_copies(self.sizes, budget)
        return allocations.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the sampled mixture, with each row unchanged and repeated once per allocated copy."""
        allocations = self._with_copies(
            docs.select(F.struct("*").alias("row"), "source", _sample_key(self.seed)),
            budget,
        )
        return allocations.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )


def plan_mixture(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Compute the sampling thresholds for mixing documents (``doc_id``, ``source``, ``text``) at each budget.

    A budget is a fraction of the total tokens, and ``size`` is a row's token count (by default its word count). No row
    is sampled more than ``max_repeats`` times, and each source is within half a document plus one token of its target.

    A null source is treated like any other. Null and negative sizes and weights count as 0, and a source of size 0
    is not sampled. Duplicate rows all count, and rows that share an id are included or excluded together; a row with
    a null id is hashed by its text.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise InputError(
            "a mixture needs a budget, none below 0, and max_repeats of at least 1"
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    sizes = stored(
        docs.select("doc_id", "source", size.alias("size"), _sample_key(seed)), "sizes"
    )
    sources = weight_fn(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = sources.selectExpr(
        "source", "source_size", "greatest(double(weight), 0D) AS weight"
    )
    sources, budgets = stored(sources, "sources"), tuple(sorted(set(budgets)))
    targets = union_by_name(
        _allocate_targets(sources, budget, max_repeats) for budget in budgets
    )
    return Mixture(
        sizes, stored(_with_thresholds(sizes, targets), "quotas"), budgets, seed
    )
