"""Trust and distrust propagation over the host link graph, using only built-in Spark functions.

Trust is personalised PageRank from the trusted seeds, on the assumption that good sites link to good sites.
Distrust is the same from the blocked seeds on the reversed graph: linking to a bad site is penalised,
but being linked from one is not. See Gyöngyi et al., "Combating Web Spam with TrustRank"
(2004), and Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (2006).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.tables import stored
from shiftledger.operators.relational import filter_not_null, null_safe_join

_NODE_KEYS = ["trusted", "host"]
_CHECKPOINT_INTERVAL = 5


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build one table of forward and reversed edges, with the ``share`` of a host's score sent to each ``receiver``."""
    links = edges.filter("source != target").select("source", "target").distinct()
    transitions = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusted, host, receiver)"
    )
    transitions = stored(transitions, "host-links")
    return stored(
        null_safe_join(
            transitions,
            transitions.groupBy(*_NODE_KEYS).agg((1 / F.count("*")).alias("share")),
            _NODE_KEYS,
        ),
        "moves",
    )


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the thresholds for blocking non-seed hosts.

    A host is blocked if its distrust exceeds ``distrust_ratio`` times its trust and is at least ``min_distrust``
    times a blocked seed's restart score. Hosts unreachable from any seed are therefore allowed.
    """

    damping: float = 0.85
    steps: int = 20
    distrust_ratio: float = 2.0
    min_distrust: float = 0.01

    def __post_init__(self) -> None:
        if not 0 < self.damping < 1:
            raise InputError("the damping must lie between 0 and 1")

    def _page_rank(self, edges: DataFrame, initial_scores: DataFrame) -> DataFrame:
        """Run personalised PageRank. The scores of dangling hosts are not redistributed.

        Each iteration is a join, which Spark can split when a hub causes skew, followed by a sum.
        """
        transitions = _build_transitions(edges)
        scores = initial_scores
        restart_scores = initial_scores.withColumn(
            "score", F.col("score") * (1 - self.damping)
        )
        for step in range(1, self.steps + 1):
            contribution = F.col("score") * F.col("share") * self.damping
            contributions = null_safe_join(transitions, scores, _NODE_KEYS).select(
                "trusted", "receiver", contribution
            )
            scores = (
                restart_scores.union(contributions)
                .groupBy(*_NODE_KEYS)
                .agg(F.sum("score").alias("score"))
            )
            if step % _CHECKPOINT_INTERVAL == 0:
                scores = stored(scores, "host-scores")
        return scores

    def judge_hosts(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Compute ``trust``, ``distrust`` and a ``blocked`` flag for each ``host`` reachable from a seed.

        ``edges`` has ``source`` and ``target`` hosts, and ``seeds`` has ``host`` and ``trusted``, which is false for
        a blocked seed. Rows with nulls and self-loops are ignored, and edges are deduplicated.
        Seeds keep their input label, and a seed listed as both trusted and blocked is blocked.
        """
        seeds = (
            filter_not_null(seeds, *_NODE_KEYS)
            .groupBy("host")
            .agg(F.bool_and("trusted").alias("trusted"))
        )
        seeds = stored(seeds, "seeds")
        trusted, score = F.col("trusted"), F.col("score")
        seed_counts = seeds.agg(F.count_if(trusted), F.count_if(~trusted)).first()
        trust_per_seed, distrust_per_seed = (1 / max(count, 1) for count in seed_counts)
        initial_scores = seeds.select(
            *_NODE_KEYS,
            F.when(trusted, trust_per_seed).otherwise(distrust_per_seed).alias("score"),
        )
        hosts = self._page_rank(edges, initial_scores).groupBy("host")
        hosts = hosts.agg(
            F.sum(F.when(trusted, score).otherwise(0)).alias("trust"),
            F.sum(F.when(~trusted, score).otherwise(0)).alias("distrust"),
        )
        should_block = F.col("distrust") > self.distrust_ratio * F.col("trust")
        should_block &= (
            F.col("distrust")
            >= self.min_distrust * (1 - self.damping) * distrust_per_seed
        )
        return (
            hosts.join(seeds, "host", "left")
            .withColumn("blocked", F.coalesce(~trusted, should_block))
            .drop("trusted")
        )
