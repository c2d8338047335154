"""Conversation selection from reply trees, using only built-in Spark functions.

A message table has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Trees are traversed by pointer jumping: each self-join doubles the distance to a message's ancestor, so a tree of
depth d takes about log2(d) passes, none of which shuffles the text. This gives every leaf the length and score of
its path. The same jump tables are then replayed from the selected leaves to list the messages on those paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.tables import split_by_bloom_filter, stored
from shiftledger.llm.text import null_to_empty
from shiftledger.operators.ordering import top_n_per_group
from shiftledger.operators.relational import (
    filter_not_null,
    null_safe_join,
    union_by_name,
)

MAX_SMALL_TREE_SIZE = 256
_MESSAGE_KEYS = ["conv_id", "message_id"]
_PATH_COLUMNS = ["branch", "path_score", "position"]
_CONTENT_COLUMNS = ["role", "text"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat logs (``conv_id``, ``turn``, ``role``, ``text``) to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role, then text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), null_to_empty("role"), null_to_empty("text")
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(window).alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def _deduplicate_messages(messages: DataFrame, *tie_breakers: str) -> DataFrame:
    return top_n_per_group(
        messages,
        _MESSAGE_KEYS,
        [F.desc("score"), "parent_id", *tie_breakers],
        1,
        "place",
    ).drop("place")


def _get_resolved_paths(jump_tables: list[DataFrame]) -> DataFrame:
    return union_by_name(jump_tables).filter("ancestor IS NULL")


def _double_jumps(jump_tables: list[DataFrame]) -> DataFrame:
    """Build the next jump table by extending each unresolved path with its ancestor's jump."""
    unresolved = filter_not_null(jump_tables[-1], "ancestor")
    resolved = null_safe_join(
        _get_resolved_paths(jump_tables),
        unresolved.select("conv_id").distinct(),
        ["conv_id"],
        "left_semi",
    )
    ancestor_jumps = unresolved.union(resolved).toDF(
        "conv_id", "ancestor", "next_ancestor", "next_length", "next_total"
    )
    return null_safe_join(
        unresolved, ancestor_jumps, ["conv_id", "ancestor"], "left"
    ).selectExpr(
        *_MESSAGE_KEYS,
        "next_ancestor AS ancestor",
        "length + coalesce(next_length, 0) AS length",
        "total + coalesce(next_total, 0) AS total",
    )


def _build_jump_tables(messages: DataFrame) -> list[DataFrame]:
    """Build jump tables: table k has each message's ``ancestor`` 2^k levels up, and the path's ``length`` and ``total`` score.

    Resolved paths are omitted from later tables, so a few deep trees add no cost for the others. Each pass resolves
    at least one path as long as any can still reach a root. Paths that remain unresolved lead into a cycle.
    """
    jump_tables = [
        messages.selectExpr(
            *_MESSAGE_KEYS, "parent_id AS ancestor", "1L AS length", "score AS total"
        )
    ]
    prev_unresolved_count = None
    while (
        unresolved_count := filter_not_null(jump_tables[-1], "ancestor").count()
    ) not in (0, prev_unresolved_count):
        jump_tables.append(stored(_double_jumps(jump_tables), "jumps"))
        prev_unresolved_count = unresolved_count
    return jump_tables


def _select_best_path_steps(links: DataFrame, paths_per_tree: int) -> DataFrame:
    """Return one row per selected path and message on it, with its ``branch``, ``path_score`` and ``position``."""
    jump_tables = _build_jump_tables(links)
    parents = (
        filter_not_null(links, "parent_id")
        .select("conv_id", F.col("parent_id").alias("message_id"))
        .distinct()
    )
    leaves = null_safe_join(
        _get_resolved_paths(jump_tables), parents, _MESSAGE_KEYS, "left_anti"
    )
    leaves = leaves.selectExpr(
        *_MESSAGE_KEYS, "total / length AS path_score", "length AS position"
    )
    rank_order = [F.desc("path_score"), F.desc("position"), "message_id"]
    steps = top_n_per_group(leaves, ["conv_id"], rank_order, paths_per_tree, "branch")
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        current_step = F.struct("message_id", "position")
        ancestor_step = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        steps = null_safe_join(
            steps,
            filter_not_null(jump_table, "ancestor").select(*_MESSAGE_KEYS, "ancestor"),
            _MESSAGE_KEYS,
            "left",
        )
        steps = steps.select(
            "conv_id",
            "branch",
            "path_score",
            F.inline(F.array(current_step, ancestor_step)),
        ).filter("position > 0")
    return steps


def _join_texts_by_message(messages: DataFrame, steps: DataFrame) -> DataFrame:
    """Join texts to path steps on the message key, which distributes a tree of any size across all tasks."""
    texts = _deduplicate_messages(messages, *_CONTENT_COLUMNS).select(
        *_MESSAGE_KEYS, *_CONTENT_COLUMNS
    )
    return null_safe_join(steps, texts, _MESSAGE_KEYS).select(
        "conv_id", *_PATH_COLUMNS, *_CONTENT_COLUMNS
    )


def _join_texts_by_tree(messages: DataFrame, steps: DataFrame) -> DataFrame:
    """Join texts to path steps with each tree in one partition, so paths can be aggregated without another shuffle."""
    trees = steps.groupBy("conv_id").agg(
        F.collect_list(F.struct("message_id", *_PATH_COLUMNS)).alias("steps")
    )
    message_steps = F.filter(
        "steps", lambda step: step["message_id"] == F.col("message_id")
    )
    # An inner join would push a null filter down to the scan, preventing shuffle reuse with the large trees.
    joined = _deduplicate_messages(
        messages.join(trees.hint("merge"), "conv_id", "left").withColumn(
            "steps", message_steps
        ),
        *_CONTENT_COLUMNS,
    )
    return joined.select("conv_id", F.inline("steps"), *_CONTENT_COLUMNS).drop(
        "message_id"
    )


def select_best_path_parts(
    messages: DataFrame,
    paths_per_tree: int = 1,
    max_small_tree_size: int = MAX_SMALL_TREE_SIZE,
) -> list[DataFrame]:
    """Return the rows of :func:`select_best_paths` as two DataFrames of whole trees. The second is partitioned by tree."""
    score = F.coalesce(
        F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")
    messages = filter_not_null(messages, "message_id").select(
        *_MESSAGE_KEYS, "parent_id", *_CONTENT_COLUMNS, score
    )
    links = stored(
        _deduplicate_messages(messages.drop(*_CONTENT_COLUMNS)), "reply-links"
    )
    steps = stored(_select_best_path_steps(links, paths_per_tree), "path-steps")
    large_trees = stored(
        links.groupBy("conv_id")
        .count()
        .filter(f"count > {max_small_tree_size} OR conv_id IS NULL"),
        "large-trees",
    )
    large_dfs, small_dfs = zip(
        *(
            split_by_bloom_filter(df, large_trees, F.struct("conv_id"))
            for df in (messages, steps)
        )
    )
    return [_join_texts_by_message(*large_dfs), _join_texts_by_tree(*small_dfs)]


def select_best_paths(
    messages: DataFrame,
    paths_per_tree: int = 1,
    max_small_tree_size: int = MAX_SMALL_TREE_SIZE,
) -> DataFrame:
    """Return the messages on the best root-to-leaf paths of each ``conv_id``.

    The output has ``conv_id``, ``branch`` (1 is best), ``path_score``, ``position`` (1 is the root), ``role``
    and ``text``. Paths are ranked by mean score; ties go to the longer path, then to the lower leaf id.

    A null or NaN score counts as 0, and null ``conv_id`` values form one tree. A message whose parent is
    null or missing is a root. Messages with a null id, or in or below a cycle, are excluded. Rows that
    share an id are deduplicated, keeping the highest score.

    A tree with more than ``max_small_tree_size`` messages is split across tasks, which does not change the result.
    Texts are re-read rather than materialised, so ``messages`` must be deterministic.
    """
    return union_by_name(
        select_best_path_parts(messages, paths_per_tree, max_small_tree_size)
    )
