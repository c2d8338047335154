"""Formatting of conversations for training, with a loss mask, using only built-in Spark functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.reply_trees import select_best_path_parts
from shiftledger.llm.text import null_to_empty
from shiftledger.operators.relational import union_by_name


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|``. Already escaped sequences get one more, so escaping is reversible."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, the percent-encoded role, a newline, the escaped text, ``end`` and a newline.

    The loss is computed on the message texts of ``trained_roles``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if self.start == self.end or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in (self.start, self.end)
        ):
            raise InputError(
                "turn markers must differ and read like <|name|>, so that no text can forge one"
            )

    def heading(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), F.url_encode(role), F.lit("\n"))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.split(F.substring_index(turn, self.end, 1), "\n", 2)[index]
                for index in (0, 1)
            )
            return F.struct(
                F.url_decode(role).alias("role"), unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.start)), ""), parse_turn
        )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    paths_per_tree: int = 1,
) -> DataFrame:
    """Format one conversation for each path chosen by :func:`~shiftledger.llm.reply_trees.select_best_paths`.

    Returns ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text, and its ``loss_spans``, each with
    a zero-based ``start`` and a ``length`` in code points. Null roles and texts are treated as empty strings.
    Messages are only ever aggregated per path, and each path becomes one output row.
    """
    return union_by_name(
        _format_paths(part, template)
        for part in select_best_path_parts(messages, paths_per_tree)
    )


def _format_paths(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    path_key = ["conv_id", "branch"]
    turns = messages.select(
        *path_key,
        "path_score",
        "position",
        template.heading(null_to_empty("role")).alias("heading"),
        escape(null_to_empty("text")).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    turn_suffix = f"{template.end}\n"
    turn_length = F.length("heading") + F.length("body") + len(turn_suffix)
    turn_end = F.sum(turn_length).over(
        Window.partitionBy(*path_key).orderBy("position")
    )
    turns = turns.withColumn(
        "start", (turn_end - len(turn_suffix) - F.length("body")).cast("int")
    )
    turn = F.struct(
        "position", F.concat("heading", "body", F.lit(turn_suffix)).alias("text")
    )
    loss_span = F.when(
        F.col("trained"), F.struct("start", F.length("body").alias("length"))
    )
    return turns.groupBy(*path_key).agg(
        F.first("path_score").alias("path_score"),
        F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
