"""Tests for reply trees and chat formatting. All turns are synthetic."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.chat import ChatTemplate, format_reply_trees, extract_masked_texts
from shiftledger.llm.reply_trees import (
    MAX_SMALL_TREE_SIZE,
    select_best_path_parts,
    select_best_paths,
    turns_to_messages,
)
from shiftledger.llm.tables import stored
from tests.building import table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_paths(messages, paths_per_tree, max_small_tree_size):
    paths = {}
    for row in (
        select_best_paths(messages, paths_per_tree, max_small_tree_size)
        .orderBy("position")
        .collect()
    ):
        paths.setdefault((row.conv_id, row.branch), []).append(row.text)
    return paths


@pytest.mark.parametrize("small_tree", [3, MAX_SMALL_TREE_SIZE])
def test_best_paths_match_brute_force_traversal(spark, small_tree):
    rng, rows, expected = random.Random(3), [], {}
    for conv_id, size in enumerate([1, 2, 3, 9, 40, 90]):
        parents = [
            rng.randrange(max(node - 4, 0), node) if node else None
            for node in range(size)
        ]
        scores = [rng.randrange(3) for _ in parents]
        rows += [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -Fraction(sum(scores[node] for node in path), len(path)),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, branch): list(map(str, path))
            for branch, path in enumerate(paths[:3], 1)
        }
    assert (
        compute_expected_paths(table(spark, rows, MESSAGES_SCHEMA), 3, small_tree)
        == expected
    )


@pytest.mark.parametrize("small_tree", [0, MAX_SMALL_TREE_SIZE])
def test_handles_malformed_trees(spark, small_tree):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "better copy", 2.0),
        (1, 2, 1, "assistant", "better copy", 2.0),
        (1, 2, 1, "assistant", "worse copy", 1.0),
        (1, 3, 1, "assistant", "unscored", float("nan")),
        (1, None, 1, "assistant", "no id", 9.0),
        (2, 1, 2, "user", "in a cycle", 1.0),
        (2, 2, 1, "user", "in a cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (None, 1, None, "user", "no tree", 0.0),
    ]
    messages = add_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "ancestor", "position", "place", "branch"
    )
    assert compute_expected_paths(messages, 5, small_tree) == {
        (1, 1): ["orphan", "better copy"],
        (1, 2): ["orphan", "unscored"],
        (None, 1): ["no tree"],
    }


def test_only_small_trees_are_colocated_and_their_texts_are_shuffled_once(
    spark, capsys
):
    replies = [
        ("crowded", node, 0 if node else None, "user", str(node), node)
        for node in range(5_000)
    ]
    schema = MESSAGES_SCHEMA.replace("conv_id long", "conv_id string")
    large_df, small_df = select_best_path_parts(
        table(spark, [*replies, ("quiet", 0, None, "user", "alone", 0)], schema)
    )
    small_df.groupBy("conv_id", "branch").agg(F.collect_list("text")).explain(
        "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput.*\n.*", capsys.readouterr().out)
    assert sum("text#" in exchange for exchange in exchanges) == 1
    assert not any(
        re.search("hashpartitioning.*branch", exchange) for exchange in exchanges
    )
    assert [
        sorted(row.text for row in df.collect()) for df in (large_df, small_df)
    ] == [["0", "4999"], ["alone"]]


def test_large_and_small_trees_reuse_turn_numbering_shuffle(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    turns = stored(table(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA), "turns")
    format_reply_trees(turns_to_messages(turns)).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput.*turn#", capsys.readouterr().out)) == 1


def test_applies_template_and_orders_tied_turns(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "assistant", "b"),
        (1, 0, "user", "<|x"),
        *[(1, 1, "assistant", "é")] * 2,
    ]
    turns = add_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "message_id", "score", "formatted"
    )
    result = format_reply_trees(
        turns_to_messages(turns), ChatTemplate("<|s|>", "<|e|>")
    ).first()
    assert result.formatted == (
        "<|s|>user\n<\\|x<|e|>\n<|s|>assistant\nb<|e|>\n"
        + "<|s|>assistant\né<|e|>\n" * 2
        + "<|s|>\n<|e|>\n"
    )
    assert list(map(tuple, result.loss_spans)) == [(35, 1), (57, 1), (79, 1)]


def test_turns_round_trip_and_cannot_inject_markers(spark):
    rng, template = random.Random(5), ChatTemplate()
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%0A",
        "+",
        template.start,
        template.end,
        "assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", None, "two\nlines", "<|im_start|> 100%"]
    rows = [
        (index // 4, index, rng.choice(roles), text) for index, text in enumerate(texts)
    ]
    formatted_df = format_reply_trees(
        turns_to_messages(table(spark, rows, TURNS_SCHEMA)), template
    )
    parsed_df = formatted_df.withColumn(
        "turns", template.read_turns(F.col("formatted"))
    )
    parsed_df = parsed_df.withColumn(
        "loss", extract_masked_texts(F.col("formatted"), F.col("loss_spans"))
    )
    actual = collect_by_id(parsed_df, "formatted", "turns", "loss", key="conv_id")
    assert actual.keys() == {row[0] for row in rows}
    for conv_id, (text, turns, loss_texts) in actual.items():
        expected = [(row[2] or "", row[3] or "") for row in rows if row[0] == conv_id]
        assert list(map(tuple, turns)) == expected
        assert loss_texts == [
            content for role, content in expected if role == "assistant"
        ]
        assert text.count("<|") == 2 * len(expected)


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(
        turns_to_messages(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(InputError):
        ChatTemplate(start="[INST]")
