"""Tests for text metrics against a reference implementation, and for learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import queries
from shiftledger.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from shiftledger.llm.quality import QualityRules
from tests.building import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def figures_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_computes_metrics_and_applies_base_rules(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    over_half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}"
    )
    texts = [
        half_repeated,
        over_half_repeated,
        generate_text(3, 49),
        generate_text(3, 50),
        "a a a a",
        "a b c A b c",
    ]
    texts += [
        "x\n \nx\n \nx \nx\r\n#<>|",
        *EDGE_CASE_TEXTS,
        generate_text(4, 100_000) * 2,
    ]
    verdicts = QualityRules().judge(
        add_conflicting_columns(
            make_documents(spark, texts), "N_WORDS", "kept", "record"
        )
    )
    assert collect_by_id(verdicts, *METRIC_COLUMNS) == dict(
        enumerate(map(figures_of, texts))
    )
    assert collect_by_id(verdicts.where("kept"), "rejected_by") == {0: None, 3: None}


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((9_000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = (features.a > 0.7) & (features.b <= 0.4) | (features.c <= 0.1)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_rules(features[:6_000], noisy_labels[:6_000])
    predictions = np.any([rule.fires(features[6_000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[6_000:]).mean() > 0.99 and len(rules) <= 4


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_learns_no_rules_when_labels_are_independent_of_features(share):
    rng = np.random.default_rng(2)
    features = pd.DataFrame({"varied": rng.random(2_000), "constant": 1.0})
    assert learn_rules(features, pd.Series(rng.random(2_000) < share)) == ()


def test_reports_first_matching_rule(spark):
    rules = (
        Rule((Condition("id", True, 1), Condition("id", False, 2))),
        Rule((Condition("id", True, 0.5),)),
    )
    actual = spark.range(4).withColumn(
        "rule", first_matching_rule(rules, {"id": F.col("id")})
    )
    assert collect_by_id(actual, "rule", key="id") == {
        0: None,
        1: "id > 0.5",
        2: "id > 1 and id <= 2",
        3: "id > 0.5",
    }


def test_learned_rules_generalize_to_held_out_labels(spark, large_tables):
    docs, labels = (
        queries.read_corpus_table(spark, large_tables, name)
        for name in ("documents", "labels")
    )
    rules = QualityRules().fit(docs, labels.where("doc_id % 2 = 0"), max_examples=1_000)
    holdout = (
        rules.judge(docs)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    pass_rates = collect_by_id(
        holdout.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")),
        "share",
        key="quality",
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_handles_edge_case_labels_and_duplicate_rows(spark):
    low_quality_texts = [
        generate_text(seed, 60).replace(" ", " ## ") for seed in range(9)
    ]
    docs = add_conflicting_columns(
        make_documents(
            spark,
            [
                *low_quality_texts,
                *(generate_text(seed, 60) for seed in range(9, 30)),
                None,
            ],
        ),
        "row",
        "kept",
    )
    labels = [(doc_id, int(doc_id >= 9)) for doc_id in range(25)] + [
        (0, 1),
        (None, 0),
        (26, None),
        (99, 0),
    ]
    duplicated_docs = docs.union(docs)
    filtered = (
        QualityRules()
        .fit(duplicated_docs, table(spark, labels, LABELS_SCHEMA))
        .keep(duplicated_docs)
    )
    assert filtered.columns == docs.columns
    assert row_multiset(filtered, "doc_id", "kept") == {
        (doc_id, "clash"): 2 for doc_id in range(9, 30)
    }


def test_falls_back_to_base_rules_without_labels_or_documents(spark):
    assert (
        QualityRules().fit(
            make_documents(spark, [generate_text(1, 60)]),
            table(spark, [], LABELS_SCHEMA),
        )
        == QualityRules()
    )
    empty_docs = make_documents(spark, [])
    assert (
        QualityRules()
        .fit(empty_docs, table(spark, [(1, 0)], LABELS_SCHEMA))
        .judge(empty_docs)
        .isEmpty()
    )


def test_quality_verdicts_query_matches_reference_metrics(spark, tiny_tables):
    texts = collect_by_id(
        queries.read_corpus_table(spark, tiny_tables, "documents"), "text"
    )
    expected = {doc_id: figures_of(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(queries.quality_verdicts(spark, tiny_tables), *METRIC_COLUMNS)
        == expected
    )
