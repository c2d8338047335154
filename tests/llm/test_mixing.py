"""Tests for source mixing against hand-computed targets and a sort-based reference sampler."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm import queries
from shiftledger.llm.mixing import weight_by_name, plan_mixture
from tests.building import row_multiset, table
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    add_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_excess_over_source_cap_is_fully_redistributed(spark):
    sizes = {"B": 10, "a": 60, "～": 200, "\U0001f6eb": 0, None: 230}
    docs = table(
        spark,
        [
            (doc_id, source, "w " * size)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        DOCS_SCHEMA,
    )
    targets = collect_by_id(
        queries.plan_training_mixture(docs).allotments(), "target", key="source"
    )
    assert targets == pytest.approx(
        {"B": 20, "a": 120, "～": 610 / 3, "\U0001f6eb": 0, None: 1220 / 3}
    )


def test_threshold_samples_match_sorted_reference_and_nest_across_budgets(spark):
    rng, budgets = random.Random(1), (0.1, 0.5, 1.7)
    rows = [
        (doc_id, "hot" if doc_id % 5 else "cold", None, rng.randrange(1, 300))
        for doc_id in range(20_000)
    ]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, tokens int")
    mixture = plan_mixture(
        docs,
        weight_by_name({"hot": 3, "cold": 1}),
        budgets,
        max_repeats=3,
        size=F.col("tokens"),
    )
    sorted_rows = mixture.sizes.orderBy("draw").collect()
    previous_copies = Counter()
    for budget in budgets:
        expected = Counter()
        for source, share in (("hot", 0.75), ("cold", 0.25)):
            remaining_tokens = round(budget * share * sum(row[3] for row in rows))
            for row in [row for row in sorted_rows if row.source == source] * 3:
                expected[row.doc_id] += 2 * remaining_tokens >= row.size
                remaining_tokens -= row.size
        assert (
            collect_by_id(mixture.allotments(budget), "copies") == expected
            and previous_copies <= expected
        )
        previous_copies = expected
    with pytest.raises(InputError):
        mixture.allotments(0.3)


def test_edge_case_rows_are_sampled_as_allocated_and_unchanged(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, None, "w " * 200_000),
        (3, "blank", None),
    ]
    rows += [(4, "unnamed", "x"), (5, "negative", "x"), (6, "a", "")]
    docs = add_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "row", "draw", "copies", "size", "budget"
    )
    weights = weight_by_name({"a": 1, None: 1, "blank": 1, "negative": -1, "absent": 1})
    sampled = plan_mixture(docs, weights, budgets=[9], max_repeats=2).take(docs)
    assert sampled.dtypes == docs.dtypes
    assert row_multiset(sampled, "doc_id", "copies") == {
        (1, "clash"): 4,
        (None, "clash"): 2,
        (2, "clash"): 2,
        (6, "clash"): 2,
    }


def test_empty_input_returns_empty_mixture(spark):
    empty_docs = make_documents(spark, [])
    assert queries.plan_training_mixture(empty_docs).take(empty_docs).isEmpty()


def test_source_mix_query_meets_targets_regardless_of_partitioning(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    mix = queries.source_mix(spark, small_tables)
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in collect_by_id(docs, "text").items()
    }
    assert collect_by_id(mix, "size") == sizes
    source_stats = (
        mix.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.max("copies"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2 + 1 and max_copies <= 2
        for _, target, sampled_size, max_size, max_copies in source_stats
    )
    resampled = queries.plan_training_mixture(docs.repartition(5)).take(docs)
    assert row_multiset(resampled, "doc_id") == Counter(
        {(doc_id,): copies for doc_id, copies in collect_by_id(mix, "copies").items()}
    )
