"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm import queries
from shiftledger.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.building import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    perturb_text,
    add_conflicting_columns,
)

CLUSTER_COLUMNS = ("n_shingles", "component_id", "n_links")


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compare_all_pairs(texts, width, threshold):
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    edges = {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= min_similarity * len(shingles[a] | shingles[b])
    }
    roots = {doc_id: doc_id for doc_id in shingles}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return edges, {
        doc_id: (
            len(shingles[doc_id]),
            roots[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingles
    }


def make_edge_case_texts():
    rng = random.Random(1)
    passage = generate_text(1, 70)
    original = generate_text(2, 150)
    edit_chain = [generate_text(3, 100)]
    for step in range(25):
        edit_chain.append(perturb_text(edit_chain[-1], step, 1))
    long_text = generate_text(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[original, original.upper(), original.replace(" ", " \t")] * 4,
        *(perturb_text(original, seed, seed % 7) for seed in range(80)),
        *(f"{passage} {generate_text(seed, seed % 40)}" for seed in range(100, 160)),
        *(" ".join(map(str, range(length))) for length in range(1, 30)),
        *(" ".join(rng.choices("ab", k=12)) for _ in range(30)),
        long_text,
        perturb_text(long_text, 1, 200),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "rows_per_block"),
    [(3, 0.9, 1024), (5, 0.8, 8), (1, 0.4, 32)],
)
def test_pairs_and_clusters_match_brute_force(spark, width, threshold, rows_per_block):
    texts = make_edge_case_texts()
    edges, expected_clusters = compare_all_pairs(
        dict(enumerate(texts)), width, threshold
    )
    join = jaccard_join(make_documents(spark, texts), width, threshold, rows_per_block)
    assert collect_by_id(join.classes(), *CLUSTER_COLUMNS) == expected_clusters
    representatives = collect_by_id(join.membership(), "representative")
    expected_pairs = {
        tuple(sorted((representatives[a], representatives[b])))
        for a, b in edges
        if representatives[a] != representatives[b]
    }
    assert row_multiset(join.pairs(), "left_id", "right_id") == dict.fromkeys(
        expected_pairs, 1
    )


def test_query_on_stored_documents_matches_brute_force(spark, tiny_tables):
    texts = collect_by_id(
        queries.read_corpus_table(spark, tiny_tables, "documents"), "text"
    )
    edges, expected_clusters = compare_all_pairs(texts, 3, 0.9)
    assert (
        edges
        and collect_by_id(
            queries.near_duplicate_classes(spark, tiny_tables), *CLUSTER_COLUMNS
        )
        == expected_clusters
    )


def test_tiles_stay_small_and_exclude_documents_that_only_share_a_passage(spark):
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    near_duplicates = [perturb_text(original, seed, 1) for seed in range(600)]
    shared_passage_texts = [
        f"{generate_text(seed, 30)} {passage}" for seed in range(10, 610)
    ]
    join = jaccard_join(
        make_documents(
            spark, [original] * 600 + near_duplicates + shared_passage_texts
        ),
        rows_per_block=64,
    )
    max_tile_rows, max_doc_id = join.tiles.agg(
        F.max(F.size("left")), F.max(F.array_max("left.doc_id"))
    ).first()
    assert max_tile_rows < 128 and max_doc_id < 1200


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (7, perturb_text(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
        (3, other_text),
        (3, "x"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, "doc_id int, text string"),
        "place",
        "size",
        "text_hash",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df, "doc_id", "place") == {
        (doc_id, "clash"): 1 for doc_id in (None, 3, 5, 8, 9)
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    expected = {doc_id: (0, doc_id, 0) for doc_id in range(len(texts))}
    assert (
        collect_by_id(
            jaccard_join(make_documents(spark, texts)).classes(), *CLUSTER_COLUMNS
        )
        == expected
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(InputError):
        jaccard_join(make_documents(spark, []), threshold=0)
