"""Tests for SimHash fingerprints against a Python reference, and for block tables against a brute-force search."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from shiftledger.errors import InputError
from shiftledger.llm.simhash import (
    compute_fingerprints,
    find_near_pairs,
    with_neighbours,
)
from tests.building import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    perturb_text,
    add_conflicting_columns,
    split_words,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text):
    bit_sums = [0] * 64
    for word, count in Counter(split_words((text or "").lower())).items():
        word_hash, weight = xxhash.xxh64_intdigest(word.encode(), 42), min(
            count, 2
        ) * min(len(word), 12)
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference_weighted_simhash(spark):
    original = generate_text(1, 400)
    texts = [
        original,
        perturb_text(original, 1, 3),
        generate_text(2, 400),
        "tie die",
        "a A a a b",
        "x" * 50_000,
        generate_text(3, 20_000),
    ]
    texts += EDGE_CASE_TEXTS
    actual = collect_by_id(
        compute_fingerprints(
            add_conflicting_columns(
                make_documents(spark, texts), "words", "key", "fingerprint"
            )
        ),
        "fingerprint",
    )
    assert actual == dict(enumerate(map(simhash, texts)))
    assert (
        hamming_distance(actual[0], actual[1]) < 8
        and hamming_distance(actual[0], actual[2]) > 20
    )


def test_handles_duplicate_rows_and_keys(spark):
    docs = table(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a")], "doc_id long, text string"
    )
    assert row_multiset(compute_fingerprints(docs)) == Counter(
        [(1, simhash("a")), (1, simhash("b")), (None, simhash("a"))]
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "page_size"), [(3, 6, 512), (3, 4, 7), (6, 8, 40), (0, 1, 5)]
)
def test_finds_all_pairs_within_hamming_radius(spark, radius, blocks, page_size):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    values = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    fingerprints = add_conflicting_columns(
        table(spark, [*enumerate(values), (None, None)], FINGERPRINT_SCHEMA),
        "found",
        "n_near",
        "copies",
    )
    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
        if hamming_distance(a, b) <= radius
    ]
    assert row_multiset(
        find_near_pairs(fingerprints, radius, blocks, page_size)
    ) == Counter(expected_pairs)
    neighbour_ids = [
        [
            doc_id
            for doc_id, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        for value in values
    ]
    expected = {
        doc_id: (len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbour_ids)
    } | {None: (None, None)}
    assert (
        collect_by_id(
            with_neighbours(fingerprints, radius, blocks, page_size),
            "n_near",
            "first_near_id",
        )
        == expected
    )


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    fingerprints = compute_fingerprints(make_documents(spark, []))
    assert with_neighbours(fingerprints).isEmpty()
    with pytest.raises(InputError):
        find_near_pairs(fingerprints, radius=4, blocks=4)
