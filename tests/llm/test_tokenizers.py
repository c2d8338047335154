"""Tests for SentencePiece token IDs and byte-level BPE token counts against the reference libraries."""

import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftledger.errors import InputError
from shiftledger.llm import queries
from shiftledger.llm.merge_agenda import NO_ID, BpeMerger
from shiftledger.llm.sentence_pieces import SentencePieceModel
from shiftledger.llm.token_counts import BytePairTokenizer, count_tokens
from tests.building import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sha256,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def piece_file():
    return str(queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def byte_pair_file():
    return str(queries.resolve_tokenizer_path(queries.BPE_TOKENIZER_FILE))


def edge_case_texts():
    rng = random.Random(2)
    fragments = [
        " ",
        "   ",
        "\n",
        "\r",
        "\t",
        "\u00a0",
        "\x1c",
        "\x85",
        "▁",
        "the",
        "ing",
        "'s",
        "'",
        "7",
        "²",
        ");",
        "é",
    ]
    fragments += [
        "語",
        "\U0001fae8",
        "\U0001e4d0",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<0x41>",
        "<unk>",
        "\ufffd",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(800)
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        " " * 101,
        "ab" * 30_000,
        generate_text(1, 60_000),
    ]


@given(
    st.lists(
        st.text("abc?", min_size=1, max_size=12)
        | st.text("abc", min_size=60, max_size=80),
        min_size=1,
    ),
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 3)),
)
@settings(deadline=None)
def test_bpe_merger_matches_brute_force_reference(words, merge_ranks):
    expected = []
    for symbols in map(list, words):
        while pairs := [
            (merge_ranks[a + b], i)
            for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if a + b in merge_ranks
        ]:
            position = min(pairs)[1]
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        expected += [symbol for symbol in symbols if symbol != "?"]
    vocab = [*"abc", *merge_ranks]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(vocab)}
    merger = BpeMerger(
        piece_to_id, -np.array([merge_ranks.get(piece, 0) for piece in vocab])
    )
    char_ids = np.array([piece_to_id.get(char, NO_ID) for char in "".join(words)])
    merged_ids = merger.merge(char_ids, np.array([len(word) for word in words]))
    assert [vocab[token_id] for token_id in merged_ids if token_id != NO_ID] == expected


def test_sentencepiece_round_trip_matches_reference(spark, piece_file):
    texts = edge_case_texts()
    reference = SentencePieceProcessor(model_file=piece_file)
    model = SentencePieceModel.load(piece_file)
    encoded = [reference.encode(text or "", add_eos=True) for text in texts]
    expected = {
        doc_id: (ids, reference.decode(ids)) for doc_id, ids in enumerate(encoded)
    }
    docs = add_conflicting_columns(
        make_documents(spark, texts), "ids", "Decoded", "record"
    )
    assert collect_by_id(model.round_trip(docs), "ids", "decoded") == expected
    assert collect_by_id(model.decode(model.encode(docs)), "ids", "decoded") == expected


def test_handles_bos_eos_ids_and_null_arrays(spark, piece_file):
    model = SentencePieceModel.load(piece_file, add_begin=True, add_end=False)
    assert collect_by_id(model.encode(make_documents(spark, [None, "the"])), "ids") == {
        0: [1],
        1: [1, 272],
    }
    encoded = table(
        spark, [(1, None), (2, []), (3, [None, 272, 2])], "doc_id long, ids array<int>"
    )
    assert collect_by_id(model.decode(encoded), "decoded") == {1: "", 2: "", 3: "the"}
    assert model.round_trip(make_documents(spark, [])).isEmpty()


def test_encode_raises_when_ids_differ_from_reference(spark, piece_file, monkeypatch):
    monkeypatch.setattr(BpeMerger, "merge", lambda self, char_ids, lengths: char_ids)
    with pytest.raises(PythonException, match="encodes a text differently"):
        SentencePieceModel.load(piece_file).encode(
            make_documents(spark, ["the"])
        ).collect()


@pytest.mark.parametrize("broadcast_pre_tokens", [0, 200, 500_000])
def test_token_counts_match_reference(spark, byte_pair_file, broadcast_pre_tokens):
    texts = edge_case_texts()
    reference = Tokenizer.from_file(byte_pair_file)
    docs = add_conflicting_columns(
        make_documents(spark, texts), "key", "pre_token", "n_tokens"
    )
    counts = count_tokens(
        docs,
        BytePairTokenizer.load(byte_pair_file),
        broadcast_pre_tokens=broadcast_pre_tokens,
    )
    assert collect_by_id(counts, "n_bytes", "n_tokens") == {
        doc_id: (len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in enumerate(texts)
    }


def test_token_counts_match_reference_across_unicode_ranges(spark, byte_pair_file):
    code_points = [
        *range(0x3100),
        *range(0xA000, 0xD800, 5),
        *range(0xF900, 0x20000, 7),
        sys.maxunicode,
    ]
    texts = [f"a{char}'s  {char}1\n\n{char}" for char in map(chr, code_points)]
    reference = Tokenizer.from_file(byte_pair_file)
    counts = count_tokens(
        make_documents(spark, texts), BytePairTokenizer.load(byte_pair_file)
    )
    assert collect_by_id(counts, "n_tokens") == {
        doc_id: len(reference.encode(text)) for doc_id, text in enumerate(texts)
    }


def test_token_counts_are_summed_by_key(spark, byte_pair_file):
    tokenizer = BytePairTokenizer.load(byte_pair_file)
    docs = table(
        spark,
        [("a", "one two"), ("a", "one two"), (None, "one"), (None, None)],
        "source string, text string",
    )
    assert collect_by_id(
        count_tokens(docs, tokenizer, by="source"), "n_tokens", key="source"
    ) == {"a": 4, None: 1}
    assert count_tokens(make_documents(spark, []), tokenizer).isEmpty()


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        BytePairTokenizer.load(queries.resolve_tokenizer_path("word_bpe_49k.json"))


def test_tokenizer_queries_match_reference(
    spark, tiny_tables, piece_file, byte_pair_file
):
    texts = collect_by_id(
        queries.read_corpus_table(spark, tiny_tables, "documents"), "text"
    )
    sp_reference = SentencePieceProcessor(model_file=piece_file)
    bpe_reference = Tokenizer.from_file(byte_pair_file)
    encoded = {
        doc_id: sp_reference.encode(text, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(
        queries.sentence_piece_digests(spark, tiny_tables),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(sp_reference.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    }
    counts = {doc_id: len(bpe_reference.encode(text)) for doc_id, text in texts.items()}
    assert collect_by_id(
        queries.document_token_counts(spark, tiny_tables), "n_tokens", "over_limit"
    ) == {doc_id: (count, count > 1024) for doc_id, count in counts.items()}
