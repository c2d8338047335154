"""Predefined corpus queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.llm.jaccard import jaccard_join
from shiftledger.llm.licences import scan_licences
from shiftledger.llm.mixing import Mixture, plan_mixture, weight_round_robin
from shiftledger.llm.quality import QualityRules
from shiftledger.llm.sentence_pieces import SentencePieceModel
from shiftledger.llm.token_counts import BytePairTokenizer, count_tokens

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_LENGTH = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def plan_training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with round-robin weights 5, 2 and 1, a budget of 1.5x all words, and at most 2 copies per document."""
    return plan_mixture(docs, weight_round_robin(5, 2, 1), budgets=[1.5], max_repeats=2)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count, at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).classes()


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    model = SentencePieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return model.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = QualityRules().fit(docs, read_corpus_table(spark, data_dir, "labels"))
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.judge(docs).select(
        "doc_id", *statistics, "base_failed", "kept", "rejected_by"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, by full text or notice, and their most restrictive terms."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer = BytePairTokenizer.load(
        resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    )
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture, with its source's size and target."""
    allocations = plan_training_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).allotments()
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
