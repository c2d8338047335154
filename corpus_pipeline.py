"""Convert raw documents to training token IDs: quality filtering, near-deduplication, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last return input rows unmodified, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.jaccard import drop_near_duplicates
from shiftledger.llm.quality import QualityRules
from shiftledger.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
    plan_training_mixture,
)
from shiftledger.llm.sentence_pieces import SentencePieceModel
from shiftledger.llm.tables import stored
from shiftledger.llm.text import null_to_empty


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with fixed quality rules and rules learned from labels. Null and empty texts fail as too short."""
    return (
        QualityRules().fit(docs, read_corpus_table(spark, sf_dir, "labels")).keep(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words never match, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero, one or two times according to the training mixture. Null counts as its own source."""
    return plan_training_mixture(docs).take(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as SentencePiece ``ids`` and flag lossless round trips. Null text yields only the EOS token."""
    encoded = SentencePieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).round_trip(docs)
    lossless = (F.col("decoded") == null_to_empty("text")).alias("lossless")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        lossless,
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
