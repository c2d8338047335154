"""Document quality filtering with interpretable rules: two fixed ones, then a decision list learned from labels."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import map_texts
from shiftledger.llm.decision_list import Rule, first_matching_rule, learn_rules
from shiftledger.llm.tables import with_struct_fields
from shiftledger.llm.text import is_repeated, to_utf8, hash_ngrams, hash_words
from shiftledger.operators.relational import filter_not_null

_REPEAT_WINDOW = 3
# The byte values that each statistic counts. A multi-byte code point is counted once, at its leading byte.
_BYTES_BY_STATISTIC = {
    "word_chars": bytes(
        byte for byte in range(256) if byte >> 6 != 0b10 and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_sentence_marks": b".!?",
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTES_BY_STATISTIC.values()
    ],
    np.int64,
)
STATISTICS = (
    "n_words",
    "n_single_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTES_BY_STATISTIC,
)

# Rules are learned on ratios so that they generalise to texts of any length.
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "single_word_share": ("n_single_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    word_hashes = hash_words(text)
    repeat_starts = np.flatnonzero(
        is_repeated(hash_ngrams(word_hashes, _REPEAT_WINDOW))
    )
    # Repeated n-grams can overlap, so each adds only the words that the previous one does not cover.
    n_repeat_words = np.minimum(
        np.diff(repeat_starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    ).sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(word_hashes),
        (~is_repeated(word_hashes)).sum(),
        n_repeat_words,
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each row's ``text``; all are 0 for a null or empty text.

    ``n_single_words`` counts words that occur exactly once, and ``n_repeat_words`` counts words covered by a
    repeated trigram. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    return with_struct_fields(
        docs,
        map_texts(
            _compute_text_statistics,
            to_utf8("text"),
            pa.struct(dict.fromkeys(STATISTICS, pa.int64())),
        ),
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }


@dataclass(frozen=True)
class QualityRules:
    """Rules that reject a text if it is too short, is too repetitive, or matches a ``learned`` rule."""

    min_words: int = 50
    max_repeat_percent: int = 50
    learned: tuple[Rule, ...] = ()

    def _base_failure(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return F.when(F.col("n_words") < self.min_words, "too short").when(
            is_repetitive, "too repetitive"
        )

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> QualityRules:
        """Learn additional rejection rules from the labelled documents that pass the fixed rules.

        ``labels`` has ``doc_id`` and ``quality``, where 0 is bad. Labels with nulls or no matching document are
        ignored, and a document with several labels uses the lowest. At most ``max_examples`` feature rows, sampled
        by id hash, are collected to the driver for training. With no examples, only the fixed rules apply.
        """
        sample_key = F.xxhash64("doc_id").alias("draw")
        labels = (
            filter_not_null(labels, "doc_id", "quality")
            .groupBy("doc_id")
            .agg((F.min("quality") == 0).alias("bad"))
        )
        labels = (
            labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_key)
            .limit(max_examples)
        )
        examples = with_statistics(
            docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
        )
        examples = examples.where(self._base_failure().isNull()).withColumns(
            _build_feature_columns()
        )
        examples = (
            examples.select(sample_key, *_RATIO_FEATURES, "bad")
            .distinct()
            .orderBy("draw", *_RATIO_FEATURES)
        )
        training_data = examples.limit(max_examples).toArrow().to_pandas()
        return replace(
            self,
            learned=learn_rules(
                training_data[list(_RATIO_FEATURES)], training_data["bad"]
            ),
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

        Rows are evaluated independently, without a shuffle, so duplicate rows get the same result.
        """
        reason = F.coalesce(
            self._base_failure(),
            first_matching_rule(self.learned, _build_feature_columns()),
        )
        result_columns = {
            "base_failed": self._base_failure().isNotNull(),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }
        return with_statistics(docs).withColumns(result_columns)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        return (
            self.judge(docs.select(F.struct("*").alias("row"), "text"))
            .where("kept")
            .select("row.*")
        )
