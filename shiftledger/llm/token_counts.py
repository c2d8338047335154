"""Count the tokens of a byte-level BPE tokenizer without materializing token ids.

These tokenizers first split text into pre-tokens, and merges never cross a pre-token boundary. Each distinct
pre-token in the corpus is therefore encoded once, and a document's token count is a frequency-weighted sum.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftledger.errors import InputError
from shiftledger.llm.batches import map_in_batches, map_texts
from shiftledger.llm.tables import stored
from shiftledger.llm.text import null_to_empty

# Byte-level pre-tokenization: contractions, letters, numbers, other symbols and whitespace.
_PRE_TOKEN_PATTERN = regex.compile(
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fallback that splits only on whitespace, so it does not depend on which characters are classified as letters.
_WHITESPACE_SPLIT_PATTERN = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-\u036f]")
_FREQUENCIES_TYPE = pa.map_(pa.string(), pa.int32())
_MAX_BROADCAST_PRE_TOKEN_BYTES = 32


@dataclass(frozen=True)
class BytePairTokenizer:
    """A serialized ``tokenizers`` definition sent to executors, and the special strings it encodes as single tokens."""

    definition: str
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, path: str | Path) -> BytePairTokenizer:
        """Load a tokenizer ``.json`` file. Raise ``InputError`` unless it uses plain byte-level pre-tokenization."""
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_boundary_options = any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if (
            not is_byte_level
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or has_boundary_options
        ):
            raise InputError(f"{path} is not a plain byte-level tokenizer")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(json.dumps(config), tuple(longest_first))

    def _tally(self, text: str) -> list[tuple[str, int]]:
        """Count the pre-tokens in a text. Libraries support different Unicode versions, so text with an unassigned
        code point is split only on whitespace, and the tokenizer applies the remaining splits when counting pieces.
        """
        has_unassigned_char = any(
            unicodedata.category(char) == "Cn"
            for char in set(_NON_LATIN_PATTERN.findall(text))
        )
        special_pattern = "|".join(
            regex.escape(special) for special in self.special_strings if special in text
        )
        segments = (
            regex.split(f"({special_pattern})", text) if special_pattern else [text]
        )
        counts = Counter(segments[1::2])
        for segment in segments[::2]:
            counts.update(
                (
                    _WHITESPACE_SPLIT_PATTERN
                    if has_unassigned_char
                    else _PRE_TOKEN_PATTERN
                ).findall(segment, concurrent=False)
            )
        return list(counts.items())

    def frequencies(self, text: Column | str) -> Column:
        """Return a map from each pre-token and special string in a text to its frequency."""
        return map_texts(self._tally, null_to_empty(text), _FREQUENCIES_TYPE)

    def piece_count(self, pre_token: Column) -> Column:
        def create_batch_counter():
            tokenizer = Tokenizer.from_str(self.definition)
            return lambda batch: [
                len(tokenizer.encode(text, add_special_tokens=False)) for text in batch
            ]

        return map_in_batches(create_batch_counter, pre_token, pa.int64())


def count_pre_token_pieces(
    docs_df: DataFrame, tokenizer: BytePairTokenizer
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and its encoded length, ``n_pieces``."""
    pre_tokens_df = docs_df.select(
        F.explode(tokenizer.frequencies("text")).alias("pre_token", "frequency")
    )
    vocabulary_df = pre_tokens_df.groupBy("pre_token").agg(
        F.sum("frequency").alias("occurrences")
    )
    return vocabulary_df.withColumn(
        "n_pieces", tokenizer.piece_count(F.col("pre_token"))
    )


def _get_most_frequent_pre_tokens(vocabulary_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pre-tokens, using a log2 histogram to choose the cutoff."""
    short_df = vocabulary_df.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    short_df = short_df.withColumn("magnitude", F.floor(F.log2("occurrences")))
    for magnitude, bucket_size in sorted(
        short_df.groupBy("magnitude").count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return short_df.filter(F.col("magnitude") > magnitude)
    return short_df


def count_tokens(
    docs_df: DataFrame,
    tokenizer: BytePairTokenizer,
    by: str = "doc_id",
    broadcast_pre_tokens: int = 500_000,
) -> DataFrame:
    """Return the total ``n_bytes`` and ``n_tokens`` of the texts, grouped by the column ``by``.

    No BOS or EOS token is added, and a special string within a text counts as one token. Null and empty texts count
    as 0. Rows with the same key, including null, are summed, so grouping by source gives per-source totals.

    Up to ``broadcast_pre_tokens`` of the most frequent pre-tokens are resolved with a broadcast join, which removes
    hot keys and most rows from the shuffle join that handles the rest. This setting does not affect the result.
    """
    vocabulary_df = stored(count_pre_token_pieces(docs_df, tokenizer), "piece-counts")
    frequent_df = _get_most_frequent_pre_tokens(
        vocabulary_df, broadcast_pre_tokens
    ).select("pre_token", "n_pieces")
    frequencies = F.explode_outer(tokenizer.frequencies("text")).alias(
        "pre_token", "frequency"
    )
    pre_tokens_df = docs_df.select(F.col(by).alias("key"), frequencies).join(
        F.broadcast(frequent_df), "pre_token", "left"
    )
    unmatched_pre_token = F.when(F.col("n_pieces").isNull(), F.col("pre_token")).alias(
        "pre_token"
    )
    partial_sums_df = pre_tokens_df.groupBy("key", unmatched_pre_token).agg(
        F.sum("frequency").alias("frequency"),
        F.expr("sum(bigint(frequency) * octet_length(pre_token))").alias("n_bytes"),
        F.expr("sum(frequency * n_pieces)").alias("n_tokens"),
    )
    partial_sums_df = stored(partial_sums_df, "token-sums")
    remaining_df = partial_sums_df.select("key", "pre_token", "frequency").join(
        vocabulary_df, "pre_token"
    )
    remaining_df = remaining_df.selectExpr(
        "key", "0L AS n_bytes", "frequency * n_pieces AS n_tokens"
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_bytes", "n_tokens")
    ]
    return (
        partial_sums_df.select(*remaining_df.columns)
        .union(remaining_df)
        .groupBy(F.col("key").alias(by))
        .agg(*totals)
    )
