"""What a word is, as column expressions and as hashes inside Python tasks."""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word ends at ASCII white space, which is also where ``bytes.split`` cuts.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words; none if there are fewer words."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for offset in range(1, width):
        windows = windows * _ODD_MULTIPLIER + hashes[offset : offset + count]
    return windows


def is_repeated(values: np.ndarray) -> np.ndarray:
    """For each value, whether it occurs more than once."""
    order = np.argsort(values)
    ordered = values[order]
    twins = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(values), bool)
    repeated[order[1:][twins]] = repeated[order[:-1][twins]] = True
    return repeated
