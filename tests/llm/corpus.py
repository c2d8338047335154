"""Test documents and helpers for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "  indented\n\n\nand spaced   ",
    "É é İ ß \u00a0 \u2028 \x85 \x1c",
    "nul\x00inside",
    "\U0001f6eb 飛行機 e\u0301 ▁ ▁▁x",
    "it's 12,345.6 -- they'll've\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in (*names, "dotted.name")})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict indexed by ``key``, which must be unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
