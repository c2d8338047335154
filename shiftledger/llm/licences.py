"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

Matching ignores case, punctuation, line wrapping, list markers, copyright lines and spelling variants,
similar to the SPDX matching guidelines. Any other difference, even one added word, prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.known_licences import TERMS, get_known_licence_texts
from shiftledger.llm.tables import create_literal_table
from shiftledger.llm.text import null_to_empty
from shiftledger.operators.relational import add_pushdown_barrier, filter_not_null

# Spellings that licences use interchangeably, applied as substring replacements.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "owner": "holder",
    "https:": "http:",
    "&": "and",
}
# The word "copyright" alone does not mark a copyright line, because a wrapped clause may begin with it.
_COPYRIGHT_PATTERN = r"(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4}).*+(?:\W++all rights reserved)?"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z])[.)](?=\h)"
_LINE_PREFIX_PATTERN = rf"(?m)^[^\p{{L}}\p{{N}}©(\v]*+(?:{_COPYRIGHT_PATTERN}|\(?{_LIST_MARKER_PATTERN}(?!\h++\d))"


def _canonicalize_lines(text: Column | str) -> Column:
    """Split a text into normalised lines of only letters and digits, dropping lines that end up empty."""
    normalized = F.regexp_replace(
        F.lower(null_to_empty(text)), _LINE_PREFIX_PATTERN, ""
    )
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        _SPELLING_VARIANTS.items(),
        normalized,
    )
    normalized = F.regexp_replace(
        F.replace(normalized, F.lit(" ")), r"[^\p{L}\p{N}\n]+", ""
    )
    return F.array_remove(F.split(normalized, "\n"), "")


def canonical_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of a text's canonical form."""
    return F.sha2(F.array_join(_canonicalize_lines(text), ""), 256)


def compute_licence_digests(catalogue: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each catalogue entry, dropping those with a null name or empty canonical text."""
    entries = filter_not_null(catalogue, "licence").select(
        "licence", "terms", canonical_digest("text").alias("digest")
    )
    return add_pushdown_barrier(entries, "digest").filter(
        F.col("digest") != F.sha2(F.lit(""), 256)
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full ``text``, and each full line of it, against the digests of known licences.

    ``catalogue`` has ``licence``, ``terms`` and ``text``, and defaults to the common licences and notices. Returns:

    - ``doc_id``, and the ``digest`` of the full text;
    - ``licence``: the licence matching the full text, or null. If several match, the first by name;
    - ``licences``: a sorted array of the full-text and single-line notice matches; empty if there are none;
    - ``terms``: the most restrictive terms among the matches. Values not in ``TERMS`` rank as most restrictive.

    Rows with the same id (including null) and canonical text are deduplicated. A null or empty text matches
    nothing. Only digests are shuffled.
    """
    if catalogue is None:
        catalogue = create_literal_table(
            docs.sparkSession,
            get_known_licence_texts(),
            "licence string, terms string, text string",
        )
    canonical_docs = add_pushdown_barrier(
        docs.select("doc_id", _canonicalize_lines("text").alias("lines")), "lines"
    )
    canonical_docs = add_pushdown_barrier(
        canonical_docs.withColumn("whole", F.sha2(F.array_join("lines", ""), 256)),
        "whole",
    )
    digests = F.array_union(
        F.array("whole"), F.transform("lines", lambda line: F.sha2(line, 256))
    )
    candidates = canonical_docs.select(
        "doc_id", "whole", F.explode(digests).alias("digest")
    )
    is_full_text = F.col("digest") == F.col("whole")
    is_match = F.col("licence").isNotNull()
    matches = candidates.join(
        compute_licence_digests(catalogue), "digest", "left"
    ).filter(is_full_text | is_match)
    permissiveness = F.array_position(F.lit(list(reversed(TERMS))), F.col("terms"))
    return matches.groupBy("doc_id", F.col("whole").alias("digest")).agg(
        F.get(
            F.sort_array(F.collect_set(F.when(is_full_text, F.col("licence")))), 0
        ).alias("licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.min(F.when(F.col("terms").isNotNull(), F.struct(permissiveness, "terms")))[
            "terms"
        ].alias("terms"),
    )
