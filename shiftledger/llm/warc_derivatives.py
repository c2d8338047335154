"""Derive metadata (WAT) and plain-text (WET) records from a crawl's WARC response records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.tables import with_struct_fields
from shiftledger.llm.warc import (
    header,
    build_header_array,
    finalize_records,
    sha1_digest,
)
from shiftledger.llm.web_pages import parse_response
from shiftledger.operators.relational import add_pushdown_barrier, filter_not_null

# These headers describe the fetch rather than the stored bytes, so they also apply to derived records.
_INHERITED_HEADERS = ("WARC-Date", "WARC-Target-URI", "WARC-Page-ID", "WARC-Truncated")


def _digest_matches(declared: Column, computed: Column) -> Column:
    """Check a declared digest against the computed one. Return null if it is missing or not Base32 SHA-1."""
    return F.when(
        declared.rlike("^(?i)sha1:[A-Z2-7]{32}$"),
        F.upper(declared) == F.upper(computed),
    )


def _build_metadata_block() -> Column:
    """Build the JSON block of a metadata record."""
    return F.to_json(
        F.struct(
            F.col("headers").alias("warc_headers"),
            "block_digest",
            _digest_matches(header("WARC-Block-Digest"), F.col("block_digest")).alias(
                "block_digest_ok"
            ),
            "payload_digest",
            _digest_matches(
                header("WARC-Payload-Digest"), F.col("payload_digest")
            ).alias("payload_digest_ok"),
            "payload_length",
            "status",
            "http_headers",
            "title",
            "links",
            "problem",
        )
    )


def _build_draft_record(record_type: str, content_type: str, content: Column) -> Column:
    type_headers = build_header_array(
        {"WARC-Type": F.lit(record_type), "Content-Type": F.lit(content_type)}
    )
    return F.struct(
        F.concat(type_headers, "origin").alias("headers"),
        content.cast("binary").alias("block"),
    )


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record for every response, and a ``conversion`` record for every text response.

    Both reference the response in ``WARC-Refers-To`` and carry its date, URL and payload digest. The metadata
    block is JSON with all of the response's WARC and HTTP headers, its digests and their validation results,
    and the page title and links. The conversion block is the visible text in UTF-8, one line per paragraph.

    Other record types and rows with null headers or a null block are skipped. A response that cannot be decoded
    yields only a metadata record, with ``problem`` set. An empty page yields an empty conversion record. Rows are
    processed independently, without a shuffle, so duplicate responses yield duplicate records.
    """
    responses_df = filter_not_null(
        records_df.select("headers", "block"), "block"
    ).filter(F.lower(header("WARC-Type")) == "response")
    responses_df = with_struct_fields(responses_df, parse_response(F.col("block")))
    payload = F.expr("substring(block, head_length + 1)")
    digest_cols = {
        "block_digest": sha1_digest("block"),
        "payload_digest": sha1_digest(payload),
    }
    responses_df = responses_df.withColumns(
        digest_cols | {"payload_length": F.length("block") - F.col("head_length")}
    )
    origin_headers = {name: header(name) for name in _INHERITED_HEADERS} | {
        "WARC-Refers-To": header("WARC-Record-ID"),
        "WARC-Refers-To-Payload-Digest": F.coalesce(
            header("WARC-Payload-Digest"), "payload_digest"
        ),
    }
    responses_df = add_pushdown_barrier(
        responses_df.drop("block"), *digest_cols
    ).withColumn("origin", build_header_array(origin_headers))
    draft_records = F.array(
        _build_draft_record("metadata", "application/json", _build_metadata_block()),
        _build_draft_record("conversion", "text/plain; charset=utf-8", F.col("text")),
    )
    return finalize_records(
        filter_not_null(responses_df.select(F.inline(draft_records)), "block")
    )
