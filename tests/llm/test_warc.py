"""Tests for WARC I/O and derived records. All sites are fictitious, and any archive corruption is intentional."""

import base64
import gzip
import hashlib
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftledger.functions.text import base_name
from shiftledger.llm import queries
from shiftledger.llm.warc import (
    read_archives,
    build_response_records,
    split_archives,
    write_archives,
)
from shiftledger.llm.warc_derivatives import derive_records
from tests.building import row_multiset, save_files, table
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

PAGE_HTML = """<!DOCTYPE html><title>Caf&eacute;
 menu</title><style>p {}</style><script>var a = "<a href='/hidden'>x</p>";</script><!-- <p>no</p> -->
<p title="a > b">Th<b>é</b>   &amp; 1 < 2<br>two
words<ul><li><A class=x HREF='/a?b=1&amp;c=2'>first</a><li><a data-href="no" href=//other.example>second</a></ul>"""
PAGE_TEXT = "Café menu\nThé & 1 < 2\ntwo words\nfirst\nsecond"


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def build_warc_record(record_id, block, *headers, kind="response"):
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def split_test_archives(spark, **files):
    return split_archives(table(spark, files.items(), "path string, content binary"))


def index_derived_records(records):
    rows = [
        (dict(row.headers), bytes(row.block))
        for row in derive_records(records).collect()
    ]
    return {
        (headers["WARC-Refers-To"], headers["WARC-Type"]): (headers, block)
        for headers, block in rows
    }


def contents(records):
    return Counter((tuple(row.headers), bytes(row.block)) for row in records.collect())


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    block = build_http_response(
        PAGE_HTML.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    digest_headers = [
        f"WARC-Block-Digest: {digest(b'other')}",
        f"WARC-Payload-Digest: {digest(PAGE_HTML.encode())}",
    ]
    fetch_headers = [
        "WARC-Target-URI: http://site.example/",
        "WARC-Date: 2024-01-02T03:04:05Z",
        "X-Note: folded\r\n\tvalue",
    ]
    derived = index_derived_records(
        add_conflicting_columns(
            split_test_archives(
                spark,
                one=build_warc_record(
                    "<urn:x:1>", block, *digest_headers, *fetch_headers
                ),
            ),
            "text",
            "origin",
        )
    )
    for headers, content in derived.values():
        assert (
            headers["WARC-Target-URI"] == "http://site.example/"
            and headers["WARC-Date"] == "2024-01-02T03:04:05Z"
        )
        assert headers["WARC-Refers-To-Payload-Digest"] == digest(PAGE_HTML.encode())
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            digest(content),
            str(len(content)),
        )
    assert (
        len(
            {
                uuid.UUID(headers["WARC-Record-ID"].strip("<>"))
                for headers, _ in derived.values()
            }
        )
        == 2
    )
    assert derived["<urn:x:1>", "conversion"][1].decode() == PAGE_TEXT
    metadata = json.loads(derived["<urn:x:1>", "metadata"][1])
    assert (metadata["title"], metadata["links"]) == (
        "Café menu",
        ["/a?b=1&c=2", "//other.example"],
    )
    assert metadata["block_digest"] == digest(block)
    assert not metadata["block_digest_ok"] and metadata["payload_digest_ok"]
    assert {"name": "X-Note", "value": "folded value"} in metadata["warc_headers"]
    assert [field["value"] for field in metadata["http_headers"]] == [
        "text/html",
        "a",
        "b",
    ]


def test_handles_encoded_and_malformed_http_payloads(spark):
    gzipped = gzip.compress(PAGE_HTML.encode("latin-1"))
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    latin1_header = "Content-Type: text/html; charset=ISO-8859-1"
    cases = {
        "packed": (
            build_http_response(
                chunked,
                latin1_header,
                "Content-Encoding: gzip",
                "Transfer-Encoding: chunked",
            ),
            PAGE_TEXT,
        ),
        "meta": (build_http_response(b"<meta charset='windows-1252'>\x80"), "€"),
        "plain": (
            build_http_response(
                b"a <b>\n\xff", "Content-Type: text/plain; charset=unheard-of"
            ),
            "a <b>\n\ufffd",
        ),
        "empty": (build_http_response(b""), ""),
        "unclosed": (build_http_response(b"seen" + b"<a <script " * 100_000), "seen"),
        "image": (build_http_response(b"\x89PNG", "Content-Type: image/png"), None),
        "cut off": (build_http_response(gzipped[:30], "Content-Encoding: gzip"), None),
        "no http": (b"", None),
    }
    content = b"".join(
        build_warc_record(name, block) for name, (block, _) in cases.items()
    ) + build_warc_record("ask", b"", kind="request")
    derived = index_derived_records(split_test_archives(spark, all=content))
    assert {
        name for name, record_type in derived if record_type == "metadata"
    } == cases.keys()
    texts = {
        name: block.decode()
        for (name, record_type), (_, block) in derived.items()
        if record_type == "conversion"
    }
    assert texts == {
        name: text for name, (_, text) in cases.items() if text is not None
    }
    assert {
        name for name in cases if "problem" in json.loads(derived[name, "metadata"][1])
    } == {"cut off", "no http"}


def test_reports_corruption_after_preceding_valid_records(spark):
    valid_record = build_warc_record("outer", build_warc_record("inner", b"\xff\x00"))
    files = {
        "members": gzip.compress(valid_record) * 2,
        "short": valid_record + valid_record[:-20],
        "junk": valid_record + b"junk",
        "no_length": b"WARC/1.0\r\n\r\n",
        "cut_gzip": gzip.compress(valid_record) + gzip.compress(valid_record)[:25],
        "empty": b"",
        "null": None,
    }
    actual = row_multiset(
        split_test_archives(spark, **files).withColumn("whole", F.isnull("problem")),
        "archive",
        "record_no",
        "whole",
    )
    corrupt_archive_rows = [
        (name, record_no, record_no == 1)
        for name in ("short", "junk", "cut_gzip")
        for record_no in (1, 2)
    ]
    assert actual == Counter(
        [
            ("members", 1, True),
            ("members", 2, True),
            ("no_length", 1, False),
            *corrupt_archive_rows,
        ]
    )


@pytest.mark.parametrize("compressed", [True, False])
def test_write_read_round_trip_preserves_records(
    spark, tiny_tables, tmp_path, compressed
):
    edge_case_rows = [
        (None, "http://a.example/\r\nForged: header", text)
        for text in [*EDGE_CASE_TEXTS * 2, "<p>long" * 500_000]
    ]
    pages = queries.read_corpus_table(spark, tiny_tables, "pages")
    pages = pages.union(
        table(spark, [*edge_case_rows, (1, None, "\r\n\r\nWARC/1.1\r\n")], pages.schema)
    )
    responses = build_response_records(
        add_conflicting_columns(pages, "block", "payload"),
        F.lit("2024-01-02T03:04:05Z"),
    )
    binary_records = split_test_archives(
        spark, binary=build_warc_record("bytes", bytes(range(256)))
    ).select("headers", "block")
    records = responses.union(derive_records(responses)).union(binary_records)
    write_archives(records, str(tmp_path / "crawl"), compressed)
    actual = contents(read_archives(spark, str(tmp_path / "crawl")))
    assert actual == contents(records) and actual.total() == 3 * pages.count() + 1


def test_streams_archives_exceeding_binary_file_max_length(spark, configure, tmp_path):
    blocks = [b"%d " % i * 20_000 for i in range(100)]
    records = [
        build_warc_record(f"<urn:x:{i}>", block) for i, block in enumerate(blocks)
    ]
    gzip_members = b"".join(map(gzip.compress, records))
    files = {
        "plain.warc": b"".join(records),
        "é 100%+.warc.gz": gzip_members,
        "misnamed.warc": gzip_members,
    }
    directory = save_files(
        tmp_path, {f"a b/{name}": content for name, content in files.items()}
    )
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    actual = read_archives(spark, directory).select(
        base_name("archive"), "record_no", F.sha1("block"), "problem"
    )
    digests = [hashlib.sha1(block).hexdigest() for block in blocks]
    assert row_multiset(actual) == Counter(
        (name, *indexed_digest, None)
        for name in files
        for indexed_digest in enumerate(digests, 1)
    )


def test_reads_same_records_from_local_and_hadoop_only_filesystems(spark, tmp_path):
    valid_record = build_warc_record("outer", build_warc_record("inner", b"\xff\x00"))
    gzipped = gzip.compress(valid_record)
    files = {
        "whole": valid_record * 2,
        "short": valid_record + valid_record[:-20],
        "cut.gz": gzipped + gzipped[:25],
        "empty": b"",
    }
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./crawl", tmp_path.as_uri()
    )
    expected = sorted(split_test_archives(spark, **files).collect())
    assert len(expected) == 6
    for directory in (save_files(tmp_path, files), "viewfs://crawls/crawl"):
        assert (
            sorted(
                read_archives(spark, directory)
                .withColumn("archive", base_name("archive"))
                .collect()
            )
            == expected
        )


def test_handles_null_records_and_empty_input(spark, tmp_path):
    schema = split_test_archives(spark).select("headers", "block").schema
    null_records = table(
        spark, [(None, b"x"), ([("WARC-Type", "response")], None)], schema
    )
    write_archives(null_records, str(tmp_path / "crawl"))
    assert (
        derive_records(null_records).isEmpty()
        and derive_records(read_archives(spark, str(tmp_path / "crawl"))).isEmpty()
    )
