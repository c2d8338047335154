"""Read and write WARC archives (ISO 28500) as DataFrames with a ``headers`` array and a binary ``block`` per record."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shiftledger.llm.text import null_to_empty, to_utf8
from shiftledger.operators.relational import add_pushdown_barrier, filter_not_null
from shiftledger.storage.files import is_worker_accessible, resolve_worker_filesystem

HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "headers": HEADERS_TYPE,
        "block": pa.binary(),
        "problem": pa.string(),
    }
)
_RECORD_END = "\r\n\r\n"
_BYTES_PER_READ = 2**20
_BYTES_PER_BATCH = 2**21
_MAX_BLOCK_BYTES = 2**31 - 1


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of a header, matching its name case-insensitively, or null if it is absent."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def sha1_digest(data: Column | str) -> Column:
    """Return the SHA-1 digest in WARC format: ``sha1:`` followed by 32 Base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    base32hex = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    base32 = F.translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return F.concat(F.lit("sha1:"), base32)


def build_header_array(fields: Mapping[str, Column]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias("name"), value.alias("value"))
            for name, value in fields.items()
        ]
    )


def finalize_records(drafts_df: DataFrame) -> DataFrame:
    """Add the record id and the digest and length of the ``block`` to the ``headers`` of new records.

    Null-valued headers are dropped, and line breaks in values are replaced with a space. The id is a deterministic
    hash of the headers and the digest, so a retried task writes identical records.
    """
    non_null_headers = F.filter("headers", lambda field: field["value"].isNotNull())
    sanitized_headers = F.transform(
        non_null_headers,
        lambda field: field.withField(
            "value", F.regexp_replace(field.value, r"[\r\n]+", " ")
        ),
    )
    content_headers = {
        "WARC-Block-Digest": sha1_digest("block"),
        "Content-Length": F.length("block").cast("string"),
    }
    records_df = add_pushdown_barrier(drafts_df, "block").withColumn(
        "headers", F.concat(sanitized_headers, build_header_array(content_headers))
    )
    uuid = F.regexp_replace(
        F.md5(F.to_json("headers")),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-3$3-8$4-$5",
    )
    id_header = build_header_array(
        {"WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))}
    )
    return add_pushdown_barrier(records_df, "headers").select(
        F.concat(id_header, "headers").alias("headers"), "block"
    )


def build_response_records(pages_df: DataFrame, fetched_at: Column) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to WARC response records.

    ``fetched_at`` is an ISO 8601 string. Null HTML is treated as empty.
    """
    payloads_df = pages_df.select(
        "page_id", "url", to_utf8("html").alias("payload"), fetched_at.alias("date")
    )
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    warc_headers = {
        "WARC-Type": F.lit("response"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": sha1_digest("payload"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    block = F.concat(
        to_utf8(F.format_string(http_head_template, F.length("payload"))), "payload"
    )
    return finalize_records(
        payloads_df.select(
            build_header_array(warc_headers).alias("headers"), block.alias("block")
        )
    )


def write_archives(
    records_df: DataFrame, output_dir: str, compressed: bool = True
) -> None:
    """Write records to a new directory as one archive per task, either uncompressed or gzipped at the file level.

    Uses Spark's text writer, which leaves the bytes unchanged. On any filesystem, a file is committed only when its
    task succeeds, and is named ``part-*.txt`` or ``part-*.txt.gz``. Rows with null headers or a null block are skipped.
    """
    header_lines = F.transform(
        "headers",
        lambda field: F.concat(
            field["name"], F.lit(": "), field["value"], F.lit("\r\n")
        ),
    )
    record_header = F.concat(
        F.lit("WARC/1.1\r\n"), F.array_join(header_lines, ""), F.lit("\r\n")
    )
    serialized_df = filter_not_null(records_df, "headers", "block").select(
        F.concat(record_header.cast("binary"), "block").cast("string")
    )
    serialized_df.write.text(
        output_dir, compression="gzip" if compressed else "none", lineSep=_RECORD_END
    )


def parse_headers(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse (name, value) pairs up to the first blank line. An indented line continues the previous value."""
    fields: list[tuple[str, str]] = []
    for line in takewhile(bytes.strip, lines):
        text = line.decode(errors="replace")
        if fields and text[0] in " \t":
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text.strip()}")
        else:
            name, _, value = text.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records framed by Content-Length, so blocks may hold any bytes. On corruption, yield a ``problem`` and stop."""
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
            headers = parse_headers(stream)
            content_length = next(
                (value for name, value in headers if name.lower() == "content-length"),
                "",
            )
            if not content_length.isdecimal() or int(content_length) > _MAX_BLOCK_BYTES:
                raise ValueError("a record has no usable Content-Length")
            block = stream.read(int(content_length))
            if len(block) < int(content_length):
                raise ValueError("the archive ends inside a record")
            yield {"headers": headers, "block": block}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}


def _iter_record_batches(
    archives: Iterable[tuple[str, pa.NativeFile]],
) -> Iterator[pa.RecordBatch]:
    """Lazily read open archives into Arrow record batches, closing each archive once it is consumed."""
    rows, batch_bytes = [], 0
    for path, source in archives:
        with io.BufferedReader(source, _BYTES_PER_READ) as reader:
            stream = (
                gzip.GzipFile(fileobj=reader)
                if reader.peek(2).startswith(b"\x1f\x8b")
                else reader
            )
            for record_no, record in enumerate(_read_records(stream), 1):
                rows.append({"archive": path, "record_no": record_no, **record})
                batch_bytes += len(record.get("block", b"")) + sum(
                    len(value) for _, value in record.get("headers", ())
                )
                if batch_bytes > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    )
    return _iter_record_batches(
        (path, pa.BufferReader(content.as_buffer())) for path, content in files
    )


def _open_archive(qualified_path: str) -> pa.NativeFile:
    filesystem, path = resolve_worker_filesystem(qualified_path)
    return filesystem.open_input_stream(path, compression=None)


def _stream_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _iter_record_batches(
        (path, _open_archive(path))
        for batch in batches
        for path in batch["path"].to_pylist()
    )


def split_archives(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives (``path``, ``content``) into records, with their ``archive`` and ``record_no``.

    A corrupt archive yields its records up to the corruption, then a row with a ``problem`` instead of a record. Null
    and empty files yield no rows. Each task holds its raw files in memory and decompresses them incrementally.
    """
    files = filter_not_null(files, "content").select(
        null_to_empty("path").alias("path"), "content"
    )
    return files.mapInArrow(_split_archives, from_arrow_schema(_RECORD_SCHEMA))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read all archives in a directory, with the same output as :func:`split_archives`.

    Spark lists the files and partitions them by size. Tasks stream the files, so memory usage depends on the largest
    record rather than the archive size. If Python workers cannot access the filesystem, Spark falls back to loading
    each file whole, which takes several times its size in memory and limits files to 2 GB.
    """
    files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    paths_df = files_df.select("path")
    if (first_row := paths_df.first()) and not is_worker_accessible(first_row.path):
        return split_archives(files_df)
    return paths_df.mapInArrow(_stream_archives, from_arrow_schema(_RECORD_SCHEMA))
