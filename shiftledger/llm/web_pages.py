"""Parse a stored HTTP response into its status and headers, and the page's title, links and visible text."""

from __future__ import annotations

import html
import io
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column

from shiftledger.llm.batches import map_texts
from shiftledger.llm.warc import HEADERS_TYPE, parse_headers

_RESPONSE_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "http_headers": HEADERS_TYPE,
        "head_length": pa.int32(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "problem": pa.string(),
    }
)
# Guard against decompression bombs: a small malicious gzip payload can exhaust executor memory.
_MAX_DECOMPRESSED_BYTES = 2**28

_STATUS_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_NON_VISIBLE_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TITLE_PATTERN = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_LINK_PATTERN = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_TAG_PATTERN = re.compile(
    r"""<(?:/?([a-z][a-z0-9]*)|[!?])(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+>?""",
    re.IGNORECASE,
)
# The separator that replaces each tag in the extracted text; all other tags are stripped.
_TAG_SEPARATORS = dict.fromkeys(("td", "th"), " ") | dict.fromkeys(
    """address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main
    nav ol option p pre section table title tr ul""".split(),
    "\n",
)


def _unpack_payload(stream: io.BytesIO, headers: dict[str, str]) -> bytes:
    """Return the payload with any chunked transfer encoding and compression decoded."""
    if "chunked" in headers.get("transfer-encoding", ""):
        chunks = []
        while (
            chunk_size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)
        ) > 0:
            chunks.append(stream.read(chunk_size))
            stream.readline()
        stream = io.BytesIO(b"".join(chunks))
    content_encoding = headers.get("content-encoding") or "identity"
    if content_encoding == "identity":
        return stream.read()
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content encoding {content_encoding} is not supported")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    body = decompressor.decompress(stream.read(), _MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("the compressed payload is cut off or unpacks without end")
    return body


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body using the charset declared in Content-Type or else in its first kilobyte, defaulting to UTF-8."""
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:1024].decode("latin-1")
    )
    try:
        return (
            body.decode(charset_match[1] if charset_match else "utf-8", "replace")
            .encode(errors="replace")
            .decode("utf-8-sig")
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")


def _parse_html(markup: str) -> dict:
    markup = _NON_VISIBLE_PATTERN.sub("", markup).replace("\n", " ")
    title_match = _TITLE_PATTERN.search(markup)
    text = html.unescape(
        _TAG_PATTERN.sub(
            lambda tag: _TAG_SEPARATORS.get((tag[1] or "").lower(), ""), markup
        )
    )
    return {
        "title": title_match and " ".join(html.unescape(title_match[1]).split()),
        "links": [
            html.unescape(link.strip("\"'").strip())
            for link in _LINK_PATTERN.findall(markup)
        ],
        "text": "\n".join(
            filter(None, (" ".join(line.split()) for line in text.split("\n")))
        ),
    }


def _parse_response(block: bytes) -> dict:
    stream = io.BytesIO(block)
    status_match = _STATUS_PATTERN.match(stream.readline())
    if not status_match:
        return {"head_length": 0, "problem": "the block is not an HTTP response"}
    header_fields = parse_headers(stream)
    response = {
        "status": int(status_match[1]),
        "http_headers": header_fields,
        "head_length": stream.tell(),
    }
    headers = {name.lower(): value.lower() for name, value in header_fields}
    content_type = headers.get("content-type", "text/html")
    try:
        if content_type.startswith(("text/html", "application/xhtml")):
            return response | _parse_html(
                _decode_body(_unpack_payload(stream, headers), content_type)
            )
        if content_type.startswith("text/plain"):
            return response | {
                "text": _decode_body(_unpack_payload(stream, headers), content_type)
            }
    except (ValueError, OverflowError, zlib.error) as error:
        return response | {"problem": str(error)}
    return response


def parse_response(block: Column) -> Column:
    """Parse a non-null block into a struct. Only HTML and plain text have a ``text``; ``problem`` holds any parse error."""
    return map_texts(_parse_response, block, _RESPONSE_TYPE)
