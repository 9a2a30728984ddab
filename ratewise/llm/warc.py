"""Derivatives of web-archive responses: linked metadata and plain-text records.

Each response gives a ``metadata`` record (title, language, links and the source's HTTP
headers) and a ``conversion`` record (the visible text).  Both name the response they refer
to and keep its address, date and payload digest.  Records are written as WARC files by
Spark's text writer: a record ends with two line breaks, which serve as its separator.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
FIELDS = {
    "warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "source_digest": "WARC-Refers-To-Payload-Digest", "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type", "content_length": "Content-Length",
}
_RECORD = ", ".join(f"{name} {'long' if name == 'content_length' else 'string'}" for name in (*FIELDS, "block"))

# What is never shown; an element left open hides the rest of the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|blockquote|pre)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?]?[a-z][^>]*(?:>|\Z)", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|\Z)", re.S | re.I)
_LANG = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?([\w-]+)", re.I)
# Quoted values of other attributes are skipped whole: they may speak of href.
_LINK = re.compile(r"<a\s(?>\"[^\">]*\"|'[^'>]*'|[^>])*?(?<=[\s\"'])href\s*=\s*(?:\"([^\">]*)\"|'([^'>]*)'|([^\s\"'>][^\s>]*))", re.I)


def _one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def visible_text(page: str) -> str:
    """The page's text, one line for each block of text, without empty lines."""
    shown = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def page_fields(http_headers: str, page: str) -> str:
    """The block of a metadata record: named fields, then the response's own headers."""
    title, language = _TITLE.search(page), _LANG.search(page)
    fields = [("title", _one_line(title[1]) if title else ""), ("language", language[1] if language else "")]
    fields += [("outlink", _one_line("".join(values))) for values in _LINK.findall(page)]
    fields += [("http-header", line) for line in http_headers.splitlines() if line.strip()]
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value)


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response, a ``metadata`` and a ``conversion`` record.

    ``responses`` has string columns ``record_id, target_uri, date, http_headers, payload,
    payload_digest``; others are ignored.  Missing values become empty: the records are
    still made, and their header line is left out.  Record ids follow from the response's
    id, address and date, so a repeated run gives the same records.
    """
    names = ("record_id", "target_uri", "date", "http_headers", "payload", "payload_digest")
    source = responses.select(*[F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) for n in names])

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "content_length" else pa.string()) for n in (*FIELDS, "block")])
        for batch in batches:
            records = []
            for record_id, uri, date, headers, page, digest in zip(*(c.to_pylist() for c in batch.columns)):
                record_id, uri, date, digest = (" ".join(x.split()) for x in (record_id, uri, date, digest))
                for kind, content_type, block in (
                        ("metadata", "application/warc-fields", page_fields(headers, page)),
                        ("conversion", "text/plain; charset=UTF-8", visible_text(page))):
                    raw = block.encode("utf-8", "replace")
                    own_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {record_id} {uri} {date}")
                    sha1 = base64.b32encode(hashlib.sha1(raw).digest()).decode()
                    records.append((kind, f"<urn:uuid:{own_id}>", record_id, uri, date, digest, f"sha1:{sha1}",
                                    content_type, len(raw), block))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*records) if records else [()] * len(schema), schema)], schema=schema)

    return source.mapInArrow(derived, _RECORD)


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as WARC files; an existing ``path`` is refused."""
    headers = [F.when(F.col(c).cast("string") != "", F.concat(F.lit(f"{header}: "), F.col(c), F.lit("\r\n")))
               for c, header in FIELDS.items()]
    record = F.concat(F.lit(VERSION), *[F.coalesce(h, F.lit("")) for h in headers], F.lit("\r\n"), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of files written by :func:`write_warc`, with all columns."""
    # No block has this: text blocks have no carriage return, and metadata lines start with other names.
    start = f"{VERSION}{FIELDS['warc_type']}: "
    record = spark.read.option("lineSep", start).text(path).filter("value != ''")
    split = F.instr("value", "\r\n\r\n")
    parts = record.select(F.concat(F.lit("\r\n" + start.removeprefix(VERSION)), F.left("value", split)).alias("headers"),
                          F.substring("value", split + 4, F.length("value") - split - 7).alias("block"))
    columns = [F.regexp_extract("headers", f"\r\n{header}: ([^\r\n]*)", 1)
               .cast("long" if name == "content_length" else "string").alias(name) for name, header in FIELDS.items()]
    return parts.select(*columns, "block")
