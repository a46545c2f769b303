"""Build and parse WARC 1.1 records as binary columns.

A record consists of a *header*, a payload and two CRLFs. Here the header means everything before the payload:
the WARC fields and, for an HTTP message, its status line and headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    instr,
    least,
    length,
    lit,
    lower,
    nullif,
    position,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substr,
    substring_index,
    when,
)

BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_response_records(
    pages: DataFrame,
    captured_at: str = UNKNOWN_DATE,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one response record per page, with ``record_id`` (the page id), ``header`` and ``payload`` (UTF-8 HTML).

    Null HTML is treated as empty, and a null URL becomes ``about:blank``. CR and LF in URLs are percent-encoded to
    prevent header injection. Duplicate rows and rows with a null id also produce records; other columns are ignored.
    """
    url = coalesce(url_column, lit("about:blank"))
    url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    payload = coalesce(html_column, lit("")).cast("binary")
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        length(payload),
    )
    id_hash = sha1(concat_ws(" ", col(id_column).cast("string"), lit(captured_at), url))
    header = format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: application/http;msgtype=response\r\nContent-Length: %s\r\n\r\n%s",
        regexp_replace(
            id_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
        ),
        lit(captured_at),
        url,
        length(http_header).cast("long") + length(payload),
        http_header,
    )
    return pages.select(
        col(id_column).cast("long"), header.cast("binary"), payload
    ).toDF("record_id", "header", "payload")


def serialise_record(header: Column, payload: Column) -> Column:
    """Serialise a header and payload to the bytes of a WARC record."""
    return concat(header, payload, lit(BLANK_LINE))


def split_records(records: DataFrame) -> DataFrame:
    """Replace the ``record`` column of complete records with ``header`` and ``payload`` columns."""
    text = _decode_latin1(col("record"))
    fields_end = instr(text, BLANK_LINE.decode()) + 3
    records = records.withColumns(
        {"_fields_end": fields_end, "_block_end": length("record") - len(BLANK_LINE)}
    )
    fields = substr("record", lit(1), "_fields_end")
    http_end = position(lit(BLANK_LINE.decode()), text, col("_fields_end") + 1) + 3
    is_http = lower(warc_field(fields, "Content-Type")).startswith("application/http")
    header_end = when(
        is_http & (http_end > 3), least(http_end, "_block_end")
    ).otherwise(col("_fields_end"))
    records = records.withColumn("_end", header_end)
    parts = {
        "header": substr("record", lit(1), "_end"),
        "payload": substr("record", col("_end") + 1, col("_block_end") - col("_end")),
    }
    return records.withColumns(parts).drop(
        "record", "_fields_end", "_block_end", "_end"
    )


def warc_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    fields = substring_index(_decode_latin1(header), BLANK_LINE.decode(), 1)
    value = regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(_encode_latin1(value).cast("string"), lit(""))


def build_revisit_header(header: Column, refers_to: Column, digest: Column) -> Column:
    """Rewrite a response header as a revisit header that references the payload of the record ``refers_to``."""
    text = _decode_latin1(header)
    fields = substring_index(text, BLANK_LINE.decode(), 1)
    http_header = substr(text, length(fields) + len(BLANK_LINE) + 1)
    stale_fields_pattern = (
        r"(?i)\r\n(?:WARC-(?:Type|Block-Digest|Payload-Digest)|Content-Length):[^\r\n]*"
    )
    revisit_header = format_string(
        f"%s\r\nWARC-Type: revisit\r\nWARC-Profile: {IDENTICAL_PAYLOAD_PROFILE}\r\nWARC-Refers-To: %s\r\n"
        "WARC-Payload-Digest: sha256:%s\r\nContent-Length: %s\r\n\r\n%s",
        regexp_replace(fields, stale_fields_pattern, ""),
        _decode_latin1(refers_to.cast("binary")),
        digest,
        length(http_header),
        http_header,
    )
    return _encode_latin1(revisit_header)


def _decode_latin1(data: Column) -> Column:
    """Decode one character per byte, so string functions can search arbitrary bytes and return byte positions."""
    return decode(data, "ISO-8859-1")


def _encode_latin1(text: Column) -> Column:
    return encode(text, "ISO-8859-1")
