"""A content-addressed web archive that deduplicates payloads and rebuilds records with a join.

Each WARC record (ISO 28500) is split at the start of its payload. The raw WARC and HTTP header
bytes go to one table. The payload goes to another, keyed by its SHA-256, which is computed on write
and verified on read. Joining the two tables reconstructs every record byte for byte.

In this module, a *record* is a binary column containing one WARC record without the two line
terminators that follow it in a file.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.batches import Batches, Columns, map_batches
from doorstep.llm.corpus import select_texts
from doorstep.llm.steps import freeing_shuffle_files, save_result
from doorstep.operators.combine import join_skewed
from doorstep.sources.tables import Table

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
HTTP_HEADER = (
    f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1)

# The base32 alphabets of Spark's `conv` and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


class Archive:
    """Manages the `warc_headers` and `warc_payloads` tables in `folder`. Single-writer only.

    Writes append only new rows, payloads before headers. Every stored header therefore has its
    payload, and writes are idempotent and safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.headers = Table(spark, folder, "warc_headers")
        self.payloads = Table(spark, folder, "warc_payloads")

    def add_records(self, records: DataFrame) -> None:
        """Store the `record` column, skipping nulls and keeping duplicates within the input."""
        parts = _split(records.where(F.col("record").isNotNull()))
        self._add(
            parts.select("header", _content_address("payload")), parts.select("payload")
        )

    def add_pages(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime = UNKNOWN_DATE,
    ) -> None:
        """Store one record per row of `pages` (page_id, url, html), fetched at `captured_at` (UTC).

        The payload is the UTF-8 encoded HTML. When input pages share a payload of at least
        `min_revisit_bytes`, the page with the largest id becomes the response and the rest become
        revisits. A missing URL becomes `about:blank`, and whitespace in a URL is percent-encoded.
        """
        bodies = select_texts(pages, "page_id", "html", "url").withColumn(
            "payload", F.col("html").cast("binary")
        )
        page_metadata = save_result(
            bodies.select(
                "page_id",
                "url",
                _content_address("payload"),
                _base32_sha1(F.col("payload")).alias("sha1"),
                F.octet_length("payload").alias("size"),
            )
        )
        response_ids = page_metadata.groupBy("address").agg(
            F.max("page_id").alias("response_id")
        )
        headers = _build_page_headers(
            join_skewed(page_metadata, response_ids, "address"),
            min_revisit_bytes,
            captured_at,
        )
        self._add(headers, bodies.select("payload"))

    def records(self) -> DataFrame:
        """Return every stored `record`. Reading fails if a payload is missing or corrupted."""
        joined = self.headers.read().join(self.payloads.read(), "address", "left")
        payload = F.coalesce("payload", F.lit(b""))
        error_message = F.concat(
            F.lit("The archive has lost the payload "), F.col("address")
        )
        record = F.when(
            F.sha2(payload, 256) == F.col("address"), F.concat("header", payload)
        )
        return joined.select(
            record.otherwise(F.raise_error(error_message)).alias("record")
        )

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        # Empty payloads, including those of all revisit records, do not need to be stored.
        new_payloads = (
            payloads.where(F.octet_length("payload") > 0)
            .select(_content_address("payload"), "payload")
            .dropDuplicates(["address"])
        )
        if self.payloads.exists():
            new_payloads = new_payloads.join(
                self.payloads.read().select("address"), "address", "left_anti"
            )
        if self.headers.exists():
            headers = headers.join(
                self.headers.read(), ["header", "address"], "left_anti"
            )
        with freeing_shuffle_files(self.headers.spark):
            self.payloads.append(new_payloads)
            self.headers.append(headers)


def parse_captures(records: DataFrame) -> DataFrame:
    """Parse the response and revisit records, resolving each revisit to its response.

    Returns `record_id`, `record_type`, `target_uri`, `refers_to` (a record id, for revisits),
    `payload_bytes` and `payload_digest` (base32 SHA-1). The last two are computed from the
    response's payload and are null for a revisit whose response is missing.
    """
    header = F.substring_index(F.col("header").cast("string"), BLANK_LINE, 1)

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract(header, f"(?i)\n{name}:[ \t]*([^\r]*)", 1), F.lit("")
        )

    parsed = save_result(
        _split(records).select(
            extract_field("WARC-Record-ID").alias("record_id"),
            extract_field("WARC-Type").alias("record_type"),
            extract_field("WARC-Target-URI").alias("target_uri"),
            extract_field("WARC-Refers-To").alias("refers_to"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            _base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = parsed.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to"), *payload_columns
    ).distinct()
    revisits = parsed.where(F.col("record_type") == "revisit").drop(*payload_columns)
    return responses.unionByName(join_skewed(revisits, originals, "refers_to", "left"))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by `Archive.add_pages`; null for other ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write `records` to a new directory as gzipped WARC files, one per partition."""
    text = records.select(F.col("record").cast("string"))
    text.write.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files under `path`, failing on truncated files.

    Each file is read by a single task, and Spark limits its on-disk size to 2 GB.
    """

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for content in batch["content"]:
                stream = io.BytesIO(content.as_py())
                is_gzip = stream.getbuffer()[:2] == b"\x1f\x8b"
                for record in _iter_records(gzip.open(stream) if is_gzip else stream):
                    yield [[record]]

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, parse_batches, "record binary")


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length_match = _CONTENT_LENGTH.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"Not a WARC record: {header[:80]!r}")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                break
            yield header + line + block
            header = b""
    if header:
        raise ValueError(f"The file ends inside the record {header[:200]!r}")


def _split(records: DataFrame) -> DataFrame:
    """Split each record into `header` (the WARC header plus any HTTP header) and `payload`."""
    record = F.col("record")

    def take_until_blank_line(occurrence: int) -> Column:
        return F.substring_index(record.cast("string"), BLANK_LINE, occurrence)

    is_http = take_until_blank_line(1).rlike(
        "(?i)\ncontent-type:[ \t]*application/http"
    )
    headers = F.when(is_http, take_until_blank_line(2)).otherwise(
        take_until_blank_line(1)
    )
    header_length = F.col("cut")
    return records.select(
        record, (F.octet_length(headers) + len(BLANK_LINE)).alias("cut")
    ).select(
        record.substr(F.lit(1), header_length).alias("header"),
        record.substr(header_length + 1, F.octet_length(record)).alias("payload"),
    )


def _build_page_headers(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    def build_record_id(id_column: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"), id_column, F.lit(":"), "address", F.lit(">")
        )

    is_revisit = (F.col("page_id") < F.col("response_id")) & (
        F.col("size") >= min_revisit_bytes
    )
    http_header = F.concat(
        F.lit(f"{HTTP_HEADER}Content-Length: "), "size", F.lit(BLANK_LINE)
    )
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("response_id")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    address = F.when(is_revisit, F.sha2(F.lit(b""), 256)).otherwise(F.col("address"))
    return pages.select(header.cast("binary").alias("header"), address.alias("address"))


def _content_address(payload_column: str) -> Column:
    return F.sha2(payload_column, 256).alias("address")


def _base32_sha1(data: Column) -> Column:
    def hex_to_base32(digest: Column) -> Column:
        # Every 10 hex digits convert to 8 base32 digits.
        parts = (
            F.lpad(F.conv(digest.substr(pos, 10), 16, 32), 8, "0")
            for pos in (1, 11, 21, 31)
        )
        return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)

    # Wrap the digest in an array so it is computed once rather than once per part.
    return F.transform(F.array(F.sha1(data)), hex_to_base32)[0]
