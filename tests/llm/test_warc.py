import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from doorstep.llm.reports import archived_pages
from doorstep.llm.warc import Archive, parse_captures, read_warc_files, write_warc_files
from tests.llm.support import with_conflicting_columns
from tests.support import (
    SimulatedFailure,
    make_dataframe,
    sort_rows,
    collect_sorted,
    stopping_before_publishing,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(headers: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{headers}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
        + block
    )


def sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_duplicate_page_with_highest_id_is_the_response_record(cluster, tmp_path, out):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    pages = [
        (-1, "http://example.com/a b\r\nWARC-Refers-To: <urn:page:7:>", warc_like_html),
        (2, None, None),
        (3, "", ""),
        (4, "http://example.com/", warc_like_html),
        (4, "http://example.com/", warc_like_html),
        (5, "http://example.com/", "long " * 1_000_000),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(cluster, [*pages, (None, "x", "y")], PAGE_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    revisit_targets = {-1: 4, 2: 3}
    assert collect_sorted(archived_pages(cluster, str(tmp_path), out)) == [
        (
            *(page_id, len((html or "").encode()), sha1(html)),
            *(
                "revisit" if page_id in revisit_targets else "response",
                revisit_targets.get(page_id),
            ),
        )
        for page_id, _, html in pages
    ]
    assert Archive(cluster, out).payloads.read().count() == 2


def test_records_round_trip_byte_for_byte_through_archive_and_files(
    cluster, tmp_path, out
):
    payload = bytes(range(256)) + b"\xf0\r\n\r\n\xff"
    response_headers = (
        "WARC-Type: response\r\nContent-Type: application/http; msgtype=response"
    )
    records = [
        make_warc_record(
            "WARC-Type: warcinfo\r\nX-Odd:\tkept  as is", b"software: none\r\n"
        ),
        make_warc_record(
            response_headers, b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n" + payload
        ),
        make_warc_record(response_headers, b"HTTP/1.0 200 Fine\r\n\r\n" + payload),
        make_warc_record(response_headers, b"HTTP/1.1 204 cut off in its header"),
        make_warc_record("WARC-Type: resource", payload),
        make_warc_record("WARC-Type: metadata", b""),
    ]
    input_dir = tmp_path / "given"
    input_dir.mkdir()
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in records[:3]]
    (input_dir / "first.warc.gz").write_bytes(b"".join(gzip_members))
    (input_dir / "second.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in records[3:])
    )

    archive = Archive(cluster, out)
    archive.add_records(read_warc_files(cluster, str(input_dir)))
    assert collect_sorted(archive.payloads.read(), "payload") == [
        (payload,),
        (b"software: none\r\n",),
    ]
    write_warc_files(archive.records(), str(tmp_path / "exported"))
    assert collect_sorted(
        read_warc_files(cluster, str(tmp_path / "exported"))
    ) == sort_rows(zip(records))


def test_add_pages_is_idempotent_after_failure(spark, out):
    pages = make_dataframe(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    archive = Archive(spark, out)
    with stopping_before_publishing("warc_headers"), pytest.raises(SimulatedFailure):
        archive.add_pages(pages, min_revisit_bytes=3)
    for _ in range(2):
        archive.add_pages(pages, min_revisit_bytes=3)
    assert archive.payloads.read().count() == 2
    captures = collect_sorted(
        parse_captures(archive.records()), "payload_bytes", "record_type"
    )
    assert captures == [
        (2, "response"),
        (2, "response"),
        (3, "response"),
        (3, "revisit"),
    ]


def test_corrupt_payload_and_truncated_file_raise_errors(spark, tmp_path, out):
    archive = Archive(spark, out)
    archive.add_pages(make_dataframe(spark, [(1, "u", "abc")], PAGE_SCHEMA))
    # The payload and the file are corrupted on purpose.
    archive.payloads.replace(
        archive.payloads.read().withColumn("payload", F.lit(b"abd"))
    )
    with pytest.raises(Exception, match="has lost the payload"):
        archive.records().collect()
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("WARC-Type: resource", b"12345")[:-2]
    )
    with pytest.raises(Exception, match="ends inside the record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
