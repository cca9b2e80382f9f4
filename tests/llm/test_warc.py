from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5

from shopsignals.llm import warc
from tests.llm.corpus import make_df, sorted_tuples, with_conflicting_columns

FETCH_TIME = "2024-03-01T12:00:00Z"


def make_warc_records(spark, rows):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows),
        "payload date original",
    )
    return warc.build_response_records(pages_df, lit(FETCH_TIME))


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_gzip_members(directory: str) -> list[tuple[dict, bytes]]:
    """Return the header fields and block of each non-empty gzip member, asserting it is one valid WARC record."""
    records = []
    for path in Path(directory).glob("[!._]*"):
        assert path.name.endswith(".warc.gz")
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            if not header:
                assert (
                    len(records[-1][1]) >= 1 << 24
                ), "only a record of 16 MiB or more is followed by an empty member"
                continue
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert fields["WARC-Block-Digest"] == digest(block[:-4])
            records.append((fields, block[:-4]))
    return records


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, output):
    rng = random.Random(13)
    # The last payload is synthetic content that mimics a separate WARC record.
    payloads = [
        None,
        "",
        "é😀\0",
        "﻿",
        "x" * (1 << 24),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    ]
    payloads += ["<p>common</p>"] * 150 + [
        "".join(rng.choices("\r\n", k=rng.choice([1, 2, 3, 5, 9_000])))
        for _ in range(300)
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in zip(rng.sample(range(-99, 999), 456), payloads)
    ]
    rows += [
        rows[2],
        (None, None, "<p>common</p>"),
        (1_000, "http://example.com/\r\nWARC-Type: x", "a"),
    ]
    warc.write_archives(
        warc.deduplicate(make_warc_records(spark, rows)), output, records_per_file=40
    )

    min_id_by_payload = {
        (html or ""): page_id
        for page_id, _, html in sorted(
            (row for row in rows if row[0] is not None), reverse=True
        )
    }
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        min_id = min_id_by_payload[html or ""]
        record_type, original = (
            ("response", None) if min_id == page_id else ("revisit", min_id)
        )
        target_uri = (url or "about:blank").replace("\r\n", "%0D%0A")
        expected.append(
            (
                page_id,
                target_uri,
                record_type,
                original,
                len(payload),
                digest(payload),
                hashlib.md5(payload).hexdigest(),
            )
        )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, output))
    columns = (
        "page_id",
        "url",
        "record_type",
        "original_page_id",
        "payload_bytes",
        "payload_digest",
        md5("payload"),
    )
    assert sorted_tuples(resolved_df.select(*columns).collect()) == sorted_tuples(
        expected
    )

    stored_records = read_gzip_members(output)
    responses = {
        fields["WARC-Record-ID"]: fields
        for fields, _ in stored_records
        if fields["WARC-Type"] == "response"
    }
    assert len(stored_records) == len(rows) and len(responses) == len(min_id_by_payload)
    for fields, block in stored_records:
        if fields["WARC-Type"] == "revisit":
            original = responses[fields["WARC-Refers-To"]]
            assert fields["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
            assert (
                block.startswith(b"HTTP/1.1 200")
                and not block.partition(b"\r\n\r\n")[2]
            )


def test_deduplicate_skips_payloads_below_min_size(spark):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    assert [
        row.page_id
        for row in warc.deduplicate(make_warc_records(spark, rows), 4)
        .filter("record_type = 'revisit'")
        .collect()
    ] == [4]


def test_rewrites_external_archives_and_flags_corrupt_records(spark, tmp_path, output):
    def build_record(
        record_type: str, record_id: str, block: bytes, extra_fields: str = ""
    ) -> bytes:
        fields = f"warc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {FETCH_TIME}\r\n{extra_fields}"
        return (
            f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    http_fields = "Content-Type: application/http\r\nWARC-IP-Address: 192.0.2.1\r\n"
    http_response = b"HTTP/1.0 200 OK\r\n\r\n\xff\xfe"
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "a.warc").write_bytes(
        build_record("warcinfo", "i", b"")
        + build_record("response", "a", http_response, http_fields)
    )
    # The invalid bytes and the truncated record are synthetic test data.
    second_archive = (
        build_record("response", "b", http_response, http_fields)
        + b"junk\r\n\r\n"
        + build_record("revisit", "c", b"", "WARC-Payload-Digest: sha1:X\r\n")
    )
    (source_dir / "b.warc.gz").write_bytes(
        gzip.compress(second_archive + build_record("response", "d", b"x" * 100)[:-50])
    )

    records_df = warc.read_archives(spark, str(source_dir))
    assert records_df.filter("record_type = 'damaged'").count() == 2
    warc.write_archives(
        warc.deduplicate(records_df.filter("record_type != 'damaged'")), output
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, output))
    assert sorted_tuples(
        resolved_df.select(
            "record_type", "refers_to", F.hex("payload"), "other_fields"
        ).collect()
    ) == sorted_tuples(
        [
            ("warcinfo", None, "", ""),
            ("response", None, "FFFE", "WARC-IP-Address: 192.0.2.1\r\n"),
            ("revisit", "<a>", "FFFE", "WARC-IP-Address: 192.0.2.1\r\n"),
            ("revisit", None, None, ""),
        ]
    )


def test_empty_input_writes_empty_archive_and_overwrite_raises(spark, output):
    warc.write_archives(warc.deduplicate(make_warc_records(spark, [])), output)
    assert warc.resolve_revisits(warc.read_archives(spark, output)).isEmpty()
    with pytest.raises(AnalysisException):
        warc.write_archives(make_warc_records(spark, []), output)
