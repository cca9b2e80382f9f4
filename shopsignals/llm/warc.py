"""Read, write and deduplicate web archives (WARC 1.1, ISO 28500).

A *record* is a row with the columns in ``RECORD_COLUMNS``. Only record headers are shuffled by payload digest,
so heavily duplicated payloads are cheap to process. File I/O uses Spark's own readers and output committer,
so it works on any file system Spark supports.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from shopsignals import filesystem
from shopsignals.llm.arrays import SLICE_BYTES
from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

# Record columns that map one-to-one to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
RECORD_COLUMNS = (
    *HEADER_FIELDS,
    "other_fields",
    "http_head",
    "payload",
    "payload_bytes",
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_RECORDS_PER_BATCH = 2_000


def build_response_records(
    pages: DataFrame,
    fetched: Column,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one response record per page, with its UTF-8 HTML as the payload and ``fetched`` as the date.

    ``fetched`` is an ISO 8601 string. Null HTML becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Exact duplicate rows get the same record id. Other columns are ignored.
    """
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    url = coalesce(nullif(col(url_column), lit("")), lit("about:blank"))
    normalized = pages.select(col(id_column).cast("long"), url, fetched, payload).toDF(
        "page_id", "url", "date", "payload"
    )
    payload_bytes = octet_length("payload").cast("long")
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_bytes,
    )
    null_columns = dict.fromkeys(
        ("profile", "refers_to", "refers_to_url", "refers_to_date"),
        lit(None).cast("string"),
    )
    records = normalized.withColumns(
        {
            "record_type": lit("response"),
            "payload_digest": digest(col("payload")),
            "content_type": lit("application/http; msgtype=response"),
            "other_fields": lit(""),
            "http_head": http_head.cast("binary"),
            "payload_bytes": payload_bytes,
            **null_columns,
        }
    )
    return records.withColumn(
        "record_id", _record_id("page_id", "url", "date", "payload_digest")
    ).select(*RECORD_COLUMNS)


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Replace each duplicate response with a payload-free revisit of the earliest response with that payload.

    Responses are ordered by ``page_id`` (nulls last), date and record id; records that share an id are treated
    identically. Payloads under ``min_bytes`` are always kept, and other record types pass through unchanged.
    """
    records = records.withColumn("payload_digest", _response_digest())
    is_candidate = (col("record_type") == "response") & (
        col("payload_bytes") >= min_bytes
    )
    headers = records.filter(is_candidate).select(
        "payload_digest", "record_id", _dedup_sort_key("url").alias("original")
    )
    originals = headers.groupBy("payload_digest").agg(
        F.min("original").alias("original"), count("*").alias("copies")
    )
    matched = lookup_join(
        headers.drop("original"),
        originals.filter(col("copies") > 1),
        ["payload_digest"],
        "inner",
    )
    duplicates = (
        matched.filter(col("record_id") != col("original.record_id"))
        .drop("copies")
        .distinct()
    )
    # Materialize so Spark knows the table's size: if it is small, it is broadcast and no payloads are shuffled.
    revisit_lookup = materialize(duplicates, "revisits")

    original = col("original")
    revisit_values = {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", "original"),
        "profile": lit(_IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original.record_id,
        "refers_to_url": original.url,
        "refers_to_date": original.date,
        "payload": lit(None),
        "payload_bytes": lit(None),
    }
    updates = {
        name: when(original.isNull() | ~is_candidate, col(name)).otherwise(value)
        for name, value in revisit_values.items()
    }
    return (
        records.join(revisit_lookup, ["record_id", "payload_digest"], "left")
        .withColumns(updates)
        .select(*RECORD_COLUMNS)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Restore each revisit's payload from the earliest response with the same digest, and add ``original_page_id``.

    That column is null for other record types. If a revisit's response is missing, all resolved columns are null.
    Drop ``payload`` first if only its size is needed. ``records`` is scanned three times, so materialize it if it
    is read from archives.
    """
    payload_columns = [
        name for name in ("payload", "payload_bytes") if name in records.columns
    ]
    responses = records.filter(col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(
        F.min(_dedup_sort_key(*payload_columns)).alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    updates = {name: col("original")[name] for name in payload_columns} | {
        "original_page_id": col("original.page_id")
    }
    resolved = (
        lookup_join(records.filter(is_revisit), originals, ["payload_digest"])
        .withColumns(updates)
        .drop("original")
    )
    return (
        records.filter(~is_revisit)
        .withColumn("original_page_id", lit(None).cast("long"))
        .unionByName(resolved)
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 50_000,
    compression_level: int = 4,
) -> None:
    """Write ``.warc.gz`` files, one gzip member per record, to ``output_dir``, which must not exist yet.

    Content lengths and block digests are recomputed. Line breaks in header fields are percent-encoded.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The text writer appends a NUL separator to every row, which replaces the member's last byte. That is
        # the most significant byte of the record's length; if it is nonzero, an empty member is appended first.
        for batch in batches:
            members = (
                gzip.compress(record.as_py(), compression_level, mtime=0)
                for record in batch.column(0)
            )
            rows = [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"member": pa.array(rows, pa.binary())})

    members = records.select(_serialize_record().alias("record")).mapInArrow(
        compress, "member binary"
    )
    members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    ).text(output_dir, compression="none", lineSep="\0")
    for path in filesystem.glob_paths(records.sparkSession, f"{output_dir}/part-*.txt"):
        filesystem.rename(
            records.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz"
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` and ``.warc`` files at ``path``. Only the latter are loaded fully into memory.

    Revisits have a null payload. Malformed or truncated data is returned as the payload of a ``damaged`` record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (file_id.as_py(), chunk.as_py())
            for batch in batches
            for file_id, chunk in zip(*batch.columns)
        )
        rows, batch_bytes = [], 0
        for _, file_chunks in groupby(chunks, itemgetter(0)):
            for record in _parse_records(map(itemgetter(1), file_chunks)):
                rows.append(record)
                batch_bytes += len(record["payload"])
                if batch_bytes > SLICE_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    column_types = dict.fromkeys(
        (*HEADER_FIELDS, "other_fields"), "string"
    ) | dict.fromkeys(("http_head", "payload"), "binary")
    schema = pa.schema(column_types)
    compressed = spark.read.text(
        path, lineSep=_DOUBLE_CRLF.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    columns = xxhash64("_metadata.file_path"), col("value").cast("binary")
    chunks = (
        compressed.select(*columns)
        .union(uncompressed.select(*columns))
        .toDF("file", "piece")
    )
    parsed = chunks.mapInArrow(parse, ", ".join(map(" ".join, column_types.items())))
    payload = when(~col("record_type").eqNullSafe("revisit"), col("payload"))
    numeric_columns = {
        "page_id": col("page_id").try_cast("long"),
        "payload_bytes": octet_length(payload).cast("long"),
    }
    return parsed.withColumns(
        {**numeric_columns, "payload": payload, "payload_digest": _response_digest()}
    ).select(*RECORD_COLUMNS)


def digest(content: Column) -> Column:
    """Return the digest of ``content`` in WARC format: ``sha1:`` followed by the Base32-encoded SHA-1."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        )
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    # Passing the hash through transform() computes it once rather than once per chunk.
    return concat(lit("sha1:"), transform(array(sha1(content)), hex_to_base32)[0])


def _response_digest() -> Column:
    return coalesce(
        "payload_digest", when(col("record_type") == "response", digest(col("payload")))
    )


def _dedup_sort_key(*extra_columns: str) -> Column:
    return struct(
        col("page_id").isNull().alias("unnumbered"),
        "page_id",
        "date",
        "record_id",
        *extra_columns,
    )


def _record_id(*key_columns: str) -> Column:
    """Build a deterministic, name-based UUID, so that a retried task writes the same record."""
    key_hash = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        key_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record() -> Column:
    block = concat(*(coalesce(name, lit(b"")) for name in ("http_head", "payload")))
    values = {
        field: _escape_line_breaks(col(name).cast("string"))
        for name, field in HEADER_FIELDS.items()
    }
    values |= {
        "WARC-Block-Digest": digest(block),
        "Content-Length": octet_length(block).cast("string"),
    }
    lines = (
        concat(lit(f"{field}: "), value, lit("\r\n")) for field, value in values.items()
    )
    header = concat_ws("", lit("WARC/1.1\r\n"), *lines, "other_fields", lit("\r\n"))
    return concat(header.cast("binary"), block, lit(_DOUBLE_CRLF))


def _escape_line_breaks(text: Column) -> Column:
    return replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _parse_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse records from a file split on blank lines. Content-Length, not the splits, determines where a block ends."""
    field_to_column = {field.lower(): name for name, field in HEADER_FIELDS.items()}
    parts = (part for chunk in chunks for part in chunk.split(_DOUBLE_CRLF))
    for header in filter(None, (part.lstrip(b"\r\n") for part in parts)):
        version, *lines = header.decode(errors="replace").split("\r\n")
        record, content_length = {"other_fields": ""}, ""
        for line in lines:
            field, _, value = (part.strip(" \t") for part in line.partition(":"))
            if field.lower() in field_to_column:
                record[field_to_column[field.lower()]] = value
            elif field.lower() == "content-length":
                content_length = value
            elif field.lower() != "warc-block-digest":
                record["other_fields"] += f"{line}\r\n"
        if not (version.startswith("WARC/") and content_length.isdecimal()):
            yield {"record_type": "damaged", "payload": header}
            continue

        block = bytearray()
        while (
            len(block) < int(content_length) and (part := next(parts, None)) is not None
        ):
            block += part + _DOUBLE_CRLF
        if len(block) < int(content_length):
            yield {
                "record_type": "damaged",
                "payload": header + _DOUBLE_CRLF + block.removesuffix(_DOUBLE_CRLF),
            }
            continue
        content = bytes(block[: int(content_length)])
        is_http = record.get("content_type", "").startswith("application/http")
        *http_head, payload = content.partition(_DOUBLE_CRLF) if is_http else [content]
        yield record | {"http_head": b"".join(http_head), "payload": payload}
