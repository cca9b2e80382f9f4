"""Tests for landing zone ingestion. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from shopsignals.sinks.keyed import KeyedTable
from shopsignals.sources.feeds import ACCESS, LOGINS, RECEIPTS
from shopsignals.sources.readers import read_events, stream_events
from shopsignals.streaming.activity import read_activity, start_landed_activity
from shopsignals.streaming.landing import (
    stream_landed_lines,
    read_manifest,
    start_ingest_files,
)
from shopsignals.streaming.logins import PAIRS_SCHEMA, start_login_fail_pairs
from shopsignals.streaming.output import StreamOutput, await_queries
from tests.events import T0, rows


def test_files_are_ingested_once_and_readable_by_downstream_jobs(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "landing zone"
    sink = StreamOutput(output)

    def write_and_ingest(files: dict[str, str], mtime: int = T0) -> None:
        for name, text in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(text)
            os.utime(landing_dir / name, (mtime, mtime))
        await_queries(
            start_ingest_files(
                stream_landed_lines(spark, str(landing_dir)),
                sink,
                [LOGINS, RECEIPTS, ACCESS],
            )
        )

    write_and_ingest(
        {
            "login/z a+b%.csv": f"user_id,ip,event_type,ts\n1,,success,{T0 + 9}\n\n1,192.0.2.1,fail,{T0 + 5}\n",
            "receipt/parts/1": f"t,card,{T0}\n",
            "refund/1.csv": "1,2\n",
        }
    )
    assert stream_events(
        spark, ACCESS, sink.path("access_events"), "events"
    ).isStreaming
    write_and_ingest(
        {
            "login/a.csv": f"1,192.0.2.1,fail,{T0 + 6}",
            "receipt/parts/2": f"u,,{T0 + 1}\n",
            "access/web.log": "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /\n",
        },
        mtime=T0 - 30 * 86_400,
    )
    write_and_ingest({})

    assert rows(read_manifest(spark, sink)) == [
        ("access", "web.log", 1, 0, 3, 3),
        ("login", "a.csv", 1, 0, 6, 6),
        ("login", "z a+b%.csv", 2, 2, 5, 9),
        ("receipt", "parts", 2, 0, 0, 1),
        ("refund", "1.csv", 0, 1, None, None),
    ]
    assert rows(
        spark.read.parquet(sink.path("quarantine")), "route", "reason", "line"
    ) == [
        ("login", "bad_number", "user_id,ip,event_type,ts"),
        ("login", "too_few_fields", ""),
        ("unknown", "unknown_feed", "1,2"),
    ]
    receipts = read_events(spark, RECEIPTS, sink.path("receipt_events"))
    assert rows(receipts.drop("seq")) == [("t", "card", 0), ("u", None, 1)]

    await_queries(
        start_login_fail_pairs(
            stream_events(spark, LOGINS, sink.path("login_events")), sink
        )
    )
    assert rows(
        sink.read(spark, "login_fail_pairs", PAIRS_SCHEMA),
        "first_fail_ts",
        "last_fail_ts",
    ) == [(5, 6)]


def test_hourly_activity_counts_each_file_once_after_failed_run(
    spark, tmp_path, output, monkeypatch
):
    landing_dir = tmp_path / "landing"
    sink = StreamOutput(output)
    original_upsert = KeyedTable.upsert

    def write_and_ingest(files: dict[str, str]) -> None:
        for name, text in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(text)
        await_queries(
            start_landed_activity(stream_landed_lines(spark, str(landing_dir)), sink)
        )

    def upsert_then_fail(table: KeyedTable, changes) -> None:
        original_upsert(table, changes)
        raise ConnectionError

    write_and_ingest(
        {
            "behavior/a": f"7,1,1,pv,{T0}\n8,1,1,buy,{T0 + 3_600}\nbroken",
            "order/a": f"1,pay,t,{T0}",
        }
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        write_and_ingest(
            {
                "behavior/b": f"+07,1,1,pv,{T0}\n9,1,1,pv,{T0}",
                "login/a": f"1,,fail,{T0}",
            }
        )
    write_and_ingest({})
    assert rows(read_activity(spark, sink)) == [
        (0, 3, 2, 0, 1, 0, 1, 0),
        (3_600, 0, 0, 0, 0, 0, 0, 0),
    ]
