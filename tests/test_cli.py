"""Tests for running jobs on text files via the CLI. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsignals.cli import main
from shopsignals.plans.traffic.incremental import SequenceConflictError
from shopsignals.sources.parsing import MalformedLineError
from tests.events import T0, rows


@pytest.fixture
def run(spark, tmp_path, output):
    def run_job(job: str, *options: str, **inputs: list[str]) -> None:
        for name, lines in inputs.items():
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / "log.csv").write_text("\n".join(lines))
        source_args = [f"--{name}={tmp_path / name}" for name in inputs]
        main([job, *source_args, f"--output={output}", *options], spark)

    return run_job


@pytest.fixture
def written(spark, output):
    return lambda table, *columns: rows(
        spark.read.parquet(f"{output}/{table}"), *columns
    )


def test_reports_are_written_as_text_in_window_order(run, output):
    views = [f"1,7,1,pv,{T0}", f"1,8,1,pv,{T0 + 60}", f"2,8,1,pv,{T0 + 61}"]
    run(
        "hot_items_report",
        "--size=2 minutes",
        "--slide=1 minute",
        "--n=1",
        source=views,
    )
    text = "".join(
        path.read_text()
        for path in sorted(Path(output, "hot_items_report_text").glob("part-*"))
    )
    assert text == "".join(
        f"Window end: 2024-01-01 00:0{minute}:00.0\nNO1:item = {item}\tviews = {count}\n========================\n\n"
        for minute, item, count in ((1, 7, 1), (2, 8, 2), (3, 8, 2))
    )


@pytest.mark.parametrize(
    "option, counted", [("--no-exclude-blocked", 3), ("--exclude-blocked", 1)]
)
def test_ad_click_blacklist_writes_three_outputs(run, written, option, counted):
    run(
        "ad_click_blacklist",
        "--limit=1",
        "--day-zone=UTC",
        option,
        source=[f"1,2,north,town,{T0}"] * 3,
    )
    assert written("passed_clicks", "seq") == [(0,)]
    assert written("click_warnings", "seq", "msg") == [
        (1, "More than 1 clicks on this ad in one day")
    ]
    assert written("ad_clicks_by_province", "cnt") == [(counted,)] * 720


def test_reconcile_payments_partitions_output_by_status(run, written):
    orders = [f"1,create,,{T0}", f"1,pay,a,{T0}", f"2,pay,b,{T0}"]
    run(
        "reconcile_payments",
        "--pay-wait=9 seconds",
        orders=orders,
        receipts=[f"a,card,{T0 + 9}", f"c,card,{T0}"],
    )
    for status, tx_id in {
        "matched": "a",
        "unmatched_pay": "b",
        "unmatched_receipt": "c",
    }.items():
        assert written(f"reconciliation/status={status}", "tx_id") == [(tx_id,)]


def test_ingest_quarantines_malformed_lines_or_fails_in_strict_mode(
    run, written, output
):
    lines = [f"t,card,{T0}", "t,card"]
    with pytest.raises(MalformedLineError, match="too_few_fields"):
        run("ingest", "--feed=receipt", "--strict", source=lines)
    assert not Path(output).exists()
    for _ in range(2):
        run("ingest", "--feed=receipt", source=lines)
    assert written("receipt_events") == [(0, "t", "card", 0)]
    assert written("receipt_quarantine") == [(1, "too_few_fields", "t,card")]


def test_incremental_merge_counts_each_ingested_view_exactly_once(
    spark, written, tmp_path, output
):
    def ingest_and_merge(name: str, folder: str = "typed") -> None:
        main(
            [
                "ingest",
                "--feed=behavior",
                f"--source={tmp_path / name}",
                f"--output={tmp_path / folder}",
            ],
            spark,
        )
        main(
            [
                "merge_hourly_traffic",
                f"--source={tmp_path / folder / 'behavior_events'}",
                f"--output={output}",
            ],
            spark,
        )

    for name, users in {"a.csv": (1, 2, 3), "b.csv": (4, 5, 6), "c.csv": (7,)}.items():
        (tmp_path / name).write_text("".join(f"{user},7,1,pv,{T0}\n" for user in users))
    for name in ("a.csv", "b.csv", "a.csv"):
        ingest_and_merge(name)
    with pytest.raises(SequenceConflictError):
        ingest_and_merge("c.csv", folder="elsewhere")
    assert written("hourly_traffic", "views", "visitors") == [(6, 6)]


def test_parquet_is_detected_by_content_and_local_times_are_converted(
    spark, written, tmp_path, output
):
    line = "192.0.2.1 - - 01/01/2024:08:00:03 +0000 GET /"
    pq.write_table(pa.table({"seq": [1], "line": [line]}), tmp_path / "000000_0")
    main(
        [
            "hot_pages",
            f"--source={tmp_path / '000000_0'}",
            f"--output={output}",
            "--size=5 seconds",
            "--zone=+08:00",
        ],
        spark,
    )
    assert written("hot_pages") == [(5, 1, "/", 1)]


def test_streaming_count_reads_text_files_and_echoes_to_console(run, written, output):
    run(
        "stream_page_views",
        "--size=1 minute",
        "--echo",
        behavior=[f"1,7,1,pv,{T0}", f"1,7,1,buy,{T0 + 61}"],
    )
    assert written("page_views") == [(60, 1)]
    assert Path(output, "_checkpoints", "page_views_console", "commits", "1").exists()


def test_streaming_detector_preserves_text_file_arrival_order_across_restarts(
    run, written, tmp_path
):
    run("stream_login_fail_pairs", logins=[f"1,,success,{T0 + 9}", f"1,,fail,{T0 + 5}"])
    (tmp_path / "logins" / "a_later_file.csv").write_text(f"1,,fail,{T0}")
    run("stream_login_fail_pairs", f"--logins={tmp_path / 'logins'}")
    assert written("login_fail_pairs", "first_fail_ts", "last_fail_ts") == [(5, 0)]


def test_backfill_flushes_pending_timeouts_and_rejects_rerun(run, written, capsys):
    orders = [f"1,create,,{T0 + 500}", f"2,create,,{T0}"]
    run("stream_order_timeouts", "--backfill=2", "--fit-delay", "--echo", orders=orders)
    assert written("order_timeouts", "order_id", "status") == [
        (1, "timeout"),
        (2, "timeout"),
    ]
    assert capsys.readouterr().out.count("|order_timeouts/timeout|") == 2
    with pytest.raises(FileExistsError):
        run("stream_order_timeouts", "--backfill=2", orders=orders)


def test_report_is_printed_with_label(spark, odd_dir, capsys):
    main(["purchase_funnel", f"--data-dir={odd_dir}"], spark)
    assert "|purchase_funnel|1 " in capsys.readouterr().out


def test_invalid_duration_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["page_views", "--source=in", "--output=out", "--size=soon"])
    assert "invalid duration value: 'soon'" in capsys.readouterr().err
