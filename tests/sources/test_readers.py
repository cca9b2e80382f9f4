from __future__ import annotations

import gzip

import pytest
from pyspark.sql.functions import spark_partition_id

from shopsignals.sources.feeds import ACCESS, LOGINS, ORDERS
from shopsignals.sources.loads import read_loads, split_into_loads
from shopsignals.sources.readers import read_events, table_path
from shopsignals.sources.text import read_text
from tests.events import T0, events, login_event, rows, setting, table


def test_read_text_numbers_lines_by_path_and_offset_regardless_of_file_splits(
    spark, tmp_path
):
    lines = [f"line {i}" for i in range(900)]
    (tmp_path / "b").mkdir()
    (tmp_path / "c.log").write_text("\r\n".join(lines[500:]))
    (tmp_path / "b" / "z.log.gz").write_bytes(
        gzip.compress("\n".join(lines[10:500]).encode())
    )
    (tmp_path / "a.log").write_text("\n".join(lines[:10]) + "\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700), setting(
        spark, "spark.sql.files.openCostInBytes", 1
    ):
        assert rows(read_text(spark, str(tmp_path))) == list(enumerate(lines))


def test_read_text_preserves_session_config_and_ignores_later_config_changes(
    spark, tmp_path
):
    lines = [f"line {i}" for i in range(900)]
    (tmp_path / "a.log").write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700), setting(
        spark, "spark.sql.files.openCostInBytes", 1
    ):
        lines_df = read_text(spark, str(tmp_path))
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert lines_df.sparkSession is spark
    assert lines_df.select(spark_partition_id()).distinct().count() > 8
    assert rows(lines_df) == list(enumerate(lines))


def test_csv_log_table_and_typed_table_yield_same_events(spark, tmp_path):
    (tmp_path / "logins.csv").write_text(f"1,192.0.2.1,fail,{T0 + 5}\n")
    table(
        spark, LOGINS.log_schema, [(0, 1, "192.0.2.1", "fail", T0 + 5)]
    ).write.parquet(str(tmp_path / "log"))
    events(spark, LOGINS, [login_event("fail", 5)]).write.parquet(
        str(tmp_path / "typed")
    )
    for source in ("logins.csv", "log", "typed"):
        events_df = read_events(spark, LOGINS, str(tmp_path / source))
        assert events_df.columns == LOGINS.event_columns
        assert rows(events_df.drop("seq")) == [login_event("fail", 5)]


def test_read_events_preserves_nulls_in_csv_export(spark, tmp_path):
    (tmp_path / "logins.csv").write_text(f",192.0.2.1,fail,{T0}\n1,,,\n")
    events_df = read_events(spark, LOGINS, str(tmp_path), numbered=False)
    assert rows(events_df) == [
        login_event("fail", 0, user=None),
        login_event(None, None, ip=None),
    ]


def test_read_events_skips_malformed_access_log_lines(spark, tmp_path):
    (tmp_path / "access.log").write_text(
        "junk\n192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /p/1\n"
    )
    assert rows(
        read_events(spark, ACCESS, str(tmp_path)), "seq", "event_ts", "url"
    ) == [(1, 3, "/p/1")]


def test_read_events_raises_on_schema_mismatch(spark, odd_dir):
    with pytest.raises(ValueError, match="the order feed needs"):
        read_events(spark, ORDERS, table_path(odd_dir, LOGINS))


def test_read_events_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_events(spark, ORDERS, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("size, expected_loads", [(0, 1), (2, 2), (1_000, 4)])
def test_split_into_loads_covers_all_rows_in_sequence_order(
    spark, size, expected_loads
):
    seqs = [i**3 - 5 for i in range(size)]
    loads, row_count = split_into_loads(
        table(spark, "seq bigint", [(seq,) for seq in reversed(seqs)]), 4
    )
    assert (len(loads), row_count) == (expected_loads, size)
    assert [seq for load_df in loads for (seq,) in rows(load_df)] == seqs


def test_read_loads_rejects_text_files(spark, tmp_path):
    (tmp_path / "logins.csv").write_text(f"1,192.0.2.1,fail,{T0}\n")
    with pytest.raises(ValueError, match="needs a table"):
        read_loads(spark, LOGINS, str(tmp_path), 1)
