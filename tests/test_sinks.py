from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from shopsignals import filesystem
from shopsignals.sinks import console
from shopsignals.sinks.keyed import KeyedTable
from shopsignals.sinks.tables import write_table
from shopsignals.streaming.output import StreamOutput, await_queries
from shopsignals.workspace import materialize, materialize_result, get_shared_dir
from tests.events import rows, table

SCHEMA = "id bigint, value string"


def make_keyed_table(spark, output) -> KeyedTable:
    return KeyedTable(spark, output, SCHEMA, ["id"], floor(col("id") / 10))


def test_rerun_overwrites_partitioned_output_and_preserves_other_files(spark, output):
    write_table(
        table(spark, SCHEMA, [(1, "a"), (2, "b")]), output, "result", route_by="value"
    )
    Path(output, "notes.txt").write_text("keep")
    assert rows(
        write_table(
            table(spark, SCHEMA, [(3, "a")]), output, "result", route_by="value"
        )
    ) == [(3, "a")]
    assert [path.name for path in Path(output, "result").glob("value=*")] == ["value=a"]
    assert Path(output, "notes.txt").exists()


def test_upsert_rewrites_only_affected_partitions(spark, output):
    keyed_table = make_keyed_table(spark, output)
    assert rows(keyed_table.read()) == []
    keyed_table.upsert(table(spark, SCHEMA, [(1, "a"), (2, "b"), (11, "c")]))
    unaffected_files = set(Path(output, "part=1").iterdir())
    keyed_table.upsert(table(spark, SCHEMA, [(2, "B"), (3, "new")]))
    keyed_table.upsert(table(spark, SCHEMA, []))
    assert rows(keyed_table.read()) == [(1, "a"), (2, "B"), (3, "new"), (11, "c")]
    assert rows(spark.read.parquet(output), "id", "value") == rows(keyed_table.read())
    assert set(Path(output, "part=1").iterdir()) == unaffected_files


def test_upsert_failure_during_partition_overwrite_loses_no_data(
    spark, output, monkeypatch
):
    make_keyed_table(spark, output).upsert(table(spark, SCHEMA, [(1, "a"), (2, "b")]))

    def truncate_partition_then_fail(*_):
        table(spark, SCHEMA, []).write.parquet(f"{output}/part=0", mode="overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "rebuild_partitions", truncate_partition_then_fail)
        make_keyed_table(spark, output).upsert(table(spark, SCHEMA, [(2, "B")]))
    assert rows(make_keyed_table(spark, output).read()) == [(1, "a"), (2, "B")]
    make_keyed_table(spark, output).upsert(table(spark, SCHEMA, [(11, "c")]))
    assert rows(spark.read.parquet(output), "id", "value") == [
        (1, "a"),
        (2, "B"),
        (11, "c"),
    ]


def test_console_prints_every_row(spark, capsys):
    console.show(spark.range(250), "numbers")
    assert capsys.readouterr().out.count("|numbers|") == 250


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def list_scratch_tables(spark, label: str) -> list[str]:
    return filesystem.glob_paths(
        spark, f"{get_shared_dir(spark)}/shopsignals-{label}-*"
    )


def test_materialize_result_deletes_only_its_own_scratch_tables(spark):
    input_df = materialize(spark.range(3), "given")
    result = materialize_result(
        spark, lambda: materialize(input_df.filter("id > 0"), "on-the-way"), "result"
    )
    assert list_scratch_tables(spark, "on-the-way") == []
    assert (rows(result), input_df.count()) == ([(1,), (2,)], 3)


def test_streaming_job_deletes_scratch_tables_after_each_batch(spark, output, tmp_path):
    spark.range(6, numPartitions=3).write.parquet(str(tmp_path / "numbers"))
    numbers = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "numbers"))
    )
    batch_stats = []

    def process_batch(batch_df, _):
        batch_stats.append(
            (
                materialize(batch_df, "of-a-batch").count(),
                len(list_scratch_tables(spark, "of-a-batch")),
            )
        )

    await_queries(
        StreamOutput(output).for_each_batch(numbers, "numbers", process_batch)
    )
    assert batch_stats == [(2, 1)] * 3
    assert list_scratch_tables(spark, "of-a-batch") == []


def test_release_temporary_folder_ignores_non_temporary_folders(spark, tmp_path):
    filesystem.release_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
