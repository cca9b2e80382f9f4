from __future__ import annotations

import os
from functools import partial
from itertools import count
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsignals.sources.feeds import Feed
from shopsignals.sources.readers import stream_events
from shopsignals.streaming.output import StreamOutput, await_queries
from tests.events import make_arrow_table, rows, setting


class StreamingJobHarness:
    """Run a streaming job, restarting it for every input batch so each step also tests checkpoint recovery."""

    def __init__(self, spark, folder: Path, start, *feeds: Feed, **options) -> None:
        self.spark = spark
        self.start = start
        self.options = options
        self.output = StreamOutput(str(folder / "output"))
        self.inboxes = {feed: folder / feed.name for feed in feeds}
        self.seqs = {feed: count(1) for feed in feeds}
        self.queries = []
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def deliver(self, *batches: list[tuple]) -> None:
        """Write each non-empty batch to its feed as one Parquet file and run the job until it is idle."""
        for (feed, input_dir), batch in zip(self.inboxes.items(), batches):
            if batch:
                events = [(next(self.seqs[feed]), *row) for row in batch]
                pq.write_table(
                    make_arrow_table(feed.event_schema, events),
                    input_dir / f"{events[0][0]}.parquet",
                )
        streams = [
            stream_events(self.spark, feed, str(input_dir), "events")
            for feed, input_dir in self.inboxes.items()
        ]
        self.queries = self.start(*streams, self.output, **self.options)
        await_queries(self.queries)

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between writing its output and committing it."""
        files_before = set(Path(self.output.folder).rglob("batch=*/*.parquet"))
        for commits_dir in Path(self.output.folder).glob("_checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ):
                os.remove(path)
        self.deliver()
        assert set(Path(self.output.folder).rglob("batch=*/*.parquet")) == files_before

    def table(self, name: str, *columns: str) -> list[tuple]:
        if not any(Path(self.output.path(name)).rglob("*.parquet")):
            return []
        return rows(self.spark.read.parquet(self.output.path(name)), *columns)

    def state_rows(self) -> int:
        """Return the number of rows in the state store after the first query's last batch."""
        return sum(
            operator.numRowsTotal
            for operator in self.queries[0].lastProgress.stateOperators
        )

    def held(self, column: str) -> set:
        """Return a column's distinct values across the rows buffered by the job's stateful functions."""
        return {value for shard in self.shards() for value in shard[column]}

    def shards(self) -> list[pd.DataFrame]:
        """Read the rows buffered by the job's stateful functions from the state store, one DataFrame per shard."""
        shards = []
        for operator_dir in Path(self.output.folder).glob("_checkpoints/*/state/*"):
            reader = self.spark.read.format("statestore").option(
                "operatorId", operator_dir.name
            )
            for (serialized,) in (
                reader.load(str(operator_dir.parents[1]))
                .select("value.groupState.rows")
                .collect()
            ):
                shards.append(pa.ipc.deserialize_pandas(serialized))
        return shards


@pytest.fixture
def live(spark, tmp_path):
    with setting(spark, "spark.sql.shuffle.partitions", 2):
        yield partial(StreamingJobHarness, spark, tmp_path)
