"""Backfill by replaying a complete stored log through a streaming job in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from shopsignals import filesystem
from shopsignals.functions.times import MICROS_PER_SECOND, timestamp_literal
from shopsignals.sources.feeds import Feed
from shopsignals.sources.readers import read_raw, table_path, to_events
from shopsignals.streaming.clock import END_OF_INPUT_TIME
from shopsignals.streaming.output import StreamOutput, await_queries
from shopsignals.workspace import create_scratch_dir

StreamJob = Callable[..., list[StreamingQuery]]

_MIN_LOADS = 2
_ROWS_PER_LOAD = 50_000_000
_MAX_SEQ = 2**63 - 1
# Each load (micro-batch) has one file per core, provided the rows per file stay within these bounds.
_FEWEST_ROWS_PER_FILE = 50_000
_MOST_ROWS_PER_FILE = 5_000_000


class LogReplay:
    """Replays a stored log as a stream with one contiguous ``seq`` range per batch, followed by the end marker.

    The log is written once, range-partitioned by ``seq``. The file source reads the oldest files first, so the
    files are then moved to its input directory and given increasing modification times.
    """

    def __init__(
        self,
        feed: Feed,
        raw_df: DataFrame,
        row_count: int,
        loads: int,
        zone: str = "UTC",
    ) -> None:
        spark = raw_df.sparkSession
        scratch_dir = create_scratch_dir(raw_df.sparkSession, f"replay-{feed.name}")
        self._spark = spark
        self._feed = feed
        self._zone = zone
        self._inbox = f"{scratch_dir}/inbox"
        end_marker = spark.range(0, 1, 1, 1).select(
            lit(_MAX_SEQ).alias("seq"), lit(True).alias("is_end")
        )
        log = raw_df.withColumn("is_end", lit(False)).unionByName(
            end_marker, allowMissingColumns=True
        )
        self._schema = log.schema

        min_files, max_files = (
            row_count // loads // rows_per_file + 1
            for rows_per_file in (_MOST_ROWS_PER_FILE, _FEWEST_ROWS_PER_FILE)
        )
        num_partitions = loads * min(
            max(spark.sparkContext.defaultParallelism, min_files), max_files
        )
        log.repartitionByRange(num_partitions, "seq").write.option(
            "maxRecordsPerFile", 0
        ).parquet(f"{scratch_dir}/ranges")
        paths = filesystem.glob_paths(spark, f"{scratch_dir}/ranges/part-*")
        paths.sort(key=lambda path: int(path.rpartition("/part-")[2].partition("-")[0]))
        filesystem.enqueue_files(spark, paths, self._inbox)
        self._files_per_load = math.ceil(len(paths) / loads)

    def events(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", self._files_per_load
        )
        staged = reader.parquet(self._inbox)
        end_marker = staged.filter("is_end").select(
            "seq", timestamp_literal(END_OF_INPUT_TIME).alias("event_ts")
        )
        events = to_events(staged.filter(~col("is_end")), self._feed, self._zone)
        return events.unionByName(end_marker, allowMissingColumns=True)

    def safe_delay(self) -> timedelta:
        """Return a watermark delay large enough that no event in this replay is late."""
        staged = (
            self._spark.read.schema(self._schema)
            .parquet(self._inbox)
            .filter(~col("is_end"))
        )
        # to_events drops extra columns, so the batch index is passed through in seq.
        batch_index = floor(
            col("_metadata.file_name").cast("bigint") / self._files_per_load
        )
        events = to_events(
            staged.withColumn("seq", batch_index), self._feed, self._zone
        )
        event_micros = unix_micros("event_ts")
        batch_bounds = sorted(
            events.filter(event_micros.isNotNull())
            .groupBy("seq")
            .agg(F.min(event_micros), F.max(event_micros))
            .collect()
        )
        running_max_times = accumulate(
            (max_time for _, _, max_time in batch_bounds), max
        )
        lags = [
            max_time - min_time
            for max_time, (_, min_time, _) in zip(running_max_times, batch_bounds[1:])
        ]
        return timedelta(microseconds=max([0, *lags]) + MICROS_PER_SECOND)


def backfill(
    spark: SparkSession,
    start: StreamJob,
    sources: Mapping[Feed, str],
    output: StreamOutput,
    loads: int | None = None,
    fit_delay: bool = True,
    zone: str = "UTC",
    **options: object,
) -> None:
    """Run a streaming job over stored logs into a new output, until all windows have closed and all timeouts expired.

    ``loads`` is the number of micro-batches. By default it scales with log size, which bounds batch and state size.
    With ``fit_delay``, the job's watermark delay is set so that no event is dropped as late.
    """
    if filesystem.exists(spark, output.checkpoint("")):
        raise FileExistsError(
            f"a stream has already run into {output.folder}; a backfill would count its events again"
        )
    logs = {feed: read_raw(spark, feed, source) for feed, source in sources.items()}
    row_counts = {feed: log.count() for feed, log in logs.items()}
    if loads is None:
        loads = max(_MIN_LOADS, math.ceil(max(row_counts.values()) / _ROWS_PER_LOAD))
    if loads < 1:
        raise ValueError(f"a log needs at least one load, got {loads}")
    replays = [
        LogReplay(feed, log, row_counts[feed], loads, zone)
        for feed, log in logs.items()
    ]
    if fit_delay:
        options["delay"] = max(replay.safe_delay() for replay in replays)
    await_queries(start(*(replay.events() for replay in replays), output, **options))


def replay_logs(
    spark: SparkSession,
    data_dir: str,
    start: StreamJob,
    *feeds: Feed,
    **options: object,
) -> StreamOutput:
    """Backfill a job from a directory of log tables into a scratch directory."""
    output = StreamOutput(create_scratch_dir(spark, "stream"))
    backfill(
        spark,
        start,
        {feed: table_path(data_dir, feed) for feed in feeds},
        output,
        **options,
    )
    return output
