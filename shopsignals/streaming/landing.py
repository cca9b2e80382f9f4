"""Exactly-once ingestion of log files from a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    parse_url,
    regexp_replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignals import filesystem
from shopsignals.plans.ingest.analysis import quarantine_route
from shopsignals.sources.feeds import LANDING_FEEDS, Feed
from shopsignals.sources.parsing import (
    select_valid_events,
    validate_lines,
    validate_mixed_lines,
    filter_rejected_lines,
)
from shopsignals.sources.readers import stream_events, build_stream_reader, to_events
from shopsignals.sources.text import (
    compute_block_offsets,
    number_lines,
    with_file_metadata,
)
from shopsignals.streaming.output import StreamOutput, await_queries
from shopsignals.workspace import cached

MANIFEST_SCHEMA = "feed string, file_name string, accepted bigint, rejected bigint, first_ts timestamp, last_ts timestamp"

# Each batch gets its own range of line numbers, so seq increases monotonically across batches.
LINES_PER_BATCH = 2**36


def stream_landed_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files that land at ``folder/FEED/FILE``, with their source file metadata.

    ``FILE`` may also be a directory of part files, and both levels may use the Hive-style ``feed=FEED`` and
    ``file_name=FILE`` that distributed writers produce. Files must appear atomically, for example by a rename.
    """
    text_df = build_stream_reader(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return with_file_metadata(text_df).withColumn(
        "folder_depth", lit(filesystem.depth(spark, folder))
    )


def start_ingest_files(
    landing_df: DataFrame,
    output: StreamOutput,
    feeds: Sequence[Feed] = LANDING_FEEDS,
    zone: str = "UTC",
) -> list[StreamingQuery]:
    """Append landed lines to ``FEED_events`` or ``quarantine``, and record per-file statistics in ``manifest``.

    The typed tables include ``seq`` and can be read as streams by downstream jobs, which may start before
    the first file has landed.
    """
    return load_files(landing_df, output, feeds, zone)


def load_files(
    landing_df: DataFrame,
    output: StreamOutput,
    feeds: Sequence[Feed] = LANDING_FEEDS,
    zone: str = "UTC",
    then: Callable[[Mapping[Feed, DataFrame], int], None] | None = None,
) -> list[StreamingQuery]:
    """Ingest like ``start_ingest_files``, calling ``then(events_by_feed, batch_id)`` before each batch commits."""
    for feed in feeds:
        filesystem.create_directory(
            landing_df.sparkSession, output.path(f"{feed.name}_events")
        )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _add_feed_and_file_name(compute_block_offsets(batch_df))
        ) as blocks_df:
            lines_df = _number_batch_lines(batch_df, blocks_df, batch_id).select(
                "seq", "feed", "file_name", "line"
            )
            with cached(validate_mixed_lines(lines_df, feeds, zone)) as validated_df:
                for feed in feeds:
                    feed_lines_df = validated_df.filter(
                        col("feed") == feed.name
                    ).select("seq", "line")
                    output.append(
                        select_valid_events(
                            validate_lines(feed_lines_df, feed, zone), feed
                        ),
                        f"{feed.name}_events",
                        batch_id,
                    )
                rejected_df = (
                    filter_rejected_lines(validated_df)
                    .drop("event_ts")
                    .withColumn("route", quarantine_route())
                )
                output.append(rejected_df, "quarantine", batch_id, route_by="route")
                output.append(_summarise_files(validated_df), "manifest", batch_id)
        if then is not None:
            spark = batch_df.sparkSession
            format_batch_path = "{}_events/batch={}".format
            then(
                {
                    feed: output.read(
                        spark, format_batch_path(feed.name, batch_id), feed.event_schema
                    )
                    for feed in feeds
                },
                batch_id,
            )

    return output.for_each_batch(landing_df, "ingest_files", ingest_batch)


def number_live_text(
    spark: SparkSession,
    feed: Feed,
    source: str,
    output: StreamOutput,
    files_per_batch: int | None = None,
    zone: str = "UTC",
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return a feed's incoming text files as an event stream with ``seq``, and the query that populates it.

    Lines can only be numbered within a micro-batch, so they are staged in the ``FEED_numbered`` table.
    """
    staging_table = f"{feed.name}_numbered"
    quiet_output = replace(output, echo=False)

    def write_numbered_events(batch_df: DataFrame, batch_id: int) -> None:
        with cached(compute_block_offsets(batch_df)) as blocks_df:
            quiet_output.append(
                to_events(
                    _number_batch_lines(batch_df, blocks_df, batch_id), feed, zone
                ),
                staging_table,
                batch_id,
            )

    filesystem.create_directory(spark, output.path(staging_table))
    queries = quiet_output.for_each_batch(
        stream_landed_lines(spark, source, files_per_batch),
        staging_table,
        write_numbered_events,
    )
    if output.every is None:
        await_queries(queries)
    return stream_events(spark, feed, output.path(staging_table), "events"), queries


def read_manifest(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return one row per ingested file, even if its parts arrived in different batches."""
    manifest_df = output.read(spark, "manifest", MANIFEST_SCHEMA)
    return manifest_df.groupBy("feed", "file_name").agg(
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _number_batch_lines(
    batch_df: DataFrame, blocks_df: DataFrame, batch_id: int
) -> DataFrame:
    if (blocks_df.agg(F.sum("lines")).first()[0] or 0) > LINES_PER_BATCH:
        raise ValueError(
            f"a batch may hold {LINES_PER_BATCH} lines at most; limit the files per batch"
        )
    return number_lines(batch_df, blocks_df, batch_id * LINES_PER_BATCH)


def _add_feed_and_file_name(blocks_df: DataFrame) -> DataFrame:
    """Add ``feed`` and ``file_name``, parsed from the first two path segments below the landing directory."""
    path_segments = split(parse_url("file_path", lit("PATH")), "/")

    def parse_segment(offset: int, name: str) -> Column:
        decoded = url_decode(
            regexp_replace(
                get(path_segments, col("folder_depth") + offset), r"\+", "%2B"
            )
        )
        return regexp_replace(decoded, f"^{name}=", "").alias(name)

    return blocks_df.select(
        "*", parse_segment(1, "feed"), parse_segment(2, "file_name")
    )


def _summarise_files(validated_df: DataFrame) -> DataFrame:
    accepted_ts = when(col("reason").isNull(), col("event_ts"))
    return validated_df.groupBy("feed", "file_name").agg(
        count(accepted_ts).alias("accepted"),
        count("reason").alias("rejected"),
        F.min(accepted_ts).alias("first_ts"),
        F.max(accepted_ts).alias("last_ts"),
    )
