"""Batch and streaming readers that load any feed as events.

A source has one of three layouts:

``text``
    Headerless text files, as written by the applications.
``log``
    A Parquet log table with ``seq`` and an epoch time, or with ``seq`` and unparsed lines.
``events``
    A Parquet table of typed events, as written by the ingest jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, timestamp_seconds
from pyspark.sql.streaming import DataStreamReader

from shopsignals import filesystem
from shopsignals.sources.feeds import ACCESS, Feed
from shopsignals.sources.parsing import select_valid_events, validate_lines
from shopsignals.sources.text import read_text

LAYOUTS = ("text", "log", "events")


def table_path(data_dir: str, table: Feed | str) -> str:
    """Return the path of a table in a directory of ``NAME.parquet`` tables."""
    return f"{str(data_dir).rstrip('/')}/{table.table if isinstance(table, Feed) else table}.parquet"


def read_log(spark: SparkSession, feed: Feed, data_dir: str) -> DataFrame:
    """Read events from the feed's log table in ``data_dir``."""
    return read_events(spark, feed, table_path(data_dir, feed), layout="log")


def read_events(
    spark: SparkSession,
    feed: Feed,
    source: str,
    layout: str | None = None,
    numbered: bool = True,
    zone: str = "UTC",
) -> DataFrame:
    """Read a feed's events from text files or a table, detecting the layout unless it is given.

    Assigning ``seq`` to the lines of text files takes an extra pass. Jobs that ignore arrival order
    can skip it with ``numbered=False``. ``zone`` is the time zone of access log lines.
    """
    layout = layout or detect_layout(spark, feed, source)
    if layout == "text" and not numbered:
        return to_events(
            spark.read.text(source, recursiveFileLookup=True).toDF("line"), feed, zone
        )
    return to_events(read_raw(spark, feed, source, layout), feed, zone)


def read_raw(
    spark: SparkSession, feed: Feed, source: str, layout: str | None = None
) -> DataFrame:
    """Read a source's raw rows using the declared schema. The result always includes ``seq``."""
    layout = layout or detect_layout(spark, feed, source)
    if layout == "text":
        return read_text(spark, source)
    return spark.read.schema(_get_declared_schema(feed, layout)).parquet(source)


def read_lines(spark: SparkSession, feed: Feed, source: str) -> DataFrame:
    """Read a feed's ``seq`` and ``line`` from text files or from a table that may contain multiple feeds."""
    if is_text(spark, source):
        return read_text(spark, source)
    df = spark.read.parquet(source)
    return (df.filter(col("feed") == feed.name) if "feed" in df.columns else df).select(
        "seq", "line"
    )


def stream_events(
    spark: SparkSession,
    feed: Feed,
    source: str,
    layout: str | None = None,
    files_per_batch: int | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Stream a feed's events as files arrive in the ``source`` directory.

    Lines from a streaming text source have no ``seq``, which is sufficient for counts. For jobs that
    depend on arrival order, ``streaming.landing`` assigns sequence numbers during ingestion.
    """
    layout = layout or detect_layout(spark, feed, source)
    reader = build_stream_reader(spark, files_per_batch)
    if layout == "text":
        return to_events(
            reader.text(source, recursiveFileLookup=True).toDF("line"), feed, zone
        )
    return to_events(
        reader.schema(_get_declared_schema(feed, layout)).parquet(
            source, recursiveFileLookup=True
        ),
        feed,
        zone,
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def to_events(raw_df: DataFrame, feed: Feed, zone: str = "UTC") -> DataFrame:
    """Convert rows of any layout to events.

    Malformed lines are expected in web server access logs and are skipped. In other feeds they fail
    the query to avoid silent data loss; the ingest jobs quarantine such lines instead.
    """
    if "line" in raw_df.columns:
        return select_valid_events(
            validate_lines(raw_df, feed, zone, nullable=True),
            feed,
            strict=feed is not ACCESS,
        )
    if feed.time_column in raw_df.columns:
        to_timestamp = (
            timestamp_millis if feed.time_column == "ts_ms" else timestamp_seconds
        )
        raw_df = raw_df.withColumn("event_ts", to_timestamp(feed.time_column))
    return raw_df.select(feed.event_columns)


def detect_layout(spark: SparkSession, feed: Feed, source: str) -> str:
    """Detect a source's layout from its files, raising ``ValueError`` if a table lacks the feed's columns."""
    if is_text(spark, source):
        return "text"
    actual_columns = spark.read.parquet(source, recursiveFileLookup=True).columns
    for layout, required_columns in (
        ("events", feed.event_columns),
        ("log", feed.log_columns),
    ):
        if set(required_columns) <= set(actual_columns):
            return layout
    raise ValueError(
        f"{source} has the columns {actual_columns}; the {feed.name} feed needs {feed.log_columns}"
    )


def is_text(spark: SparkSession, source: str) -> bool:
    """Return whether a source is text rather than Parquet, based on its first file's extension and magic bytes."""
    path = filesystem.find_first_data_file(spark, source)
    if path is None:
        raise FileNotFoundError(f"no data files in {source}")
    return not (
        path.endswith(".parquet")
        or filesystem.starts_and_ends_with(spark, path, b"PAR1")
    )


def _get_declared_schema(feed: Feed, layout: str) -> str:
    if layout not in LAYOUTS:
        raise ValueError(f"the layout must be one of {LAYOUTS}, got {layout!r}")
    return feed.event_schema if layout == "events" else feed.log_schema
