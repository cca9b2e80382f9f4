"""Validation and parsing of raw log lines, for both batch and streaming DataFrames.

Spark's CSV reader trims, unquotes and accepts many number formats. These logs have no quoting and
their text must stay verbatim, so lines are split and validated with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    size,
    split,
    struct,
    substring,
    timestamp_millis,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    when,
)

from shopsignals.sources.feeds import ACCESS, LANDING_FEEDS, Feed

# 9999-12-31 23:59:59 UTC. Larger values indicate a timestamp in the wrong unit.
MAX_EPOCH_SECONDS = 253_402_300_799

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The web server writes timestamps as dd/MM/yyyy:HH:mm:ss.
_ACCESS_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
# Index of each field among the space-separated tokens of an access log line.
_ACCESS_TOKEN_INDEXES = {"ip": 0, "user_id": 1, "event_ts": 3, "method": 5, "url": 6}

_TOKENS_COLUMN = "_tokens"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that does not match its feed's format."""


def validate_lines(
    lines_df: DataFrame, feed: Feed, zone: str = "UTC", nullable: bool = False
) -> DataFrame:
    """Parse the ``line`` column, adding the feed's typed fields and a rejection ``reason``.

    ``reason`` is null for a valid line, otherwise the first applicable of ``too_few_fields``,
    ``bad_number`` and ``bad_time``. Extra fields are ignored. With ``nullable``, an empty numeric or
    timestamp field in a comma-separated line is accepted as null, as in an exported log table.
    ``zone`` is the time zone of access log lines, whose own zone label is unreliable.
    """
    fields = _fields(feed, zone)
    reason = _get_rejection_reason(feed, {name: col(name) for name in fields}, nullable)
    return (
        _parse_once(lines_df, _tokenize_line(feed), fields)
        .withColumn("reason", reason)
        .drop(_TOKENS_COLUMN)
    )


def validate_mixed_lines(
    lines_df: DataFrame, feeds: Sequence[Feed] = LANDING_FEEDS, zone: str = "UTC"
) -> DataFrame:
    """Add ``event_ts`` and ``reason`` to lines from multiple feeds, identified by the ``feed`` column.

    Lines from a feed not in ``feeds`` are rejected as ``unknown_feed``.
    """
    tokens = lit(None)
    event_ts = lit(None)
    reason = lit("unknown_feed")
    for feed in feeds:
        is_feed = col("feed") == feed.name
        fields = _fields(feed, zone)
        tokens = when(is_feed, _tokenize_line(feed)).otherwise(tokens)
        event_ts = when(is_feed, fields["event_ts"]).otherwise(event_ts)
        reason = when(is_feed, _get_rejection_reason(feed, fields)).otherwise(reason)
    return _parse_once(lines_df, tokens, {"event_ts": event_ts, "reason": reason}).drop(
        _TOKENS_COLUMN
    )


def select_valid_events(
    validated_df: DataFrame, feed: Feed, strict: bool = False
) -> DataFrame:
    """Return the event columns of valid lines. With ``strict``, a rejected line fails the query."""
    columns = [name for name in feed.event_columns if name in validated_df.columns]
    if not strict:
        return validated_df.filter(col("reason").isNull()).select(columns)
    error_message = format_string(
        f"malformed {feed.name} line (%s): %s", "reason", "line"
    )
    # Evaluate the check in a generator so a pushed-down filter cannot drop the line before it is checked.
    event = when(col("reason").isNull(), struct(columns)).otherwise(
        raise_error(error_message)
    )
    return validated_df.select(inline(array(event)))


def filter_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNotNull())


def _parse_once(
    lines_df: DataFrame, tokens: Column, parsed_columns: Mapping[str, Column]
) -> DataFrame:
    # The generator blocks predicate pushdown. Without it, each downstream filter on a parsed value
    # would be rewritten in terms of the raw line and split that line again.
    parsed_df = lines_df.withColumn(_TOKENS_COLUMN, tokens).withColumns(
        dict(parsed_columns)
    )
    return parsed_df.select(
        *lines_df.columns, _TOKENS_COLUMN, inline(array(struct(*parsed_columns)))
    )


def _tokenize_line(feed: Feed) -> Column:
    return split("line", " " if feed is ACCESS else ",")


def _fields(feed: Feed, zone: str) -> dict[str, Column]:
    """Return a typed column expression for each field; malformed numbers and timestamps become null."""
    if feed is ACCESS:
        tokens = {
            name: get(_TOKENS_COLUMN, position)
            for name, position in _ACCESS_TOKEN_INDEXES.items()
        }
        return {**tokens, "event_ts": _parse_access_time(tokens["event_ts"], zone)}
    fields = {}
    for position, (name, data_type) in enumerate(feed.fields.items()):
        token = get(_TOKENS_COLUMN, position)
        fields[name] = when(
            token != "" if data_type == "string" else token.rlike(_INTEGER_PATTERN),
            token.try_cast(data_type),
        )
    return {
        **fields,
        "event_ts": _parse_epoch_time(get(_TOKENS_COLUMN, len(feed.fields)), feed),
    }


def _get_rejection_reason(
    feed: Feed, fields: Mapping[str, Column], nullable: bool = False
) -> Column:
    if feed is ACCESS:
        is_url_missing = coalesce(fields["url"], lit("")) == ""
        return when(is_url_missing, "too_few_fields").when(
            fields["event_ts"].isNull(), "bad_time"
        )
    reason = when(size(_TOKENS_COLUMN) < len(fields), "too_few_fields")
    for position, (name, value) in enumerate(fields.items()):
        if feed.fields.get(name) != "string":
            is_invalid = (
                value.isNull() & (get(_TOKENS_COLUMN, position) != "")
                if nullable
                else value.isNull()
            )
            reason = reason.when(
                is_invalid, "bad_time" if name == "event_ts" else "bad_number"
            )
    return reason


def _parse_epoch_time(token: Column, feed: Feed) -> Column:
    units_per_second = 1_000 if feed.time_column == "ts_ms" else 1
    value = token.try_cast("bigint")
    is_valid = token.rlike(_INTEGER_PATTERN) & value.between(
        0, (MAX_EPOCH_SECONDS + 1) * units_per_second - 1
    )
    return when(is_valid, timestamp_millis(value * (1_000 // units_per_second)))


def _parse_access_time(token: Column, zone: str) -> Column:
    day, month, year = (
        substring(token, start, length) for start, length in ((1, 2), (4, 2), (7, 4))
    )
    hour, minute, second = (
        substring(token, start, 2).try_cast("int") for start in (12, 15, 18)
    )
    epoch_days = unix_date(concat_ws("-", year, month, day).try_cast("date")).cast(
        "bigint"
    )
    local_ts = timestamp_seconds(((epoch_days * 24 + hour) * 60 + minute) * 60 + second)
    return when(token.rlike(_ACCESS_TIME_PATTERN), to_utc_timestamp(local_ts, zone))
