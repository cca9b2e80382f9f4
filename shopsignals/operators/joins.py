"""Key- and time-based joins: lookup joins, band joins, as-of joins and one-to-one event pairing."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import (
    MICROS_PER_SECOND,
    Duration,
    floor_div,
    to_micros,
)
from shopsignals.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    running_count,
    scan,
)
from shopsignals.operators.walk import SEGMENT_COLUMN, split_segments, stateful_scan

# Time bucket width, in bands. Wider buckets replicate fewer rows but need more comparisons for a hot key.
_BANDS_PER_BUCKET = 4
_ASOF_ORDER = ("event_ts", "_tie", "seq")


def prepare_for_skew_join(table: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregated ``table`` for a join with rows that may be skewed on ``key``.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides read directly from a
    shuffle, and a table that is already partitioned by the key is not reshuffled. Passing the key through a
    generator hides that partitioning from the planner. Broadcast joins are not affected.
    """
    return table.withColumn(key, explode(array(key)))


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with an aggregated ``table`` that has one row per key."""
    return df.join(prepare_for_skew_join(table, keys[0]), list(keys), how)


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower: Duration,
    upper: Duration,
    salt_factor: int = 1,
) -> DataFrame:
    """Join rows with the same key where ``right_time - left_time`` is between ``lower`` and ``upper``, inclusive.

    The join key includes a time bucket, so a hot key is spread across partitions and its rows are compared
    only with rows close in time. On watermarked streams the time bounds let Spark evict old state.

    Streaming joins have no AQE to handle skew from large bursts of duplicates. A ``salt_factor`` above 1 hashes the
    two sides to the rows and columns of a square grid of that size, so each pair is matched in exactly one cell.
    """
    lower_micros = to_micros(lower)
    upper_micros = to_micros(upper)
    if lower_micros > upper_micros:
        raise ValueError(f"the band is empty: {lower!r} to {upper!r}")
    bucket_width = (
        max(upper_micros - lower_micros, MICROS_PER_SECOND) * _BANDS_PER_BUCKET
    )
    left_epoch = unix_micros(left_time)
    bucket_range = sequence(
        floor_div(left_epoch + lower_micros, bucket_width),
        floor_div(left_epoch + upper_micros, bucket_width),
    )
    left_bucketed = left.withColumn("_reach", explode(bucket_range))
    right_bucketed = right.withColumn(
        "_bucket", floor_div(unix_micros(right_time), bucket_width)
    ).withColumnRenamed(key, "_key")
    earliest, latest = (
        col(left_time) + lit(timedelta(microseconds=bound))
        for bound in (lower_micros, upper_micros)
    )
    condition = [
        col(key) == col("_key"),
        col("_reach") == col("_bucket"),
        col(right_time) >= earliest,
        col(right_time) <= latest,
    ]
    if salt_factor > 1:
        left_salt, right_salt = (
            pmod(F.hash(*side.columns), lit(salt_factor))
            for side in (left_bucketed, right_bucketed)
        )
        left_bucketed = left_bucketed.withColumn(
            "_cell",
            explode(array(*(left_salt * salt_factor + n for n in range(salt_factor)))),
        )
        right_bucketed = right_bucketed.withColumn(
            "_place",
            explode(array(*(n * salt_factor + right_salt for n in range(salt_factor)))),
        )
        condition.append(col("_cell") == col("_place"))
    return left_bucketed.join(right_bucketed, condition).drop(
        "_key", "_reach", "_bucket", "_cell", "_place"
    )


def asof_timeline(
    left: DataFrame, right: DataFrame, keys: Sequence[str], forward: bool = False
) -> Timeline:
    """Build the ``Timeline`` for an ``asof_join`` from its two inputs, or from cheaper upstream DataFrames."""
    return Timeline.measure(
        _union_asof_sides(left, right, keys, forward), keys, _ASOF_ORDER
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    forward: bool = False,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Add a ``match`` struct to each left event: the latest right event with the same key at or before its time.

    With ``forward``, match the earliest right event at or after that time. Timestamp ties between right
    events are broken by ``seq``. ``match`` is null if there is no such event or a key is null. Both sides
    are unioned and sorted once, so no candidate pairs are generated.
    """
    timeline = timeline or asof_timeline(left, right, keys, forward)
    find_nearest = first_after if forward else last_before
    scanned = timeline.scan(
        _union_asof_sides(left, right, keys, forward),
        {"match": find_nearest(col("_candidate"))},
    )
    return scanned.filter(col("_candidate").isNull()).select(*left.columns, "match")


def _union_asof_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], forward: bool
) -> DataFrame:
    payload = struct(*(name for name in right.columns if name not in keys))
    candidates = right.filter(all_not_null(*keys)).select(
        *keys,
        "event_ts",
        "seq",
        lit(forward).alias("_tie"),
        payload.alias("_candidate"),
    )
    return left.withColumn("_tie", lit(not forward)).unionByName(
        candidates, allowMissingColumns=True
    )


def pair_by_rank(events: DataFrame, key: str, is_left: str) -> DataFrame:
    """Pair each key's n-th left event with its n-th right event, in event-time order.

    Returns the key and the structs ``left`` and ``right``; one of them is null for an unmatched event.
    """
    is_left_event = col(is_left)
    counts = {
        "_lefts": running_count(is_left_event),
        "_rights": running_count(~is_left_event),
    }
    ranked = scan(events, [key], ["event_ts", "seq", is_left], counts)
    slot = when(is_left_event, col("_lefts")).otherwise(col("_rights"))
    return _pair_by_slot(
        ranked.select(*events.columns, slot.alias("_slot")), key, is_left
    )


def pair_first_come(
    events: DataFrame, key: str, is_left: str, left_wait: Duration, right_wait: Duration
) -> DataFrame:
    """Pair events one-to-one in FIFO order, returning the same columns as ``pair_by_rank``.

    Each key's events are ordered by time, then left before right, then ``seq``. An event matches the oldest
    pending event on the other side, or else stays pending for up to its side's wait, inclusive.
    Events are paired by slot number. In segments where nothing expires, slots come from a running count;
    in the others, the per-timestamp counts go through a stateful scan that simulates the queue.
    """
    timed = events.withColumns(
        {"_time": unix_micros("event_ts"), "_is_right": ~col(is_left)}
    )
    arrival_keys = [key, "_time", "_is_right"]
    waits = (to_micros(left_wait), to_micros(right_wait))
    expires_at = col("_time") + when(col("_is_right"), waits[1]).otherwise(waits[0])
    simple_segments, stateful_segments = split_segments(
        timed.groupBy(*arrival_keys).count(), [key], arrival_keys[1:], expires_at
    )
    side_window = Window.partitionBy(key, SEGMENT_COLUMN, "_is_right").orderBy("_time")
    simple_offsets = simple_segments.withColumn(
        "_taken", F.sum("count").over(side_window) - col("count")
    ).drop("count")
    schema = "_time bigint, _is_right boolean, _taken bigint"
    slot_offsets = simple_offsets.unionByName(
        stateful_scan(
            stateful_segments,
            [key, SEGMENT_COLUMN],
            arrival_keys[1:],
            partial(_assign_slots, waits=waits),
            schema,
        )
    )
    ranked = scan(timed, arrival_keys, ["seq"], {"_place": running_count()}).join(
        slot_offsets, arrival_keys
    )
    slot = struct(SEGMENT_COLUMN, col("_taken") + col("_place"))
    return _pair_by_slot(
        ranked.select(*events.columns, slot.alias("_slot")), key, is_left
    )


def _assign_slots(
    arrivals: Iterator[tuple[int, bool, int]], waits: tuple[int, int]
) -> Iterator[tuple[int, bool, int]]:
    """Assign consecutive slots on each side, skipping slots whose event on the other side has expired."""
    slot_offsets = [0, 0]
    pending = deque(), deque()
    for time, side, count in arrivals:
        for queue_side, queue in enumerate(pending):
            while queue and queue[0][0] < time:
                slot_offsets[1 - queue_side] = max(
                    slot_offsets[1 - queue_side], queue.popleft()[1]
                )
        yield time, side, slot_offsets[side]
        slot_offsets[side] += count
        pending[side].append((time + waits[side], slot_offsets[side]))


def _pair_by_slot(slotted_events: DataFrame, key: str, is_left: str) -> DataFrame:
    event = struct(
        *(
            name
            for name in slotted_events.columns
            if name not in (key, is_left, "_slot")
        )
    )
    side_conditions = {"left": col(is_left), "right": ~col(is_left)}
    pairs = slotted_events.groupBy(key, "_slot").agg(
        *(
            first(when(condition, event), ignorenulls=True).alias(name)
            for name, condition in side_conditions.items()
        )
    )
    return pairs.drop("_slot")
