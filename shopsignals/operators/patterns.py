"""Event pattern matching per key: adjacent pairs, followed-by matches, bursts and request/reply pairs.

Callers must filter out events with a null key or timestamp.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    last,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shopsignals.functions.times import Duration, to_micros, add_duration
from shopsignals.operators.timeline import EVENT_ORDER, first_after, last_before, scan
from shopsignals.operators.walk import SEGMENT_COLUMN, split_segments, stateful_scan


def find_adjacent_pairs(
    events: DataFrame,
    keys: Sequence[str],
    within: Duration,
    recall: Sequence[str] = (),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return events that occur less than ``within`` after the previous event for their key; pairs may overlap.

    The previous event's timestamp and ``recall`` columns are added as the struct ``previous``. Filter on
    either event after this call, so that intervening events break a pair. The time gap is signed,
    which matters when sorting by arrival order.
    """
    with_previous = scan(
        events, keys, order, {"previous": last_before(struct("event_ts", *recall))}
    )
    return with_previous.filter(
        col("event_ts") < add_duration("previous.event_ts", within)
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_trigger: Column,
    is_follow_up: Column,
    within: Duration,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Match each trigger event to the next follow-up event for its key, skipping other events in between.

    Adds ``next_ts`` (the follow-up's timestamp, or null if there is none), ``deadline_ts``, and ``in_time``,
    which is true if the follow-up came strictly before the deadline. One follow-up can match several triggers.
    """
    return (
        scan(
            events.filter(is_trigger | is_follow_up),
            keys,
            order,
            {"next_ts": first_after(when(is_follow_up, col("event_ts")))},
        )
        .filter(is_trigger)
        .withColumn("deadline_ts", add_duration("event_ts", within))
        .withColumn(
            "in_time", coalesce(col("next_ts") < col("deadline_ts"), lit(False))
        )
    )


def detect_bursts(
    events: DataFrame, keys: Sequence[str], is_match: Column, within: Duration
) -> DataFrame:
    """Return the keys, ``first_ts``, ``last_ts`` and ``cnt`` of each uncancelled burst of matching events.

    A matching event outside a burst starts one that ends ``within`` later, inclusive. A non-matching event
    in that interval cancels the burst, and the next matching event starts a new one. ``is_match`` must not be null.
    """
    flagged_events = events.select(
        *keys, "seq", unix_micros("event_ts").alias("time"), is_match.alias("member")
    )
    time, cancel_time = col("time"), col("cancel")
    # The next non-matching event's timestamp both identifies a run of matching events and ends its last burst.
    timestamp_counts = (
        scan(
            flagged_events,
            keys,
            ["time", "seq"],
            {"cancel": first_after(when(~col("member"), time))},
        )
        .filter(col("member") & ~cancel_time.eqNullSafe(time))
        .groupBy(*keys, "cancel", "time")
        .count()
    )
    simple_segments, stateful_segments = split_segments(
        timestamp_counts, [*keys, "cancel"], ["time"], time + to_micros(within)
    )
    segment_keys = [*keys, "cancel", SEGMENT_COLUMN]
    scan_fn = partial(_scan_bursts, length=to_micros(within))
    simple_bursts = simple_segments.groupBy(*segment_keys).agg(
        F.min(time), F.max(time), F.sum("count")
    )
    bursts = stateful_scan(
        stateful_segments,
        segment_keys,
        ["time"],
        scan_fn,
        "time bigint, last_time bigint, cnt bigint",
    ).union(simple_bursts)
    return bursts.filter(
        cancel_time.isNull() | (cancel_time > time + to_micros(within))
    ).select(
        *keys,
        timestamp_micros(time).alias("first_ts"),
        timestamp_micros("last_time").alias("last_ts"),
        "cnt",
    )


def _scan_bursts(
    instants: Iterator[tuple[int, int]], length: int
) -> Iterator[tuple[int, int, int]]:
    first_time, total = next(instants)
    last_time = first_time
    for time, count in instants:
        if time > first_time + length:
            yield first_time, last_time, total
            first_time, total = time, 0
        last_time, total = time, total + count
    yield first_time, last_time, total


def match_requests_to_replies(
    events: DataFrame, keys: Sequence[str], is_reply: Column, wait: Duration
) -> DataFrame:
    """Pair each key's requests and replies into exchanges, with at most one event pending at a time.

    When nothing is pending, a request stays pending for up to ``wait``, inclusive, and a reply only for
    its own timestamp. Meanwhile, events of the same type are ignored, and the first event of the other
    type closes the exchange. Returns the keys, the opening event's ``seq``, ``event_ts`` and
    ``is_reply``, and ``closed_ts``, which is null if the exchange timed out.

    Nothing times out within a single timestamp, so there the state follows from adjacent events: after two
    events of one type, that type is pending, and while types then alternate, it opens exchanges and the
    other closes them. The only state carried into a timestamp is whether a request is still pending. Each
    timestamp is evaluated for both initial states, and the actual one is resolved afterwards: in segments
    without a timeout, it is forward-filled from the last timestamp whose final state is the same for both.
    """
    flagged_events = events.select(
        *keys, "seq", unix_micros("event_ts").alias("time"), is_reply.alias("is_reply")
    )
    time = col("time")
    current_is_reply = col("is_reply")
    previous_is_reply = col("previous.is_reply")
    is_first_at_timestamp = ~time.eqNullSafe(col("previous.time"))
    is_run_start = is_first_at_timestamp | (current_is_reply == previous_is_reply)
    current_run_start = when(
        is_run_start,
        struct(current_is_reply, is_first_at_timestamp.alias("starts_instant")),
    )
    neighbour_aggs = {
        "previous": last_before(struct(time, current_is_reply)),
        "next_reply": first_after(when(current_is_reply, time)),
        "next_request": first_after(when(~current_is_reply, time)),
    }
    with_neighbours = scan(
        flagged_events,
        keys,
        ["time", "seq"],
        neighbour_aggs,
        {"previous_lead": last_before(current_run_start)},
    )

    def closes_exchange(
        event_is_reply: Column, run_start: Column, request_pending: Column
    ) -> Column:
        """Return whether an event closes an exchange, given the first event in its run of alternating types."""
        return when(
            request_pending & run_start["starts_instant"], event_is_reply
        ).otherwise(event_is_reply != run_start["is_reply"])

    def ends_with_pending_request(initially_pending: bool) -> Column:
        return max_by(
            ~current_is_reply
            & ~closes_exchange(
                current_is_reply,
                coalesce(current_run_start, "previous_lead"),
                lit(initially_pending),
            ),
            "seq",
        )

    timestamp_summaries = with_neighbours.groupBy(*keys, time).agg(
        bool_or(current_is_reply).alias("has_reply"),
        ends_with_pending_request(initially_pending=False).alias(
            "leaves_request_if_idle"
        ),
        ends_with_pending_request(initially_pending=True).alias(
            "leaves_request_if_awaited"
        ),
    )
    state_if_idle = col("leaves_request_if_idle")
    state_if_pending = col("leaves_request_if_awaited")
    simple_segments, stateful_segments = split_segments(
        timestamp_summaries,
        keys,
        ["time"],
        when(state_if_pending, time + to_micros(wait)),
    )
    preceding_window = (
        Window.partitionBy(*keys, SEGMENT_COLUMN)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled_state = (
        last(when(state_if_idle == state_if_pending, state_if_idle), ignorenulls=True)
        .over(preceding_window)
        .eqNullSafe(True)
    )
    scan_fn = partial(_scan_pending_requests, wait=to_micros(wait))
    scanned_states = stateful_scan(
        stateful_segments,
        [*keys, SEGMENT_COLUMN],
        ["time"],
        scan_fn,
        "time bigint, awaited boolean",
    ).drop(SEGMENT_COLUMN)
    initial_states = scanned_states.union(
        simple_segments.select(*keys, time, forward_filled_state)
    )

    request_pending = col("awaited")
    opens_exchange = when(is_first_at_timestamp, ~request_pending).otherwise(
        closes_exchange(previous_is_reply, col("previous_lead"), request_pending)
    )
    counterpart_time = when(current_is_reply, col("next_request")).otherwise(
        col("next_reply")
    )
    closed_time = when(
        counterpart_time <= time + when(current_is_reply, 0).otherwise(to_micros(wait)),
        counterpart_time,
    )
    opening_events = with_neighbours.join(initial_states, [*keys, "time"]).filter(
        opens_exchange
    )
    return opening_events.select(
        *keys,
        "seq",
        timestamp_micros(time).alias("event_ts"),
        current_is_reply,
        timestamp_micros(closed_time).alias("closed_ts"),
    )


def _scan_pending_requests(
    instants: Iterator[tuple[int, bool, bool, bool]], wait: int
) -> Iterator[tuple[int, bool]]:
    deadline = None
    for time, has_reply, state_if_idle, state_if_pending in instants:
        request_pending = deadline is not None and time <= deadline
        yield time, request_pending
        if has_reply or not request_pending:
            ends_pending = state_if_pending if request_pending else state_if_idle
            deadline = time + wait if ends_pending else None
