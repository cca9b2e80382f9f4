"""Stateful streaming versions of the sequence patterns in ``operators.patterns`` and ``operators.joins``.

Adjacent-event, burst and FIFO patterns need only seconds of lookback. Their events are sharded by ``seq``,
re-emitted (marked ``seen``) while within the lookback, and evaluated by the batch operators, so hot keys stay
distributed. Open matches are tracked separately, from one summary row per key and timestamp. Request-reply
events are sharded and evaluated the same way, but the only history they need is each key's pending request.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from shopsignals.functions.times import Duration, to_micros
from shopsignals.operators.joins import lookup_join
from shopsignals.operators.timeline import running_count, scan
from shopsignals.streaming.output import StateShards
from shopsignals.streaming.state import (
    combine,
    epoch_time,
    process_in_event_time,
    load,
    apply_with_sharded_state,
    save_state,
    with_event_ts,
)

# Number of tasks each key's rows are salted across. The rows they match against are replicated once per bucket.
SALT_BUCKETS = 3
# Events are summarised in seq ranges of 2 ** _RANGE_BITS values, which are sharded regardless of key.
_RANGE_BITS = 20


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    within: Duration,
    shards: StateShards,
    salt_buckets: int,
) -> DataFrame:
    """Emit each ``first`` event once resolved, with whether the next ``then`` event was ``in_time`` and its ``next_time``.

    A key's ``first`` events are salted across ``salt_buckets`` shards. Its ``then`` timestamps are replicated to each.
    """
    pattern_events = events.where(first | then).select(
        *keys, epoch_time(), "seq", then.alias("is_then")
    )
    is_then = col("is_then")
    merged = combine(
        pattern_events.withColumn("own_seq", when(~is_then, col("seq"))), seq="max"
    ).drop("own_seq")
    salts = when(is_then, lit(list(range(salt_buckets)))).otherwise(
        array(pmod(xxhash64("seq"), lit(salt_buckets)))
    )
    resolve = partial(_resolve_followed_by, keys=list(keys), within=to_micros(within))
    salted = merged.withColumn("salt", explode(salts))
    return process_in_event_time(
        salted,
        shards(*keys, "salt"),
        resolve,
        to_micros(within) - 1,
        "in_time boolean, next_time bigint",
    )


def _resolve_followed_by(
    rows: pd.DataFrame, watermark: int, keys: list[str], within: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    rows, key_ends = _sort_by_key_and_time(rows, keys)
    time = rows["time"].to_numpy()
    is_then = rows["is_then"].to_numpy()
    next_then_idx = _find_next_true_index(is_then)
    next_time = time.take(next_then_idx, mode="clip")
    in_time = (next_then_idx < key_ends) & (next_time < time + within)
    is_resolved = in_time | (time + within <= watermark)
    return (
        rows.assign(in_time=in_time, next_time=next_time)[~is_then & is_resolved],
        rows[~is_then & ~is_resolved],
    )


def track_request_replies(
    events: DataFrame, key: str, is_reply: Column, wait: Duration, shards: StateShards
) -> DataFrame:
    """Track request-reply state. Pass each output batch to ``extract_request_reply_events`` for the events to evaluate.

    The outcome for events with the same key and timestamp depends on their order, so a summary covers only
    consecutive events: those in one batch and one range of ``seq``, which increases across batches.
    """
    rows = events.select(key, epoch_time(), "seq", is_reply.alias("is_reply"))
    seq_ranges = rows.withColumn(
        "shard", shards(shiftright("seq", _RANGE_BITS))
    ).groupBy("shard")
    summaries = seq_ranges.applyInPandas(
        lambda pdf: _compact_request_reply_events(pdf.drop(columns="shard"), key),
        rows.schema.toNullable(),
    )
    find_open = partial(_find_open_requests, keys=[key], wait=to_micros(wait))
    return _release_with_open_summaries(
        rows, summaries, key, find_open, 0, shards, patience=to_micros(wait)
    )


def extract_request_reply_events(released: DataFrame) -> DataFrame:
    """Return the newly released events and the pending requests, each of which serves as its own summary row."""
    return with_event_ts(released.drop("seen", "is_summary"))


def _compact_request_reply_events(rows: pd.DataFrame, key: str) -> pd.DataFrame:
    """Keep at most five events per key, timestamp and ``seq`` range, preserving the pending state for any prior state.

    In the last run of same-type events, only the first two can open an exchange. Before that run, two consecutive
    events of one type leave that type pending, and the alternating events after them cancel out in pairs.
    """
    rows = rows.sort_values([key, "time", "seq"])
    is_reply = rows["is_reply"].to_numpy()
    positions = np.arange(len(rows))
    range_ids = rows["seq"].to_numpy() >> _RANGE_BITS
    is_group_start = ~rows.duplicated([key, "time"]).to_numpy() | (
        range_ids != np.roll(range_ids, 1)
    )
    is_repeat = ~is_group_start & (is_reply == np.roll(is_reply, 1))
    group_starts = positions[is_group_start]
    group_ends = positions[np.roll(is_group_start, -1)]
    last_run_starts = np.maximum.accumulate(positions * ~is_repeat)[group_ends]
    prefix_ends = np.maximum(last_run_starts - 1, group_starts)
    alternation_starts = np.maximum.accumulate(
        positions * (is_group_start | is_repeat)
    )[prefix_ends]
    unpaired = prefix_ends[is_reply[prefix_ends] != is_reply[alternation_starts]]
    retained_positions = (
        alternation_starts - is_repeat[alternation_starts],
        alternation_starts,
        unpaired,
        last_run_starts,
        np.minimum(last_run_starts + 1, group_ends),
    )
    return rows.iloc[np.unique(np.concatenate(retained_positions))]


def _find_open_requests(
    rows: pd.DataFrame, watermark: int, keys: list[str], wait: int
) -> pd.DataFrame:
    rows, key_ends = _sort_by_key_and_time(rows, keys)
    time = rows["time"].to_numpy()
    is_reply = rows["is_reply"].to_numpy()
    deadline = np.where(is_reply, time, time + wait)
    match_idx = np.where(
        is_reply, _find_next_true_index(~is_reply), _find_next_true_index(is_reply)
    )
    is_matched = (match_idx < key_ends) & (
        time.take(match_idx, mode="clip") <= deadline
    )

    # If a row opens an exchange, the next exchange opens after its match or, if unmatched, at the first row past its deadline.
    ranks = np.unique(np.concatenate([time, deadline]), return_inverse=True)[1].reshape(
        2, -1
    )
    opens_exchange = _mark_reachable(
        np.where(
            is_matched,
            match_idx + 1,
            np.searchsorted(*(key_ends << 32 | ranks), side="right"),
        )
    )
    return rows[opens_exchange & ~is_matched & (deadline >= watermark)]


def release_with_lookback(
    events: DataFrame, lookback: Duration, shards: StateShards
) -> DataFrame:
    """Release events as the watermark advances, each time re-emitting those from the preceding ``lookback``."""
    return process_in_event_time(
        _with_epoch_time(events),
        shards("seq"),
        partial(_emit_and_retain_lookback, lookback=to_micros(lookback)),
    )


def _emit_and_retain_lookback(
    rows: pd.DataFrame, watermark: int, lookback: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rows, rows[rows["time"] >= watermark - lookback]


def _release_with_open_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    key: str,
    find_open: Callable,
    lookback: int,
    shards: StateShards,
    patience: int = 0,
) -> DataFrame:
    """Like ``release_with_lookback``, plus the ``is_summary`` rows that ``find_open`` retained at the previous release."""

    def emit_and_retain(
        buffered: pd.DataFrame, watermark: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        is_summary = buffered["is_summary"]
        retained = _emit_and_retain_lookback(
            buffered[~is_summary], watermark, lookback
        )[1], find_open(buffered[is_summary], watermark)
        return buffered[~is_summary | buffered["seen"]], pd.concat(retained)

    event_rows = rows.withColumn("is_summary", lit(False))
    all_rows = event_rows.unionByName(
        summaries.withColumn("is_summary", lit(True)), allowMissingColumns=True
    )
    return process_in_event_time(
        all_rows,
        when(col("is_summary"), shards(key)).otherwise(shards("seq")),
        emit_and_retain,
        patience,
    )


def track_bursts(
    events: DataFrame,
    key: str,
    condition: Column,
    within: Duration,
    shards: StateShards,
) -> DataFrame:
    """Track bursts of events matching ``condition``. Pass each output batch to ``extract_burst_events``."""
    rows = _with_epoch_time(events.withColumn("member", condition))
    summaries = combine(rows.select(key, "time", "seq", "member"), seq="max")
    return _release_with_open_summaries(
        rows,
        summaries,
        key,
        partial(_find_open_bursts, key=key, within=to_micros(within)),
        to_micros(within),
        shards,
    )


def extract_burst_events(released: DataFrame, key: str) -> DataFrame:
    """Return the newly released events and the earlier events of bursts that were still open."""
    burst_starts = released.where("is_summary").select(key, col("time").alias("since"))
    open_burst_events = lookup_join(
        released.where("seen AND NOT is_summary"), burst_starts, [key], "inner"
    ).where("time >= since")
    return with_event_ts(
        released.where("NOT seen").unionByName(open_burst_events.drop("since"))
    )


def _find_open_bursts(
    rows: pd.DataFrame, watermark: int, key: str, within: int
) -> pd.DataFrame:
    recent = _filter_recent_keys(rows, key, watermark - within).sort_values(
        ["time", "seq"]
    )
    open_bursts = {}
    for index, key_value, time, is_member in recent[
        [key, "time", "member"]
    ].itertuples():
        if not is_member:
            open_bursts.pop(key_value, None)
        elif key_value not in open_bursts or time > open_bursts[key_value][1]:
            open_bursts[key_value] = index, time + within
    return rows.loc[[index for index, end in open_bursts.values() if end >= watermark]]


def track_fifo_queues(
    events: DataFrame,
    key: str,
    is_left: str,
    left_wait: Duration,
    right_wait: Duration,
    shards: StateShards,
) -> DataFrame:
    """Track FIFO matching state. Pass each output batch to ``extract_queued_events`` for the events to match."""
    rows = _with_epoch_time(events).withColumn("waiting", lit(1).cast("bigint"))
    waits = (to_micros(right_wait), to_micros(left_wait))
    summaries = combine(
        rows.select(key, "time", is_left, "seq", "waiting"), seq="min", waiting="sum"
    )
    return _release_with_open_summaries(
        rows,
        summaries,
        key,
        partial(_find_unmatched_events, key=key, is_left=is_left, waits=waits),
        max(waits),
        shards,
    )


def extract_queued_events(released: DataFrame, key: str, is_left: str) -> DataFrame:
    """Return the newly released events and those still queued, which are the last by ``seq`` at their timestamp."""
    group_keys = [key, "time", is_left]
    pending_counts = released.where("is_summary").select(
        *group_keys, col("waiting").alias("unserved")
    )
    seen_events = released.where("seen AND NOT is_summary").withColumn(
        "recency", bitwise_not("seq")
    )
    ranked = lookup_join(
        scan(seen_events, group_keys, ["recency"], {"from_last": running_count()}),
        pending_counts,
        group_keys,
        "inner",
    )
    return with_event_ts(
        released.where("NOT seen").union(
            ranked.where("from_last <= unserved").select(released.columns)
        )
    )


def _find_unmatched_events(
    rows: pd.DataFrame, watermark: int, key: str, is_left: str, waits: tuple[int, int]
) -> pd.DataFrame:
    recent = _filter_recent_keys(rows, key, watermark - max(waits))
    group_keys = [key, "time", is_left]
    summaries = recent.assign(
        waiting=recent.groupby(group_keys)["waiting"].transform("sum")
    ).drop_duplicates(group_keys)
    summaries = summaries.sort_values(
        ["time", is_left], ascending=[True, False], ignore_index=True
    )
    sides = summaries[is_left].to_numpy(bool)
    counts = summaries["waiting"].to_numpy(copy=True)
    deadlines = summaries["time"].to_numpy() + np.take(waits, sides)
    queues: dict[object, deque[int]] = {}
    for index, key_value, time in summaries[[key, "time"]].itertuples():
        queue = queues.setdefault(key_value, deque())
        while queue and counts[index] and sides[queue[0]] != sides[index]:
            counts[[index, queue[0]]] -= min(counts[index], counts[queue[0]]) * (
                deadlines[queue[0]] >= time
            )
            if counts[index]:
                queue.popleft()
        if counts[index]:
            queue.append(index)
    return summaries.assign(waiting=counts)[(counts > 0) & (deadlines >= watermark)]


def track_previous_matches(
    events: DataFrame, key: str, condition: Column, shards: StateShards
) -> DataFrame:
    """For each key in a batch, emit the ``seq`` and ``time`` of its last arrival before the batch, if it met ``condition``."""
    arrivals = events.select(key, epoch_time(), "seq", condition.alias("member"))
    update_state = partial(_update_previous_match_state, key=key)
    return apply_with_sharded_state(
        combine(arrivals, seq="max"),
        shards(key),
        update_state,
        arrivals.schema.toNullable().toDDL(),
    )


def _update_previous_match_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, key: str
) -> Iterator[pd.DataFrame]:
    latest = (
        pd.concat(arrivals)
        .drop(columns="shard")
        .sort_values("seq")
        .drop_duplicates(key, keep="last")
    )
    previous_matches = load(state)[0] if state.exists else latest[:0]
    has_new_event = previous_matches[key].isin(latest[key])
    save_state(
        state, pd.concat([previous_matches[~has_new_event], latest[latest["member"]]])
    )
    yield previous_matches[has_new_event]


def _with_epoch_time(events: DataFrame) -> DataFrame:
    return events.select("*", epoch_time()).drop("event_ts")


def _sort_by_key_and_time(
    rows: pd.DataFrame, keys: list[str]
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows sorted by key, time and ``seq``, and for each row the exclusive end index of its key's group."""
    rows = rows.sort_values([*keys, "time", "seq"])
    return (
        rows,
        _find_next_true_index(~rows.duplicated(keys, keep="last").to_numpy()) + 1,
    )


def _find_next_true_index(mask: np.ndarray) -> np.ndarray:
    """For each position, return the first index at or after it where ``mask`` is true, or ``len(mask)`` if there is none."""
    return np.minimum.accumulate(np.where(mask, np.arange(len(mask)), len(mask))[::-1])[
        ::-1
    ]


def _mark_reachable(successors: np.ndarray) -> np.ndarray:
    """Return a mask of the positions reachable from index 0 via ``successors``, using pointer doubling."""
    visited = np.arange(len(successors) + 1) == 0
    jumps = np.append(successors, len(successors))
    while not visited[-1]:
        visited[jumps[visited]] = True
        jumps = jumps[jumps]
    return visited[:-1]


def _filter_recent_keys(rows: pd.DataFrame, key: str, min_time: int) -> pd.DataFrame:
    """Keep all rows of keys with an event at or after ``min_time``. Other keys cannot have open matches."""
    return rows[rows[key].isin(rows.loc[rows["time"] >= min_time, key])]
