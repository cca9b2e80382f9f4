from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, when

from shopsignals.operators.patterns import detect_bursts, match_requests_to_replies
from shopsignals.operators.walk import stateful_scan
from tests.events import sort_nulls_first, rows, setting, table

SCHEMA = "key bigint, event_ts timestamp, seq bigint, flag boolean"


def make_dense_events(seed: int, flagged_share: float) -> list[tuple]:
    """Return sorted events with per-key rates from dozens per second to one every few seconds."""
    rng = random.Random(seed)
    seqs = rng.sample(range(10_000), 900)
    return sorted(
        (seq % 6, rng.randrange(3 ** (seq % 6 + 1)), seq, rng.random() < flagged_share)
        for seq in seqs
    )


def test_detect_bursts_matches_python_reference(spark, slicing):
    events = make_dense_events(1, flagged_share=0.85)
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        burst = []
        for _, time, _, is_flagged in [*key_events, (key, float("inf"), None, False)]:
            if burst and time > burst[0] + 2:
                expected.append((key, burst[0], burst[-1], len(burst)))
                burst = []
            burst = [*burst, time] if is_flagged else []
    assert rows(
        detect_bursts(table(spark, SCHEMA, events), ["key"], col("flag"), "2 seconds")
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize("reply_share", [0.15, 0.5])
def test_request_reply_pairs_match_python_reference(spark, slicing, reply_share):
    events = make_dense_events(2, reply_share)
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        pending = None
        for _, time, seq, is_reply in [*key_events, (key, float("inf"), None, False)]:
            if pending and time > pending[1] + (0 if pending[2] else 4):
                expected.append((key, *pending, None))
                pending = None
            if pending is None:
                pending = (seq, time, is_reply)
            elif pending[2] != is_reply:
                expected.append((key, *pending, time))
                pending = None
    assert rows(
        match_requests_to_replies(
            table(spark, SCHEMA, events), ["key"], col("flag"), "4 seconds"
        )
    ) == sort_nulls_first(expected)


def test_stateful_scan_preserves_state_across_arrow_batches(spark):
    def sum_times(events):
        yield (sum(time for (time,) in events),)

    events_df = spark.range(100).select(
        when(col("id") < 60, 2**63 - 1).alias("key"), col("id").alias("time")
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        totals = rows(
            stateful_scan(events_df, ["key"], ["time"], sum_times, "total bigint")
        )
    assert totals == [(None, sum(range(60, 100))), (2**63 - 1, sum(range(60)))]
