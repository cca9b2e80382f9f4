from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

import pytest
from pyspark.sql.functions import col

from shopsignals.functions.hashing import bit_offset
from shopsignals.functions.times import (
    floor_div,
    to_local_date,
    to_micros,
    add_duration,
    to_utc_date,
    format_utc,
)
from tests.events import rows, table


@pytest.mark.parametrize(
    "duration, expected",
    [
        ("1 hour", 3_600_000_000),
        ("-15 seconds", -15_000_000),
        ("1 millisecond", 1_000),
        (timedelta(days=2), 172_800_000_000),
    ],
)
def test_to_micros_converts_durations(duration, expected):
    assert to_micros(duration) == expected


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    values = [-7, -5, 0, 7, 2**62 + 1]
    quotients = table(spark, "n bigint", [(n,) for n in values]).select(
        floor_div(col("n"), 5).alias("q")
    )
    assert rows(quotients) == [(n // 5,) for n in values]


def test_dates_roll_over_at_midnight_in_target_time_zone(spark):
    timestamps = table(spark, "t timestamp", [(-1,), (57_599,), (57_600,)])
    assert rows(
        timestamps.select(
            to_utc_date("t").alias("utc"), to_local_date("t", "+08:00").alias("local")
        )
    ) == [
        (date(2023, 12, 31), date(2024, 1, 1)),
        (date(2024, 1, 1), date(2024, 1, 1)),
        (date(2024, 1, 1), date(2024, 1, 2)),
    ]


def test_time_functions_ignore_dst_in_session_time_zone(spark):
    # 2024-03-10 02:30 falls in the daylight saving gap of the test session's time zone.
    dst_gap_seconds = 69 * 86_400 + 9_000
    timestamps = table(spark, "t timestamp", [(dst_gap_seconds,)])
    result = timestamps.select(
        format_utc("t").alias("text"), add_duration("t", "1 day").alias("later")
    )
    assert rows(result) == [("2024-03-10 02:30:00", dst_gap_seconds + 86_400)]


@pytest.mark.parametrize(
    "bits, multiplier", [(2**29, 61), (64, 61), (1_000_003, 131), (2**50, 2**31 - 1)]
)
def test_bit_offsets_match_reference_polynomial_hash(spark, bits, multiplier):
    ids = [-(2**63), -1, 0, 7, 1_234_567_890_123, 2**63 - 1]
    expected = [
        (
            n,
            reduce(
                lambda acc, byte: (acc * multiplier + byte) % bits, str(n).encode(), 0
            ),
        )
        for n in ids
    ]
    users = table(spark, "id bigint", [(n,) for n in ids])
    assert (
        rows(users.withColumn("offset", bit_offset(col("id"), bits, multiplier)))
        == expected
    )
