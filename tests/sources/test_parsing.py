"""Test log line parsing and validation. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from shopsignals.sources.feeds import ACCESS, BEHAVIOR, MARKETING, ORDERS
from shopsignals.sources.parsing import (
    select_valid_events,
    validate_lines,
    validate_mixed_lines,
)
from tests.events import add_sequence_numbers, rows, table

BEHAVIOR_LINES = {
    "7,301,12,pv,1704067200": None,
    "+7,-301,0012,,0,extra,": None,
    "7,301,12,pv,253402300799": None,
    "": "too_few_fields",
    "x,301,12,pv": "too_few_fields",
    "7;301;12;pv;1704067200": "too_few_fields",
    "user_id,item_id,category_id,behavior,ts": "bad_number",
    ",301,12,pv,1704067200": "bad_number",
    " 7,301,12,pv,1704067200": "bad_number",
    '"7",301,12,pv,1704067200': "bad_number",
    "٧,301,12,pv,1704067200": "bad_number",
    "7\u2028,301,12,pv,1704067200": "bad_number",
    "9223372036854775808,301,12,pv,1704067200": "bad_number",
    "7,301,2147483648,pv,1704067200": "bad_number",
    "7,301,12,pv,": "bad_time",
    "7,301,12,pv,-1": "bad_time",
    "7,301,12,pv,1704067200.0": "bad_time",
    "7,301,12,pv,1704067200000": "bad_time",
    "7,301,12,pv,9223372036854775807": "bad_time",
}
ACCESS_LINES = {
    "192.0.2.1 - - 29/02/2024:23:59:59 +0000 GET /": None,
    "   01/01/2024:00:00:00   / 200": None,
    "192.0.2.1 - - 01/01/2024:00:00:00 +0000 GET": "too_few_fields",
    "192.0.2.1 - - 01/01/2024:00:00:00 +0000 GET  /": "too_few_fields",
    "192.0.2.1\t-\t-\t01/01/2024:00:00:00\t+0000\tGET\t/": "too_few_fields",
    "192.0.2.1  - - 01/01/2024:00:00:00 +0000 GET /": "bad_time",
    "192.0.2.1 - - 29/02/2023:00:00:00 +0000 GET /": "bad_time",
    "192.0.2.1 - - 01/Jan/2024:00:00:00 +0000 GET /": "bad_time",
    "192.0.2.1 - - 1/1/2024:00:00:00 +0000 GET /": "bad_time",
    "192.0.2.1 - - 01/01/2024:24:00:00 +0000 GET /": "bad_time",
    "192.0.2.1 - - 01/01/2024:00:00:60 +0000 GET /": "bad_time",
}


def make_lines_df(spark, *lines):
    return table(
        spark,
        "seq bigint, line string",
        add_sequence_numbers([(line,) for line in lines]),
    )


@pytest.mark.parametrize(
    "feed, reasons",
    [(BEHAVIOR, BEHAVIOR_LINES), (ACCESS, ACCESS_LINES)],
    ids=["csv", "access"],
)
def test_validation_reports_first_matching_rejection_reason(spark, feed, reasons):
    assert (
        dict(
            rows(validate_lines(make_lines_df(spark, *reasons), feed), "line", "reason")
        )
        == reasons
    )


def test_mixed_lines_are_validated_against_their_feed_schema(spark):
    records = [("behavior", *entry) for entry in BEHAVIOR_LINES.items()]
    records += [("access", *entry) for entry in ACCESS_LINES.items()]
    records.append(("Behavior", "7,301,12,pv,1704067200", "unknown_feed"))
    validated_df = validate_mixed_lines(
        table(spark, "feed string, line string, expected string", records),
        [BEHAVIOR, ACCESS],
    )
    assert rows(validated_df.filter("NOT reason <=> expected")) == []


def test_string_fields_are_preserved_and_empty_strings_become_null(spark):
    validated_df = validate_lines(
        make_lines_df(spark, "1,create,,1704067200", '+01, "Pay" ,007,1704067260'),
        ORDERS,
    )
    assert rows(select_valid_events(validated_df, ORDERS)) == [
        (1, 1, "create", None, 0),
        (2, 1, ' "Pay" ', "007", 60),
    ]


def test_marketing_timestamps_are_parsed_as_epoch_milliseconds(spark):
    validated_df = validate_lines(
        make_lines_df(spark, "u,CLICK,store,1704067200250"), MARKETING
    )
    assert rows(select_valid_events(validated_df, MARKETING)) == [
        (1, "u", "CLICK", "store", 0.25)
    ]


def test_access_timestamps_use_configured_time_zone_and_ignore_logged_offset(spark):
    validated_df = validate_lines(
        make_lines_df(spark, "192.0.2.1 9 - 01/01/2024:08:00:03 -0500 get /p?a=1"),
        ACCESS,
        "Asia/Shanghai",
    )
    assert rows(select_valid_events(validated_df, ACCESS)) == [
        (1, "192.0.2.1", "9", 3, "get", "/p?a=1")
    ]


def test_strict_mode_raises_on_malformed_line_even_if_filtered_downstream(spark):
    validated_df = validate_lines(
        make_lines_df(spark, "7,301,12,pv,1704067200", "7,301,12,buy,soon"), BEHAVIOR
    )
    with pytest.raises(
        SparkRuntimeException,
        match="malformed behavior line .bad_time.: 7,301,12,buy,soon",
    ):
        select_valid_events(validated_df, BEHAVIOR, strict=True).filter(
            "behavior = 'pv' AND event_ts IS NOT NULL"
        ).count()
