"""Generate small log tables that cover edge cases. All data is synthetic, including the corrupt lines.

Values are drawn from narrow ranges, so ties, exact boundaries and hot keys are common. Every column except
``seq`` is nullable, and every log contains many duplicates of one event.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopsignals.sources import feeds
from tests.events import T0

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}
# Midnight UTC, midnight at UTC+8, the same times on later days, the Unix epoch and a pre-epoch time.
_BASE_TIME_OFFSETS = [0, 57_600, 86_400, 144_000, 259_200] * 2 + [-T0, -T0 - 200_000]
_GAP_SECONDS = [0, 0, 0, 60, 600, 660, 900, 1_800, 3_600]
# The last two user IDs collide on the same bit in the visitor bitmap.
_USER_IDS = [1, 1, 1, 2, 3, 5, -7, 2**63 - 1, -(2**63), 18_221_725, 83_967_803]
_IP_ADDRESSES = ["192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1", ""]
_TRANSACTION_IDS = ["a", "a", "a", "b", "c", "A", "a ", ""]
_TEXTS = ["n", "n", "N", "n ", "", "北"]
_NUMERIC_EDGE_CASES = [
    "",
    "+5",
    "-5",
    "007",
    " 5",
    "5 ",
    "5.0",
    "1e3",
    "٥",
    "2147483648",
    "9223372036854775808",
    "x",
    '"5"',
]
_INVALID_TIMESTAMPS = [
    "30/02/2024:00:00:00",
    "01/Jan/2024:00:00:00",
    "1/1/2024:00:00:00",
    "01/01/2024:24:00:00",
    "01/01/2024:00:00:60",
    "01/13/2024:00:00:00",
    "01/01/2024:00:00:00Z",
    "",
]


def write_edge_case_logs(output_dir: Path, seed: int = 1, size: int = 600) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_event_time() -> int:
        return (
            T0
            + choice(_BASE_TIME_OFFSETS)
            + choice(_GAP_SECONDS)
            + choice([-16, -4, -1, -1, 0, 0, 0, 1, 1, 2, 5])
        )

    def write_table(name: str, schema: str, rows: list[tuple]) -> None:
        arrow_schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(", "))
        )
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def generate_events(make_fields: Callable[[], tuple]) -> list[tuple]:
        """Return events in approximate event-time order, with the event time as the last field."""
        events = [(*make_fields(), random_event_time()) for _ in range(size)]
        events += events[:1] * (size // 4)
        events.sort(
            key=lambda event: event[-1] + choice([0, 0, 0, 0, 3, 30, 90, 700, 5_000])
        )
        return events

    def add_seq(rows: list[tuple]) -> list[tuple]:
        return [(position * position - 50, *row) for position, row in enumerate(rows)]

    def write_log(feed: feeds.Feed, make_fields: Callable[[], tuple]) -> None:
        events = generate_events(make_fields)
        if feed.time_column == "ts_ms":
            events = [
                (*event[:-1], event[-1] * 1_000 + choice([-1, 0, 1, 999]))
                for event in events
            ]
        events_with_nulls = [
            tuple(None if rng.random() < 0.03 else value for value in event)
            for event in events
        ]
        write_table(feed.table, feed.log_schema, add_seq(events_with_nulls))

    def make_access_line(ip: str, method: str, url: str, epoch_seconds: int) -> str:
        timestamp = datetime.fromtimestamp(epoch_seconds, timezone.utc).strftime(
            "%d/%m/%Y:%H:%M:%S"
        )
        line = f"{ip} - - {choice([timestamp] * 150 + _INVALID_TIMESTAMPS)} +0800 {method} {url}"
        return choice(
            [line] * 60
            + [
                "",
                line[:25],
                line.replace(" ", "\t"),
                line.replace(" ", "  ", 1),
                f"{line} 200",
            ]
        )

    def make_landing_row() -> tuple[str, str, str]:
        feed = choice(feeds.LANDING_FEEDS)
        fields = [
            choice(_TEXTS if dtype == "string" else ["12"] * 40 + _NUMERIC_EDGE_CASES)
            for dtype in feed.fields.values()
        ]
        line = ",".join(
            [
                *fields,
                choice(
                    [str(random_event_time())] * 40
                    + ["0", "-0", "253402300799", "253402300800", *_NUMERIC_EDGE_CASES]
                ),
            ]
        )
        feed_name = choice([feed.name] * 30 + ["access", "Order", "", "a/b é"])
        return (
            feed_name,
            choice(["1.csv", "2.csv", "_x y%", ""]),
            choice([line] * 20 + ["", line[:4], f"{line},x", f"{line},"]),
        )

    behaviors = ["pv"] * 8 + ["cart"] * 3 + ["buy", "buy", "fav", "PV", "pv ", ""]
    write_log(
        feeds.BEHAVIOR,
        lambda: (
            choice(_USER_IDS),
            choice([1, 1, *range(-1, 14)]),
            choice([1, 1, 2, 3]),
            choice(behaviors),
        ),
    )
    write_log(
        feeds.AD_CLICKS,
        lambda: (
            choice([1] * 30 + _USER_IDS),
            choice([1] * 9 + [2]),
            choice(_TEXTS),
            "c",
        ),
    )
    login_results = ["fail"] * 12 + ["success"] * 3 + ["FAIL", "locked"]
    write_log(
        feeds.LOGINS,
        lambda: (choice(_USER_IDS), choice(_IP_ADDRESSES), choice(login_results)),
    )
    order_event_types = ["create"] * 5 + ["pay"] * 4 + ["modify", "PAY"]
    write_log(
        feeds.ORDERS,
        lambda: (
            choice([choice(_USER_IDS), rng.randrange(90)]),
            choice(order_event_types),
            choice(_TRANSACTION_IDS),
        ),
    )
    write_log(
        feeds.RECEIPTS,
        lambda: (
            choice([*_TRANSACTION_IDS, "d"]),
            choice(["card", "wallet", "Wallet"]),
        ),
    )
    marketing_actions = ["CLICK", "PURCHASE", "UNINSTALL", "uninstall"]
    write_log(
        feeds.MARKETING,
        lambda: (
            choice("uvwxyz"),
            choice(marketing_actions),
            choice(["store", "store", ""]),
        ),
    )

    urls = ["/", "/", "/a", "/A", "/a?b=1,2", "/é", "/～", "/\U0001f600", ""]
    requests = generate_events(
        lambda: (
            choice(_IP_ADDRESSES),
            choice(["GET"] * 8 + ["POST", "get"]),
            choice(urls),
        )
    )
    write_table(
        feeds.ACCESS.table,
        feeds.ACCESS.log_schema,
        add_seq([(make_access_line(*request),) for request in requests]),
    )
    write_table(
        feeds.LANDING_TABLE,
        feeds.LANDING_SCHEMA,
        add_seq([make_landing_row() for _ in range(size)]),
    )
    fraud_labels = [(1, True), (2, False), (3, None), (5, True), (404, False)]
    write_table(
        feeds.FRAUD_LABELS_TABLE,
        feeds.FRAUD_LABELS_SCHEMA,
        fraud_labels if size else [],
    )
    return str(output_dir)
