"""Schema definitions for the log feeds.

Regardless of storage layout, analyses read each log as *events* with the columns ``seq`` (a unique
sequence number in arrival order), the feed's own fields, and the timestamp ``event_ts``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False, repr=False)
class Feed:
    """Schema and storage metadata for one log type.

    ``name`` identifies the feed in landing files and ``table`` is its log table name. ``fields`` follow
    their order in a text line; the timestamp comes last unless listed explicitly. ``time_column`` is the
    log table's epoch time column; a feed without one is stored as unparsed lines.
    """

    name: str
    table: str
    fields: dict[str, str]
    time_column: str | None = "ts"

    def __repr__(self) -> str:
        return self.name

    @property
    def event_columns(self) -> list[str]:
        return list(self._event_types)

    @property
    def event_schema(self) -> str:
        return _schema(self._event_types)

    @property
    def log_columns(self) -> list[str]:
        return list(self._log_types)

    @property
    def log_schema(self) -> str:
        return _schema(self._log_types)

    @property
    def _event_types(self) -> dict[str, str]:
        return {"seq": "bigint", **self.fields, "event_ts": "timestamp"}

    @property
    def _log_types(self) -> dict[str, str]:
        if self.time_column is None:
            return {"seq": "bigint", "line": "string"}
        return {"seq": "bigint", **self.fields, self.time_column: "bigint"}


def _schema(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


BEHAVIOR = Feed(
    "behavior",
    "behavior_log",
    {
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
    },
)
AD_CLICKS = Feed(
    "ad_click",
    "ad_click_log",
    {"user_id": "bigint", "ad_id": "bigint", "province": "string", "city": "string"},
)
LOGINS = Feed(
    "login", "login_log", {"user_id": "bigint", "ip": "string", "event_type": "string"}
)
ORDERS = Feed(
    "order",
    "order_log",
    {"order_id": "bigint", "event_type": "string", "tx_id": "string"},
)
RECEIPTS = Feed("receipt", "receipt_log", {"tx_id": "string", "pay_channel": "string"})
MARKETING = Feed(
    "marketing",
    "marketing_log",
    {"user_id": "string", "behavior": "string", "channel": "string"},
    time_column="ts_ms",
)
ACCESS = Feed(
    "access",
    "access_log",
    {
        "ip": "string",
        "user_id": "string",
        "event_ts": "timestamp",
        "method": "string",
        "url": "string",
    },
    time_column=None,
)

FEEDS = {
    feed.name: feed
    for feed in (BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS, MARKETING, ACCESS)
}

# Feeds that land as comma-separated files, and the table that archives their raw lines.
LANDING_FEEDS = (BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
LANDING_TABLE = "landing_lines"
LANDING_SCHEMA = "seq bigint, feed string, file_name string, line string"

# Manual fraud labels for users who clicked ads; ``is_fraud`` is null while undecided.
FRAUD_LABELS_TABLE = "clicker_reviews"
FRAUD_LABELS_SCHEMA = "user_id bigint, is_fraud boolean"
