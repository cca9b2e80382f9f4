"""Streaming detection of abandoned carts, early enough to send a purchase reminder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, add_duration
from shopsignals.plans.behavior import is_buy, is_cart
from shopsignals.plans.shoppers.analysis import CART_TIMEOUT, USER_ITEM_KEYS
from shopsignals.sources.feeds import BEHAVIOR
from shopsignals.streaming.clock import (
    IN_ORDER_DELAY,
    require_arrival_order,
    apply_watermark,
)
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.patterns import SALT_BUCKETS, match_followed_by
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.state import MicroBatch, publish_in_event_time

CARTS_SCHEMA = "seq bigint, user_id bigint, item_id bigint, cart_ts timestamp, deadline_ts timestamp"


def start_abandoned_carts(
    behavior: DataFrame,
    output: StreamOutput,
    within: Duration = CART_TIMEOUT,
    delay: Duration = IN_ORDER_DELAY,
    spread: int = SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Append an add-to-cart event to ``abandoned_carts`` as soon as its deadline passes without a purchase."""
    require_arrival_order(behavior)
    events = apply_watermark(behavior, delay).filter(
        (is_cart() | is_buy()) & all_not_null(*USER_ITEM_KEYS)
    )
    shards = output.shards(behavior.sparkSession, "abandoned_carts")

    def write_batch(micro_batch: MicroBatch, resolved_carts: DataFrame) -> None:
        cart_ts = timestamp_micros("time")
        columns = (
            "seq",
            *USER_ITEM_KEYS,
            cart_ts.alias("cart_ts"),
            add_duration(cart_ts, within).alias("deadline_ts"),
        )
        output.append(
            resolved_carts.filter(~col("in_time")).select(*columns),
            "abandoned_carts",
            micro_batch.batch_id,
        )

    carts = match_followed_by(
        events, USER_ITEM_KEYS, is_cart(), is_buy(), within, shards, spread
    )
    return publish_in_event_time(events, output, "abandoned_carts", write_batch, carts)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior log and return the add-to-cart events with no purchase within an hour."""
    return replay_logs(spark, data_dir, start_abandoned_carts, BEHAVIOR).read(
        spark, "abandoned_carts", CARTS_SCHEMA
    )
