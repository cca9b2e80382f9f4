"""Helpers for building small test inputs. Times are given as seconds after 2024-01-01 00:00:00 UTC."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopsignals.sources.feeds import Feed

T0 = 1_704_067_200


def make_arrow_table(schema: str, records: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_column(index: int, field: pa.Field) -> list:
        values = [row[index] for row in records]
        if pa.types.is_timestamp(field.type):
            return [
                None if value is None else T0 * 10**6 + round(value * 10**6)
                for value in values
            ]
        return values

    return pa.table(
        [build_column(index, field) for index, field in enumerate(arrow_schema)],
        schema=arrow_schema,
    )


def table(spark: SparkSession, schema: str, records: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def add_sequence_numbers(records: Sequence[tuple], first_seq: int = 1) -> list[tuple]:
    return [(seq, *row) for seq, row in enumerate(records, first_seq)]


def events(spark: SparkSession, feed: Feed, records: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``feed`` events from tuples, adding a ``seq`` column numbered from 1 in input order."""
    return table(spark, feed.event_schema, add_sequence_numbers(records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, converting timestamps to seconds after ``T0``."""
    selected_df = df.select(*columns) if columns else df
    select_exprs = [
        (unix_micros(name) - T0 * 10**6) / 10**6 if dtype == "timestamp" else col(name)
        for name, dtype in selected_df.dtypes
    ]
    return sort_nulls_first(
        tuple(row) for row in selected_df.select(select_exprs).collect()
    )


def sort_nulls_first(records) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def behavior_event(
    behavior: str | None,
    time: float | None,
    user: int | None = 1,
    item: int | None = 1,
    category: int | None = 1,
):
    return user, item, category, behavior, time


def view(
    time: float | None,
    user: int | None = 1,
    item: int | None = 1,
    category: int | None = 1,
):
    return behavior_event("pv", time, user, item, category)


def request_event(
    time: float, url: str = "/", method: str = "GET", ip: str = "192.0.2.1"
):
    return ip, "-", time, method, url


def click(
    time: float | None,
    user: int | None = 1,
    ad: int | None = 1,
    province: str | None = "north",
):
    return user, ad, province, "town", time


def login_event(
    event_type: str | None,
    time: float | None,
    user: int | None = 1,
    ip: str | None = "192.0.2.1",
):
    return user, ip, event_type, time


def create(time: float | None, order: int | None = 1):
    return order, "create", "", time


def pay_event(time: float | None, order: int | None = 1, tx: str | None = "t"):
    return order, "pay", tx, time


def receipt(time: float | None, tx: str | None = "t", channel: str | None = "card"):
    return tx, channel, time
