"""A partitioned Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from shopsignals import filesystem
from shopsignals.functions.times import Duration, floor_div, to_micros
from shopsignals.sinks.tables import read_table
from shopsignals.workspace import cached

_PARTITION_COLUMN = "part"


def time_partition(column: str, length: Duration) -> Column:
    """Return a partition expression that buckets a timestamp column into intervals of ``length``."""
    return floor_div(unix_micros(column), to_micros(length))


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by key, with a single writer at a time.

    ``partition`` is an integer expression derived from the key, with low enough cardinality to collect.
    An upsert reads and rewrites only the affected partitions. It stages their full new contents first,
    so a failure during the overwrite loses no data and the next upsert completes the pending write.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition: Column

    def read(self) -> DataFrame:
        """Return all rows without writing. Partitions that are still being replaced are read from staging."""
        if not filesystem.is_flag_set(self.spark, self._publishing):
            return self._published().drop(_PARTITION_COLUMN)
        staged_df = self._staged()
        return (
            self._published()
            .filter(~col(_PARTITION_COLUMN).isin(self.partitions_of(staged_df)))
            .drop(_PARTITION_COLUMN)
            .unionByName(staged_df)
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the keys in ``df``, whether or not they are stored yet."""
        return [
            partition for (partition,) in df.select(self.partition).distinct().collect()
        ]

    def read_for_update(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Complete any interrupted upsert, then read the given partitions (all by default). For the writer only."""
        self._publish()
        df = self._published()
        return (
            df
            if partitions is None
            else df.filter(col(_PARTITION_COLUMN).isin(*partitions))
        ).drop(_PARTITION_COLUMN)

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._partitioned(df).write.parquet(
            self.path, mode="append", partitionBy=_PARTITION_COLUMN
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert ``updates_df``, replacing all existing rows with matching keys."""
        with cached(updates_df):
            partitions = self.partitions_of(updates_df)
            if partitions:
                unchanged_df = self.read_for_update(partitions).join(
                    updates_df, list(self.key), "left_anti"
                )
                self.replace_partitions(unchanged_df.unionByName(updates_df))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` via staging, for data derived from ``read_for_update``."""
        if not filesystem.exists(self.spark, self.path):
            self.rebuild_partitions(df)
            return
        df.write.parquet(self._staging, mode="overwrite")
        filesystem.write_flag(self.spark, self._publishing, True)
        self._publish()

    def rebuild_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without staging, for data a rerun can recompute from another source."""
        writer = self._partitioned(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=_PARTITION_COLUMN)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_upsert/staged"

    @property
    def _publishing(self) -> str:
        return f"{self.path}/_upsert/publishing"

    def _partitioned(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(_PARTITION_COLUMN, self.partition.cast("bigint"))
        # Rebalancing writes one file for a small partition and several for a large one, instead of one per
        # task. It requires adaptive query execution, which is disabled for stateful streams.
        is_adaptive = self.spark.conf.get("spark.sql.adaptive.enabled") == "true"
        return df.hint("rebalance", _PARTITION_COLUMN) if is_adaptive else df

    def _staged(self) -> DataFrame:
        return read_table(self.spark, self._staging, self.schema)

    def _published(self) -> DataFrame:
        return read_table(
            self.spark, self.path, f"{self.schema}, {_PARTITION_COLUMN} bigint"
        )

    def _publish(self) -> None:
        if filesystem.is_flag_set(self.spark, self._publishing):
            self.rebuild_partitions(self._staged())
            filesystem.write_flag(self.spark, self._publishing, False)
