"""Output location and trigger settings for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, sequence, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopsignals import filesystem
from shopsignals.functions.times import Duration, to_interval_string
from shopsignals.sinks import console
from shopsignals.sinks.tables import read_table
from shopsignals.workspace import cached, scratch_scope, setting

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StateShards:
    """Hash partitioning of a job's keyed state into a fixed number of shards."""

    count: int

    def __call__(self, *columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(self.count))

    def all(self) -> Column:
        return sequence(lit(0), lit(self.count - 1))


@dataclass(frozen=True)
class StreamOutput:
    """Output directory for one job's tables and checkpoints.

    ``every`` is the trigger interval. If it is unset, the job processes the available data and stops.
    With ``echo``, appended rows are also printed, labelled with their table and route.
    With ``keep_late``, counts, item rankings and the band join record their late events, as detectors always
    do. This requires caching each batch and must be set when the job first starts.
    """

    folder: str
    every: Duration | None = None
    echo: bool = False
    keep_late: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def checkpoint(self, job_name: str) -> str:
        return f"{self.folder}/_checkpoints/{job_name}"

    def shards(
        self, spark: SparkSession, job_name: str, per_partition: int = 2
    ) -> StateShards:
        """Return a job's state shards. Like the shuffle partition count, the shard count is fixed on the first run."""
        marker_prefix = f"{self.checkpoint(job_name)}/shards="
        if marker_paths := filesystem.glob_paths(spark, f"{marker_prefix}*"):
            return StateShards(int(marker_paths[0].rpartition("=")[2]))
        num_shards = per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
        filesystem.create_directory(spark, f"{marker_prefix}{num_shards}")
        return StateShards(num_shards)

    def publish(self, df: DataFrame, table: str) -> list[StreamingQuery]:
        """Append a stream to a Parquet table with exactly-once semantics."""
        queries = [self._writer(df, table).format("parquet").start(self.path(table))]
        if self.echo:
            queries += self.for_each_batch_of(
                [df],
                f"{table}_console",
                lambda _, batch_df: console.show(batch_df, table),
            )
        return queries

    def for_each_batch(
        self, df: DataFrame, job_name: str, handler: BatchHandler, mode: str = "append"
    ) -> list[StreamingQuery]:
        """Run ``handler`` on every micro-batch. After a failure it is retried on the same batch.

        Scratch tables are cleaned up after each batch, so a job can run indefinitely.
        """
        return [
            self._writer(df, job_name)
            .outputMode(mode)
            .foreachBatch(scratch_scope()(handler))
            .start()
        ]

    def for_each_batch_of(
        self,
        streams: Sequence[DataFrame],
        job_name: str,
        handler: Callable[..., None],
        mode: str = "append",
    ) -> list[StreamingQuery]:
        """Run stateful ``streams`` as one query, calling ``handler(batch_id, *batches)`` with one batch per stream."""
        names = [f"stream_{index}" for index in range(len(streams))]
        wrapped = (
            df.select(struct(*df.columns).alias(name))
            for df, name in zip(streams, names)
        )
        merged = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Materializing the batch commits its state. Adaptive query execution can then be
                # re-enabled in the query's own session to handle skewed join keys.
                batch_df.count()
                with setting(
                    batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
                ):
                    handler(
                        batch_id,
                        *(
                            batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
                            for name in names
                        ),
                    )

        return self.for_each_batch(merged, job_name, process_batch, mode)

    def append(
        self, df: DataFrame, table: str, batch_id: int, route_by: str | None = None
    ) -> None:
        """Write a batch to a table as a new partition, or as one partition per value of ``route_by``.

        Each partition is committed atomically by a rename. Retries skip existing partitions, so a
        job that streams from the table never sees the same rows under new file names.
        """
        if self.echo:
            console.show(
                df, table if route_by is None else concat(lit(f"{table}/"), route_by)
            )
        spark, path = df.sparkSession, self.path(table)
        if route_by is not None:
            existing_partitions = filesystem.glob_paths(
                spark, f"{path}/{route_by}=*/batch={batch_id}"
            )
            df = df.filter(
                ~col(route_by).isin(
                    [
                        partition_path.split("/")[-2].partition("=")[2]
                        for partition_path in existing_partitions
                    ]
                )
            )
        elif filesystem.exists(spark, f"{path}/batch={batch_id}"):
            return
        writer = df.withColumn("batch", lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            path,
            mode="overwrite",
            partitionBy=[route_by, "batch"] if route_by else "batch",
        )

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        return read_table(spark, self.path(table), schema)

    def _writer(self, df: DataFrame, job_name: str) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint(job_name))
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=to_interval_string(self.every))


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until a job's queries have terminated. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
