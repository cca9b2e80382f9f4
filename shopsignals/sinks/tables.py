"""Read and write result tables that are overwritten on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit
from pyspark.sql.types import StructType

from shopsignals import filesystem


def write_table(
    df: DataFrame, output: str, name: str, route_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the Parquet table ``output/name`` and return the written data.

    Only that table is overwritten, so jobs can share an output directory. If ``route_by`` is set, the
    table is partitioned by that column into ``output/name/column=value`` in a single pass.
    """
    path = f"{output}/{name}"
    df.write.parquet(path, mode="overwrite", partitionBy=route_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_reports(reports_df: DataFrame, output: str, name: str) -> DataFrame:
    """Write per-window reports as a table and as text files in ``{name}_text``.

    Reading the text files in file name order yields the reports in window order.
    """
    written_df = write_table(reports_df, output, name)
    # Strip the trailing newline, since the text writer appends one to every row.
    text_df = written_df.orderBy("window_end").select(
        left(col("report"), length("report") - 1)
    )
    text_df.write.mode("overwrite").text(f"{output}/{name}_text")
    return written_df


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(StructType.fromDDL(schema).fieldNames())
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
    )
