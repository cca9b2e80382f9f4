"""Comparing results with the SQL statements that lie beside the library's code."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import shopsignals


def load_sql(name: str) -> str:
    (path,) = Path(shopsignals.__file__).parent.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def connect(data_dir: str | Path, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view for every table in a folder, and for the given results."""
    database = duckdb.connect(config={"memory_limit": "4GB"})
    for path in Path(data_dir).glob("*.parquet"):
        database.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    for name, result in results.items():
        database.register(name, _to_naive_utc_timestamps(result.toArrow()))
    return database


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, allow_empty: bool = True
) -> None:
    """The result has the statement's columns, types and rows, in any order."""
    with connect(data_dir, actual=result) as database:
        database.sql(f"CREATE TEMP TABLE expected AS {sql}")
        actual, expected = (
            _column_types(database, name) for name in ("actual", "expected")
        )
        assert actual == expected, f"columns {actual} instead of {expected}"
        columns = ", ".join(
            f'round("{name}", 9)' if kind == "DOUBLE" else f'"{name}"'
            for name, kind in actual
        )

        def only_in(one: str, other: str) -> list[tuple]:
            difference = database.sql(
                f"SELECT {columns} FROM {one} EXCEPT ALL SELECT {columns} FROM {other}"
            )
            return difference.limit(5).fetchall()

        surplus = only_in("actual", "expected")
        missing = only_in("expected", "actual")
        assert (
            not surplus and not missing
        ), f"surplus rows: {surplus}; missing rows: {missing}"
        assert (
            allow_empty or database.sql("FROM expected LIMIT 1").fetchall()
        ), "the input does not exercise this query"


def _column_types(
    database: duckdb.DuckDBPyConnection, name: str
) -> list[tuple[str, str]]:
    relation = database.table(name)
    return list(zip(relation.columns, map(str, relation.types)))


def _to_naive_utc_timestamps(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(kind) else kind
        for kind in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
