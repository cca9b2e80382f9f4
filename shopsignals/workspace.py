"""Scratch directories on the cluster's shared file system, and helpers to materialize or cache intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from shopsignals import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchScopeStack(threading.local):
    """Thread-local stack of open scratch scopes, innermost last."""

    def __init__(self) -> None:
        self.open: list[ExitStack] = []

    def __reduce__(self) -> tuple:
        """Pickle as an empty stack: functions are serialized with their globals, but executors have no open scopes."""
        return type(self), ()


_scope_stack = _ScratchScopeStack()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in the shared directory, deleted when its ``scratch_scope`` or the application ends."""
    scratch_dir = f"{get_shared_dir(spark)}/shopsignals-{label}-{uuid.uuid4().hex}"
    filesystem.create_temp_directory(spark, scratch_dir)
    if _scope_stack.open:
        _scope_stack.open[-1].callback(
            filesystem.release_temporary_folder, spark, scratch_dir
        )
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. They must not be read afterwards."""
    with ExitStack() as scope:
        _scope_stack.open.append(scope)
        scope.callback(_scope_stack.open.pop)
        yield


def materialize(
    rows: DataFrame, label: str, release_shuffles: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives the planner size statistics
    for choosing a join strategy. With ``release_shuffles``, Spark deletes the write's shuffle
    files immediately instead of at the next garbage collection.
    """
    return materialize_result(rows.sparkSession, lambda: rows, label, release_shuffles)


def materialize_result(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    label: str,
    release_shuffles: bool = False,
) -> DataFrame:
    """Like ``materialize``, but for the result of ``compute``. Its intermediate scratch tables are then deleted."""
    path = f"{create_scratch_dir(spark, label)}/rows"
    with scratch_scope():
        df = compute()
        with (
            setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true")
            if release_shuffles
            else nullcontext()
        ):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
