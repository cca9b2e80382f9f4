from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopsignals.operators.timeline import SLICE_ROWS_CONF_KEY
from shopsignals.session import build_session
from tests.events import setting
from tests.odd_logs import write_edge_case_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Without Hadoop's native library, the default checkpoint settings spawn a process per file.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Use a time zone with DST and a half-hour offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("shopsignals-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_logs(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, spark):
    """Run a test twice: without slicing, and with every key that has more than a few rows sliced as a hot key."""
    with setting(
        spark, SLICE_ROWS_CONF_KEY, 7 if request.param == "sliced keys" else 10**9
    ):
        yield
