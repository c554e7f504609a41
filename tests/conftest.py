import os
from pathlib import Path

import pytest

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Large memory pages and the optimising JIT compiler slow down runs of many tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        # Use a large UTC offset with daylight saving to verify results are time zone independent.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*, 2]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the snapshot directories for the standard, edge-case and empty datasets."""
    return {
        "usual": str(data_dir / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"),
            **awkward.generate_edge_case_tables(seed=1)
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["usual", "awkward", "empty"])
def snapshot(request, snapshots) -> str:
    return snapshots[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
