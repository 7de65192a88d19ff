import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtally.operators import skew
from airtally.sources.tables import Database
from airtally.sources.targets import DATABASE_ENV_VAR, WAREHOUSE_ENV_VAR
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a half-hour offset and DST, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def no_real_targets():
    """Unset the target environment variables so tests never write to a developer's real databases."""
    with pytest.MonkeyPatch.context() as patch:
        patch.delenv(DATABASE_ENV_VAR, raising=False)
        patch.delenv(WAREHOUSE_ENV_VAR, raising=False)
        yield


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Database(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lasting_targets(monkeypatch, database, warehouse):
    """Make jobs write to the ``database`` and ``warehouse`` fixtures instead of creating new targets."""
    monkeypatch.setenv(DATABASE_ENV_VAR, database.root)
    monkeypatch.setenv(WAREHOUSE_ENV_VAR, warehouse.root)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force large-cluster query plans by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "MIN_HEAVY_ROWS", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def _get_test_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
