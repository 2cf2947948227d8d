import os

import pytest

from flatlens import settings
from flatlens.session import build_session
from tests.building import write_dirty_sources, override_spark_conf


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("flatlens-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory):
    """The medium dataset with extra nulls and duplicates, skewed district and id keys, and multiple files per table."""
    return write_dirty_sources(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so that small tables use the execution plans intended for large ones."""
    limits = {settings.MAX_TASK_VALUES: 20, settings.MAX_BROADCAST_BYTES: 0}
    with override_spark_conf(
        spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["direct", "distributed"])
def either_plan(request):
    """Run a test once with the default thresholds and once with ``tight_limits``."""
    if request.param == "distributed":
        request.getfixturevalue("tight_limits")
