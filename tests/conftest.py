"""Shared test fixtures."""

import pytest

from groundswell.operators.skew import ROWS_PER_TASK_SETTING
from groundswell.runtime import LASTING_PARTITIONS_SETTING, build_session
from groundswell.sources.store import Store
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """A small local SparkSession. Its time zone is far from UTC to verify that no result depends on it."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Queries on a few rows finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            LASTING_PARTITIONS_SETTING: "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_tasks(spark):
    """Limit each task to 100 rows per group and disable adaptive partition coalescing."""
    settings = {
        ROWS_PER_TASK_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["one_task_per_group", "groups_split_over_tasks"])
def any_task_size(request):
    """Run a test twice: with one task per group, and with groups split across tasks."""
    if request.param == "groups_split_over_tasks":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """A folder with a small edge-case version of every input table."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
