import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from nearcast.session import build_session
from tests import awkward
from tests.helpers import FORCE_SHUFFLE_SETTINGS

# The tests run many small query plans, so the JVM's optimizing JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "nearcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={base_dir}/derby.log",
            "spark.checkpoint.dir": f"{base_dir}/shared",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scattered(configure) -> None:
    """Simulate large inputs: disable auto-broadcast joins and make groups span partitions and Arrow batches."""
    configure(FORCE_SHUFFLE_SETTINGS)


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_export(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_export(tmp_path_factory.mktemp("empty"), {})
