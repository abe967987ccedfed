import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from clickembed.limits import ConfigLimit
from clickembed.session import build_session
from tests.odd_tables import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "clickembed-tests",
        {
            # Allow one retry per task so that tests can simulate executor loss.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root: str) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return copy_with_edge_case_rows(
        data_dir, str(tmp_path_factory.mktemp("odd-tables"))
    )


@pytest.fixture(scope="session")
def larger_data_dir(tables_root: str) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark configuration for one test."""
    overridden_keys = []

    def set_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def set_limits(configure: Callable) -> Callable[[dict[ConfigLimit, int]], None]:
    """Lower size limits for one test, so that small inputs exercise the code paths meant for large inputs."""
    return lambda limits: configure(
        {limit.key: str(value) for limit, value in limits.items()}
    )
