import os
from pathlib import Path

import pytest

from courtbook.operators.execution import MAX_GROUP_ROWS_SETTING
from courtbook.session import build_session
from courtbook.sources.workspace import SHARED_FOLDER_SETTING
from tests.support import odd_league
from tests.support.frames import settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "courtbook tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), odd_league.build())


@pytest.fixture(params=["small_data", "odd_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_groups(spark):
    """Treat any group of more than seven rows as too large for a single task."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "7"}):
        yield
