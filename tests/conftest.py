import os
from pathlib import Path

import pytest

from tests import awkward
from trackform.operators.skew import HEAVY_KEY_ROWS_SETTING
from trackform.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold to split keys larger than an average task at a few dozen rows."""
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, "25")
    yield
    spark.conf.unset(HEAVY_KEY_ROWS_SETTING)
