import os
from pathlib import Path

import pytest

from broadloom.cluster import session_setting
from broadloom.session import build_session
from tests import small_study
from tests.brute_force import BruteForce


@pytest.fixture(scope="session")
def spark():
    # Use four cores and retry failed tasks once.
    session = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shared_data() -> Path:
    """Return the directory containing the generated datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return the path to TEST_DATA_SET under TEST_DATA_DIR if set; otherwise generate a small study."""
    if name := os.environ.get("TEST_DATA_SET"):
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)
    return small_study.write(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="session")
def truth(data_dir) -> BruteForce:
    return BruteForce(data_dir)


@pytest.fixture
def setting(spark):
    """Return a helper that overrides one session setting within a ``with`` block."""
    return lambda key, value: session_setting(spark, key, str(value))
