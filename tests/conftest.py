import os
import tempfile

import pytest

from trailspark.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="trailspark-test-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="trailspark-out-")
