import os
import tempfile

import pytest

from reelrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "reelrank-tests", shuffle_partitions=8,
                            spark__driver__memory="4g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
