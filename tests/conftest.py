import os
import tempfile

import pytest

from urbanflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", partitions=8, app="urbanflow-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="urbanflow-test-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
