import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from lodestar.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="lodestar-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": checkpoints},
                            driver_memory="6g")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lodestar-test-")
