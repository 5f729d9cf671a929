import os
import tempfile

import pytest

from cognilake.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="cognilake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="cognilake-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
