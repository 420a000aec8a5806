import os
import tempfile

import pytest

from hammerprice.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="hammerprice-tests-")
    session = build_session(
        master="local[4]",
        app_name="hammerprice-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_root("sf0.01")
