import os
import tempfile

import pytest

from tunestack.session import local_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tunestack-tests-")
    s = local_session("tunestack-tests", cores=4, checkpoint_dir=os.path.join(scratch, "checkpoints"),
                      shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tunestack-out-")
