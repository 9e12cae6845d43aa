import os
import tempfile

import pytest

from plume.session import get_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; set in the environment.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", 8, app_name="plume-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="plume-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="plume-test-")
