import os

import pytest

from shelfmark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "shelfmark-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
