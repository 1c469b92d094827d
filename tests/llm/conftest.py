import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    return lambda name: f"{os.environ['TEST_DATA_DIR']}/{name}"
