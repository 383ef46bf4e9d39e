import os
import tempfile

import pytest

from changelane.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        app="changelane-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cl-tests-")},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_DIR}/odd"
