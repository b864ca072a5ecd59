import tempfile

import pytest

from radarlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "radarlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="radarlake-test-ckpt-"))
    yield session
    session.stop()
