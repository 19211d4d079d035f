import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ripple.session import build_session

    scratch = tempfile.mkdtemp(prefix="ripple-tests-")
    session = build_session(
        "local[8]", app_name="ripple-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
