import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    from riskfold.session import build_session
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskfold-ckpt-"))
    yield session
