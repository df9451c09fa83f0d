import os
import tempfile

import pytest

from pulseboard.session import get_session


def data_dir(scale: str) -> str:
    """Folder of one set of test tables: "sf0.001", "sf0.01", "sf0.1" or "odd"."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = get_session("local[8]", shuffle_partitions=8,
                    extra={"spark.pulseboard.output.dir": f"{out}/out",
                           "spark.sql.warehouse.dir": f"{out}/warehouse",
                           "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(f"{out}/checkpoints")
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
