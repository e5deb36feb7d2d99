import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[8]", app_name="tessera-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


@pytest.fixture(scope="session")
def data_root():
    def pick(name: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], name)
    return pick
