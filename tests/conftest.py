import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark import SparkConf

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from tickwise.session import build_session

    extra = {"spark.driver.memory": "4g"}
    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tickwise-test-")
    session = build_session("tickwise-tests", master="local[4]", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def rows(df, order=None):
    out = df.orderBy(*order).collect() if order else df.collect()
    return [r.asDict() for r in out]
