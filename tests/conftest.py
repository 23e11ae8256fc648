import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from churnspark.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]", app_name="churnspark-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
           "spark.checkpoint.dir": f"{scratch}/checkpoints",
           "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def store(spark):
    from churnspark.session import fresh_store_path
    from churnspark.sources.tables import TableStore
    return TableStore(spark, fresh_store_path(spark, "test"))


def rows(df, *cols):
    """Collected rows as plain tuples, optionally of some columns."""
    if cols:
        df = df.select(*cols)
    return [tuple(r) for r in df.collect()]
