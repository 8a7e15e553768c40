import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logtables.session import prepare


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="logtables-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logtables-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work + "/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
