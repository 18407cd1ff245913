import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import support


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("keyflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return support.tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return support.tables_dir("odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return support.duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return support.duck(odd)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
