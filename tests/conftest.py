import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import DATA_DIR, SAMPLE_SALT


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerscope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("ledgerscope.salt", SAMPLE_SALT)
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerscope-case-")
