import os
from pathlib import Path

import pytest

from openbell import build_session
from tests.helpers import write_tables
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        # Tasks must run without being able to import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("openbell-tests", os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "messy_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
