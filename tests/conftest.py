import os
from pathlib import Path

import pytest

from fieldcast.session import TASK_ROWS_SETTING, build_session
from tests.awkward import make_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # A time zone with daylight saving time exposes accidental conversions of TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("fieldcast tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def task_limit(spark):
    """Yield a function that sets the per-task row limit, above which groups are split."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_SETTING, str(max_rows))
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
