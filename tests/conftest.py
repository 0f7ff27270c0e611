import uuid

import pytest

from tests import awkward
from tests.support import make_data_dir
from tillwatch.session import build_session
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Let small test datasets span multiple partitions, as large ones would.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        f"test_{uuid.uuid4().hex}",
        str(tmp_path / "warehouse"),
        partition_days=30,
        key_buckets=2,
    )


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a directory containing the smallest sample dataset with edge-case rows appended to every table."""
    return make_data_dir(tmp_path_factory.mktemp("data"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("empty"))
