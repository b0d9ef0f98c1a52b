import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from salesnest import SalesTables, Store, build_session
from salesnest.plans import sizing
from tests import datasets
from tests.shuffles import SHUFFLE_PARTITIONS
from tests.support import LARGE_TABLE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), datasets.EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("shop"), datasets.SHOP_ROWS)


@pytest.fixture(scope="session")
def shop(spark, shop_folder) -> SalesTables:
    return SalesTables.in_folder(spark, shop_folder)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def large_tables(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def plans(spark, monkeypatch, large_tables):
    """Capture the query plan of every write, treating tables of a few kilobytes as large."""
    captured_plans = []
    explain = spark._jvm.PythonSQLUtils.explainString

    def patch_writer(method_name):
        original_method = getattr(DataFrameWriter, method_name)

        def capture_and_write(writer, *args, **kwargs):
            captured_plans.append(
                explain(writer._df._jdf.queryExecution(), "formatted")
            )
            return original_method(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method_name, capture_and_write)

    patch_writer("save")
    patch_writer("parquet")
    monkeypatch.setattr(sizing, "SOURCE_BYTES_PER_TASK", 1500, raising=False)
    with settings(spark, {"spark.sql.shuffle.partitions": str(SHUFFLE_PARTITIONS)}):
        yield captured_plans
