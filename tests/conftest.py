"""Shared fixtures for the Spark session and the test data directories."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql.types import StructType

from batchwell.session import build_session
from tests.odd_tables import make_arrow_table, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Disable the optimizing JIT compiler: thousands of tiny jobs run faster without it.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # This zone has a half-hour UTC offset and a DST transition on 10 March 2024, in the middle of the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("batchwell-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a DDL schema and a list of tuples."""
    return lambda ddl, rows: spark.createDataFrame(
        make_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def supplied_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["supplied", "odd", "empty"])
def any_tables(request):
    """Parametrize a test over the supplied, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
