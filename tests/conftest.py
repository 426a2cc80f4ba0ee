import os

import pytest
from pyspark import cloudpickle

import tests
from tests import awkward_tables
from tetralake.session import build_session
from tetralake.sources.scratch import create_scratch_database

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    awkward_tables.write(data_dir)
    return data_dir


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)
