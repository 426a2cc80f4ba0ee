import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a function that writes tables, with conflicting columns added, to a new directory."""

    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            pq.write_table(
                with_conflicting_columns(df).toArrow(), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session without auto-broadcast joins or partition coalescing, to mimic a large cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
