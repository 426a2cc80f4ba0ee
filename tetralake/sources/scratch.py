"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tetralake.session import session_settings
from tetralake.sources.storage import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_databases: list[str] = []


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tetralake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its URI."""
    return _create_temporary_folder(spark, purpose).uri


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in a scratch folder for jobs with no destination, and return its name."""
    name = f"scratch_{uuid.uuid4().hex}"
    location = create_scratch_folder(spark, "tables")
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", args={"location": location})
    _scratch_databases.append(name)
    return name


def get_or_create_output_database(spark: SparkSession, name: str | None) -> str:
    """Return the database `name`, creating it if needed, or a scratch database if it is None."""
    if name is None:
        return create_scratch_database(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": name})
    return name


def drop_scratch_databases(spark: SparkSession) -> None:
    """Drop this process's scratch databases so they do not accumulate in a persistent catalog."""
    while _scratch_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_scratch_databases.pop()} CASCADE")


def materialize(rows: DataFrame, *partitions: str) -> DataFrame:
    """Write `rows` to Parquet on shared storage and return a DataFrame that reads it back.

    This truncates lineage and survives executor loss. Unlike `checkpoint()`, it also enables
    column and partition pruning downstream and gives the planner accurate size statistics.
    The copy is kept until the application exits; use a `Workspace` to delete it sooner.
    """
    return Workspace().keep(rows, *partitions)


class Workspace:
    """A context manager that tracks a job's materialized DataFrames and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame, *partitions: str) -> DataFrame:
        """Materialize `rows` and track the result for cleanup. See `materialize`."""
        spark = rows.sparkSession
        folder = _create_temporary_folder(spark, "step")
        with eager_shuffle_cleanup(spark):
            rows.write.parquet(
                f"{folder.uri}/rows",
                partitionBy=list(partitions) or None,
                compression="zstd",
            )
        materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")
        self._folders[materialized_df] = folder
        return materialized_df

    def advance(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize one iteration's `rows`, then release the `previous_df` they derive from."""
        next_df = self.keep(rows)
        self.release(previous_df)
        return next_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by `keep`. They must not be read again."""
        for df in dfs:
            self._folders.pop(df).remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each write deletes its shuffle files as soon as it finishes.

    By default they accumulate on executor disks until the application runs garbage collection.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP: "true"})


@contextmanager
def temporary_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but read the copy through `spark` and delete it when the block exits."""
    folder = _create_temporary_folder(spark, "step")
    try:
        rows.write.parquet(f"{folder.uri}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")
    finally:
        folder.remove()


def _create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_root(spark), f"tetralake-{purpose}-")
