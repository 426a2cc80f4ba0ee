"""Test that stored tables stay consistent across failures, retries and restarts."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tetralake.sources.scratch import (
    Workspace,
    materialize,
    get_shared_root,
    temporary_copy,
)
from tetralake.sources.storage import Folder
from tetralake.sources.stored import KeyedTable, StoredTable
from tetralake.sources.tables import create_local_dataframe


def failing_rows(spark):
    return spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('broken row')) AS id"
    )


def test_replace_supports_self_reads_and_schema_changes(spark, database):
    table = StoredTable(spark, f"spark_catalog.{database}.numbers")
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    table.replace(table.read().select(F.col("id").cast("string").alias("text")))
    assert spark.table(table.name).dtypes == [("text", "string")]
    assert collect_sorted_rows(spark.table(table.name)) == [("1",), ("2",)]
    obsolete = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete == ["version-000001", "version-000002"]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, database, write):
    table = StoredTable(spark, f"{database}.numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        getattr(table, write)(failing_rows(spark), "second")
    assert collect_sorted_rows(StoredTable(spark, table.name).read()) == [(0,), (1,)]
    assert not table.has_batch("second")


def test_committed_batch_is_not_recomputed(spark, database):
    table = StoredTable(spark, f"{database}.numbers")
    table.append(spark.range(1), "Run 1/2")
    table.append(spark.range(5, 6), "run 1/2")
    table.append(failing_rows(spark), "Run 1/2")
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]
    assert collect_sorted_rows(table.read_batch("run 1/2")) == [(5,)]
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1).toDF("other"))


def test_table_survives_catalog_removal_until_explicitly_dropped(spark, database):
    name = f"{database}.numbers"
    StoredTable(spark, name).replace(spark.range(2))
    spark.sql(f"DROP TABLE {name}")
    assert StoredTable(spark, name).read().count() == 2
    StoredTable(spark, name).drop()
    with pytest.raises(LookupError):
        StoredTable(spark, name).read()


def test_replace_rejects_managed_table(spark, database):
    spark.range(2).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(ValueError, match="managed table"):
        StoredTable(spark, f"{database}.theirs").replace(spark.range(1))
    assert spark.table(f"{database}.theirs").count() == 2


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain SQL name"):
        StoredTable(spark, "x; DROP TABLE y")


@pytest.mark.parametrize("max_batches", [1, 2, 32])
def test_upsert_result_is_independent_of_compaction_frequency(
    spark, database, max_batches
):
    merge_rules = {"newest_by": ["at"], "summed": ["total"], "least": ["since"]}
    table = KeyedTable(
        spark, f"{database}.state", ["key"], max_batches=max_batches, **merge_rules
    )
    batches = [
        [("a", 5, "newer", 1, 5), (None, 1, "unkeyed", None, 1)],
        [("a", 9, None, 2, 9), ("a", 6, "between", 4, 6)],
        [("a", 2, "late", 8, 2), (None, 2, "again", None, 2)],
    ]
    for batch_id in (0, 1, 1, 2, 2):
        schema = "key string, at int, value string, total bigint, since int"
        table.upsert(
            create_local_dataframe(spark, batches[batch_id], schema), str(batch_id)
        )
    assert collect_sorted_rows(spark.table(table.name)) == [
        (None, 2, "again", None, 1),
        ("a", 9, None, 15, 2),
    ]


def test_materialize_writes_under_shared_root(spark):
    shared_root = urlparse(get_shared_root(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlparse(file).path.startswith(shared_root) for file in files)


def test_temporary_copy_is_deleted_on_exit(spark):
    with temporary_copy(spark.range(3), spark) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_df.count() == 3 and file.exists()
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_cleans_up_after_each_iteration_and_on_exit(spark):
    def exists(file):
        return Folder(spark, file).exists()

    with Workspace() as workspace:
        first_df = workspace.keep(spark.range(3))
        second_df = workspace.advance(first_df, first_df.selectExpr("id + 1 AS id"))
        assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)] and not any(
            map(exists, first_df.inputFiles())
        )
        assert all(map(exists, second_df.inputFiles()))
    assert not any(map(exists, second_df.inputFiles()))
