"""Named Parquet tables with atomic, idempotent writes.

Spark's built-in overwrite deletes a table before writing, and a failed append leaves partial data.
Here every write goes to a staging folder that is renamed into place when complete:

    <database folder>/<table>.versions/version-000002/batch-<label>/part-*.parquet

The catalog holds an ordinary external table over the latest version. Files are never deleted.
As with Spark's streaming checkpoints, the file system must rename folders atomically, and a table
supports only one writer at a time.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tetralake.sources.storage import Folder


def checked_name(name: str) -> str:
    """Validate and return a plain, optionally qualified identifier that is safe to use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name


def _batch_folder(label: str | None) -> str:
    label = uuid.uuid4().hex if label is None else label
    if not re.fullmatch(r"[a-z0-9_-]{1,100}", label):
        label = hashlib.sha256(label.encode()).hexdigest()
    return f"batch-{label}"


class StoredTable:
    """A catalog table that supports full overwrites and appends of labelled batches."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        database, _, table = checked_name(name).rpartition(".")
        database = database or spark.catalog.currentDatabase()
        self.name = f"{database}.{table}"
        location = spark.catalog.getDatabase(database).locationUri
        self._root = Folder(spark, f"{location}/{table.lower()}.versions")
        versions = (
            int(name.partition("-")[2]) for name in self._root.names("version-")
        )
        self._newest = max(versions, default=0)
        self._registered: str | None = None
        self._loading = self._stale = False

    def exists(self) -> bool:
        return self.batch_count() > 0

    def batch_count(self) -> int:
        return self._version().entry_count()

    def has_batch(self, label: str) -> bool:
        return self._version().child(_batch_folder(label)).exists()

    def read(self) -> DataFrame:
        """Read the table by name, re-registering it if it is missing from the catalog."""
        self._refresh()
        return self._as_last_listed()

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Defer table refreshes during a bulk load to avoid listing all files after each append.

        Each batch is still committed immediately and visible to `read`. SQL sees it on block exit.
        """
        was_loading, self._loading = self._loading, True
        try:
            yield
        finally:
            self._loading = was_loading
            self._refresh()

    def read_batch(self, *labels: str) -> DataFrame:
        """Read one or more batches in a single scan, without listing the others."""
        version = self._version()
        folders = (version.child(_batch_folder(label)).uri for label in labels)
        return self.spark.read.schema(self._as_last_listed().schema).parquet(*folders)

    def series(self, name: str) -> list[str]:
        """Return the labels of the batches that `append_to_series` added under `name`, in order."""
        return list(takewhile(self.has_batch, (f"{name}-{index}" for index in count())))

    def append_to_series(self, df: DataFrame, name: str) -> None:
        self.append(df, f"{name}-{len(self.series(name))}")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite data and schema. `df` may read this table; a failure leaves it unchanged."""
        self._refuse_foreign_table()
        staging_folder = self._incoming()
        df.write.parquet(f"{staging_folder.uri}/{_batch_folder(label)}")
        staging_folder.publish_as(self._version(ahead=1))
        self._register(df.schema)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append a batch. If a batch with this label already exists, `df` is not evaluated."""
        if not self.exists():
            self.replace(df, label)
        elif label is None or not self.has_batch(label):
            table_dtypes = self._as_last_listed().dtypes
            if sorted(df.dtypes) != sorted(table_dtypes):
                raise ValueError(
                    f"{self.name} has the columns {table_dtypes}, not {df.dtypes}"
                )
            staging_folder = self._incoming()
            df.write.parquet(staging_folder.uri)
            staging_folder.publish_as(self._version().child(_batch_folder(label)))
            self._stale = True
            if not self._loading:
                self._refresh()

    def unsaved(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of `df` whose `keys` are not in the table, scanning only key columns."""
        if not self.exists():
            return df
        return df.join(self.read().select(*keys), list(keys), "left_anti")

    def drop(self) -> None:
        """Drop the table if it exists. Its files are retained, superseded by an empty version."""
        self._refuse_foreign_table()
        if self.exists():
            self._version(ahead=1).create()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def obsolete_folders(self) -> list[str]:
        """List old versions and uncommitted writes, which are safe to delete while no job runs."""
        folders = (self._root.child(name).uri for name in self._root.names())
        return [folder for folder in folders if folder != self._version().uri]

    def _as_last_listed(self) -> DataFrame:
        self._register()
        return self.spark.table(self.name)

    def _refresh(self) -> None:
        if self._stale and self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
        self._stale = False

    def _incoming(self) -> Folder:
        return self._root.child(f"incoming-{uuid.uuid4().hex}")

    def _version(self, ahead: int = 0) -> Folder:
        """Return the folder of the latest version written by any instance, offset by `ahead`."""
        while self._root.child(f"version-{self._newest + 1:06d}").exists():
            self._newest += 1
        return self._root.child(f"version-{self._newest + ahead:06d}")

    def _refuse_foreign_table(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name} is a view or a managed table, whose data would go with it; "
                "drop it yourself or choose another name"
            )

    def _register(self, schema: StructType | None = None) -> None:
        """Point the catalog entry at the latest version."""
        spark, location = self.spark, self._version().uri
        if location == self._registered:
            return
        in_catalog = spark.catalog.tableExists(self.name)
        if not in_catalog or self._catalog_location() != location:
            if not self.exists():
                raise LookupError(f"the table {self.name} has not been written")
            self._refuse_foreign_table()
            schema = (
                schema or spark.read.parquet(location, recursiveFileLookup=True).schema
            )
            if (
                in_catalog
                and spark.table(self.name).schema.simpleString()
                == schema.simpleString()
            ):
                spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION :at", args={"at": location}
                )
            else:
                spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                spark.catalog.createTable(
                    self.name, location, "parquet", schema, recursiveFileLookup="true"
                )
        self._registered = location

    def _catalog_location(self) -> str | None:
        description = self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[
            0
        ]
        return json.loads(description).get("location")


class KeyedTable:
    """A table with one current row per key, for upserts and running totals.

    Rows with the same `keys` are merged: `summed` columns are summed, `least` columns keep their
    minimum, and all others come from the row with the greatest `newest_by` values. The result does
    not depend on batch order.

    The cost of an upsert scales with the batch size rather than the table size. It appends the
    merged batch to `<name>_changes`, and `<name>` is a merge-on-read view over that table. Once
    `max_batches` have accumulated, the next upsert compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        summed: Sequence[str] = (),
        least: Sequence[str] = (),
        max_batches: int = 32,
    ):
        self.spark = spark
        self._changes = StoredTable(spark, f"{name}_changes")
        self.name = self._changes.name.removesuffix("_changes")
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._folds = dict.fromkeys(summed, "sum") | dict.fromkeys(least, "min")
        self._max_batches = max_batches

    def exists(self) -> bool:
        return self._changes.exists()

    def has_batch(self, label: str) -> bool:
        return self._changes.has_batch(label)

    def read(self) -> DataFrame:
        """Read the table by name, returning the current row for each key."""
        self._register()
        return self.spark.table(self.name)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df` atomically. Replaying the latest label is a no-op."""
        if label is None or not self.has_batch(label):
            if self._changes.batch_count() < self._max_batches:
                self._changes.append(self._merge(df), label)
            else:
                self._changes.replace(
                    self._merge(self._changes.read().unionByName(df)), label
                )
        self._register()

    def upsert_all(self, batches: Iterable[DataFrame]) -> None:
        """Upsert `batches`, committing each separately. Only the first can trigger compaction."""
        with self._changes.loading():
            for index, batch_df in enumerate(batches):
                if index:
                    self._changes.append(self._merge(batch_df))
                else:
                    self.upsert(batch_df)

    def drop(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self._changes.drop()

    def obsolete_folders(self) -> list[str]:
        return self._changes.obsolete_folders()

    def _merge_terms(self, columns: list[str]) -> tuple[list[str], list[str]]:
        """Return the aggregate expressions that merge rows by key, and the final projection."""
        value_cols = [
            name
            for name in columns
            if name not in self._keys and name not in self._folds
        ]
        aggregates = [
            f"{agg_func}({name}) AS {name}" for name, agg_func in self._folds.items()
        ]
        if value_cols:
            order_by = ", ".join(self._newest_by)
            aggregates.append(
                f"max_by(struct({', '.join(value_cols)}), struct({order_by})) AS newest"
            )
        return aggregates, [
            f"newest.{name}" if name in value_cols else name for name in columns
        ]

    def _merge(self, df: DataFrame) -> DataFrame:
        aggregates, projection = self._merge_terms(df.columns)
        return df.groupBy(*self._keys).agg(*map(F.expr, aggregates)).select(*projection)

    def _register(self) -> None:
        columns = self._changes.read().columns
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType == "VIEW"
        ):
            return
        aggregates, projection = self._merge_terms(columns)
        self.spark.sql(f"""
            CREATE VIEW {self.name} AS
            SELECT {", ".join(projection)}
            FROM (SELECT {", ".join(self._keys + aggregates)}
                  FROM {self._changes.name} GROUP BY {", ".join(self._keys)})""")
