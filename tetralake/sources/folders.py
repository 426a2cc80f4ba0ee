"""Read a folder of files into a DataFrame and write DataFrame rows back as files.

Spark's `binaryFile` source silently skips empty files and names that start with '.' or '_', and
it reads every file before a join can filter it out. This module separates listing from reading:
file names are listed, optionally filtered or joined, and repartitioned before any file is opened.
Listing a single folder is inherently serial, but only one page of names is in memory at a time.
If a folder is too large to list, pass the storage service's inventory table to the jobs instead.

Tasks access the folder through Arrow's file systems, so it may be a shared mount or an `hdfs://`,
`s3://`, `gs://` or `abfs://` URI. A path without a scheme uses Spark's default file system.
"""

import os
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from itertools import batched
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tetralake.session import session_settings
from tetralake.sources.scratch import materialize, create_scratch_folder
from tetralake.sources.storage import Folder

_FILE_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)
_NAMES_PER_PAGE = 50_000
_BYTES_PER_BATCH = 1024 * 1024
_BYTES_PER_TASK = 256 * 1024 * 1024
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def list_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Return `(path, size_bytes, modified_ms)` for files directly in `folder` that match the glob.

    The listing is materialized, so it has a known size and stays stable as new files arrive.
    """
    source = Folder(spark, folder)
    schema = from_arrow_type(_FILE_ENTRY_TYPE)

    def paginate(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        matched = (
            entry
            for entry in entries
            if pattern is None or fnmatchcase(entry[0], pattern)
        )
        for page in batched(matched, _NAMES_PER_PAGE):
            yield pa.RecordBatch.from_struct_array(pa.array(page, _FILE_ENTRY_TYPE))

    if source.uri.startswith("file:"):
        # Hadoop paginates remote listings, but loads a mounted folder's listing all at once.
        _, root = resolve_task_file_system(source.uri)
        seed_df = spark.range(1, numPartitions=1)
        return materialize(
            seed_df.mapInArrow(lambda _: paginate(_list_mounted_files(root)), schema)
        )
    listing_uri = create_scratch_folder(spark, "listing")
    for page in paginate(source.files()):
        spark.createDataFrame(pa.table(page), schema).write.parquet(
            listing_uri, mode="append"
        )
    return spark.read.schema(schema).parquet(listing_uri)


def read_files(
    listing_df: DataFrame,
    folder: str,
    transform: BatchTransform = iter,
    schema: StructType | str = "path string, content binary",
) -> DataFrame:
    """Read the listed files in `folder` as `(path, content)`, scaling partitions to total size.

    `content` is null if a file is missing or access is denied. `transform` maps these rows to
    `schema` as they are read, which avoids a second Python worker and extra copies of the bytes.
    """
    folder = Folder(listing_df.sparkSession, folder).uri

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_task_file_system(folder)
        arrow_schema = pa.schema({"path": pa.string(), "content": pa.binary()})
        for batch in batches:
            rows, buffered_bytes = [], 0
            for path in batch["path"].to_pylist():
                rows.append(
                    {"path": path, "content": _read_file(file_system, f"{root}/{path}")}
                )
                buffered_bytes += len(rows[-1]["content"] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    cost_bytes = (
        listing_df.agg(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _BYTES_PER_TASK,
    )
    paths_df = listing_df.select("path").repartition(num_partitions, "path")
    return paths_df.mapInArrow(
        lambda batches: transform(read_contents(batches)), schema
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    inventory_df: DataFrame | None = None,
) -> DataFrame:
    """Read the files directly in `folder` as `(path, content)`, where `path` is the file name.

    Pass `inventory_df`, with the same columns as `list_files`, to skip listing the folder.
    """
    if inventory_df is None:
        return read_files(list_files(spark, folder, pattern), folder)
    if pattern is not None:
        matches_pattern = F.udf(
            lambda path: fnmatchcase(path, pattern), "boolean", useArrow=True
        )
        inventory_df = inventory_df.where(matches_pattern("path"))
    return read_files(inventory_df, folder)


def write_folder(df: DataFrame, folder: str) -> None:
    """Write each `(path, content)` row as a file under `folder`. Task retries are idempotent."""
    folder = Folder(df.sparkSession, folder).uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_task_file_system(folder)
        created_dirs = set()
        for batch in batches:
            for row in batch.to_pylist():
                if {"", ".", ".."} & set(row["path"].split("/")):
                    raise ValueError(f"not a path below the folder: {row['path']!r}")
                target_path = f"{root}/{row['path']}"
                if dirname(target_path) not in created_dirs:
                    file_system.create_dir(dirname(target_path))
                    created_dirs.add(dirname(target_path))
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(row["content"])
            yield batch.select(["path"])

    written_df = df.select("path", "content").mapInArrow(write_batches, "path string")
    small_batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH)
    }
    with session_settings(df.sparkSession, small_batch_conf):
        written_df.write.format("noop").mode("append").save()


def resolve_task_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path that a task uses to access `folder`."""
    if "://" not in folder or folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _list_mounted_files(root: str) -> Iterator[tuple[str, int, int]]:
    with os.scandir(root) as entries:
        for entry in filter(os.DirEntry.is_file, entries):
            yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1_000_000


def _read_file(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None
