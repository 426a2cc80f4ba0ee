"""Helpers for applying Python functions to rows in Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BYTES_PER_SLICE = 4 * 1024 * 1024
_ROWS_PER_OUTPUT_BATCH = 1024


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row. `func` returns structs as tuples."""
    arrow_type = _ddl_to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _split_batch(batch):
                yield pa.array(list(map(func, *columns)), arrow_type)

    # Mark as nondeterministic so the optimizer does not rerun the UDF for each filter on its result.
    row_udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *args: row_udf(F.struct(*args))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and emit one output row per tuple it yields."""
    return flat_map_slices(
        df, lambda *columns: chain.from_iterable(map(func, *columns)), schema
    )


def flat_map_slices(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over slices of a few megabytes, each passed as one list per column."""
    return _map_slices(df, lambda slices: starmap(func, slices), schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples, preserving their order."""
    return _map_slices(
        df, lambda slices: [func(chain.from_iterable(starmap(zip, slices)))], schema
    )


class WorkerSingleton:
    """An object lazily initialized once per Python worker from fixed-size broadcast data.

    The instance is reused across tasks, so vocabularies are parsed once and caches stay warm.
    """

    def __init__(self, spark: SparkSession, factory: Callable, data: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["data"])
        return state["built"]


def _map_slices(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Map slices to groups of row tuples with `func`. Output batches never span groups."""
    row_type = _ddl_to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in func(
            columns
            for batch in batches
            for columns in _split_batch(batch.to_struct_array())
        ):
            for rows in batched(results, _ROWS_PER_OUTPUT_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.StructArray) -> Iterator[list[list]]:
    """Yield slices as column lists, halving until each fits the byte limit or has a single row."""
    if len(batch) > 1 and batch.nbytes > _BYTES_PER_SLICE:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield [field.to_pylist() for field in batch.flatten()]


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))
