"""Helpers for building small inputs and comparing results."""

import math
from dataclasses import replace
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tetralake.models.calls import Model


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that rows match by column name, ignoring row order and floating-point rounding."""
    if isinstance(expected, pa.Table):
        assert sorted(actual.columns) == sorted(expected.column_names)
        expected = expected.to_pylist()
    actual_rows, expected_rows = (
        sorted(([row[name] for name in actual.columns] for row in rows), key=_sort_key)
        for rows in (actual.toArrow().to_pylist(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right
        ), f"{actual.columns}\n  got      {left}\n  expected {right}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_call_counter(spark: SparkSession, model: Model) -> tuple[Model, Accumulator]:
    """Return a wrapped `model` and an accumulator that counts the calls tasks make to it."""
    calls = spark.sparkContext.accumulator(0)

    def connect():
        client = model.connect()

        def call(request):
            calls.add(1)
            return client(request)

        return call

    return replace(model, connect=connect), calls


def inject_failure(monkeypatch, target: object, method: str, after: int = 0) -> None:
    """Simulate an application interruption by making `method` raise once `after` calls have run."""
    original, calls = getattr(target, method), count()

    def call_or_fail(*args):
        if next(calls) < after:
            return original(*args)
        monkeypatch.undo()
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(target, method, call_or_fail)


def _sort_key(row) -> tuple:
    def to_comparable(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return repr(value) if isinstance(value, list | dict) else value

    return tuple((value is not None, to_comparable(value)) for value in row)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
