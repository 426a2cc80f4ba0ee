"""Evaluation datasets: one record per distinct input, taken from its latest trace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.operators.evaluation.traces import trace_day
from tetralake.operators.relational import get_latest_per_key
from tetralake.sources.scratch import materialize
from tetralake.sources.stored import KeyedTable
from tetralake.sources.tables import create_local_dataframe

RECORD_SCHEMA = """
    record_id string, source_trace_id string, updated_ms bigint, inputs map<string,string>"""
TRACE_RECENCY_ORDER = ("updated_ms", "source_trace_id")

# Sketches keep 2 ** 14 hashes: exact below that count, with a standard error of 0.8% above it.
_SKETCH_BITS = 14


def record_id() -> Column:
    """Return a SHA-256 hash of the `inputs` map that is independent of key order."""
    return F.sha2(_canonical_inputs(), 256)


def traces_to_records(traces: DataFrame) -> DataFrame:
    """Return one candidate record for each trace that has inputs."""
    return _filter_has_inputs(traces).select(
        record_id().alias("record_id"),
        F.col("trace_id").alias("source_trace_id"),
        F.col("timestamp_ms").alias("updated_ms"),
        "inputs",
    )


class EvalDataset:
    """A persisted evaluation dataset. Every write is atomic."""

    def __init__(self, spark: SparkSession, name: str):
        self.table = KeyedTable(
            spark, name, ["record_id"], newest_by=TRACE_RECENCY_ORDER
        )

    def recreate(self) -> None:
        """Drop the dataset if it exists and recreate it empty."""
        self.table.drop()
        self.table.upsert(create_local_dataframe(self.table.spark, [], RECORD_SCHEMA))

    def read(self) -> DataFrame:
        return self.table.read()

    def preview(self, limit: int = 5) -> DataFrame:
        """Return the latest records, with the total record count in a `records` column."""
        latest = self.read().orderBy(*map(F.desc, TRACE_RECENCY_ORDER)).limit(limit)
        return latest.withColumn("records", self.read().agg(F.count("*")).scalar())

    def merge(self, traces: DataFrame) -> None:
        """Upsert traces. Older traces never overwrite newer records, so the merge is idempotent."""
        self.table.upsert(traces_to_records(traces))

    def merge_with_outcomes(self, traces: DataFrame) -> DataFrame:
        """Upsert traces and return all records with an `outcome`: 'inserted', 'updated' or 'kept'."""
        incoming = get_latest_per_key(
            traces_to_records(traces), ["record_id"], TRACE_RECENCY_ORDER
        )
        existing = self.read().select(
            "record_id", F.struct(*TRACE_RECENCY_ORDER).alias("stored")
        )
        is_newer = F.struct(*TRACE_RECENCY_ORDER) > F.col("stored")
        outcome = F.when(F.isnull("stored"), "inserted").when(is_newer, "updated")
        joined = incoming.join(existing, "record_id", "left").withColumn(
            "outcome", outcome
        )
        changes = materialize(joined.filter("outcome IS NOT NULL").drop("stored"))
        self.table.upsert(changes.drop("outcome"))
        outcomes = changes.select("record_id", "outcome")
        return (
            self.read().join(outcomes, "record_id", "left").fillna("kept", ["outcome"])
        )


def estimate_distinct(traces: DataFrame) -> DataFrame:
    """Estimate distinct inputs and customers per day, plus a grand total row with a null day.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect the
    estimates, and the daily sketches merge into the total without a second scan.
    """
    columns = {
        "distinct_inputs": _canonical_inputs(),
        "distinct_customers": F.col("inputs")["customer_name"],
    }
    # Hash the values first because sketches ignore empty strings.
    hashes = {
        name: F.when(col.isNotNull(), F.xxhash64(col)) for name, col in columns.items()
    }
    daily = (
        _filter_has_inputs(traces)
        .groupBy(trace_day())
        .agg(
            *(
                F.theta_sketch_agg(hashes[name], _SKETCH_BITS).alias(name)
                for name in columns
            )
        )
    )
    overall = daily.agg(
        *(F.theta_union_agg(name, _SKETCH_BITS).alias(name) for name in columns)
    )
    estimates = {name: F.theta_sketch_estimate(name) for name in columns}
    return daily.unionByName(overall, allowMissingColumns=True).withColumns(estimates)


def _filter_has_inputs(traces: DataFrame) -> DataFrame:
    return traces.filter(F.size("inputs") > 0)


def _canonical_inputs() -> Column:
    return F.to_json(F.sort_array(F.map_entries("inputs")))
