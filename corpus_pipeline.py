"""Turn raw documents into training sequences: filter, deduplicate, remove repeated passages, pack.

Every stage takes `(spark, docs, sf_dir)`. Its result is written as Parquet and read back as the
next stage's `docs`. All stages but the last return the columns of `documents` and drop any
others. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.llm.host_quality import filter_quality_documents
from tetralake.llm.near_duplicates import drop_near_duplicates
from tetralake.llm.queries import pack_documents, read_table
from tetralake.llm.repeated_passages import remove_repeated_passages
from tetralake.operators.relational import spread
from tetralake.sources.scratch import Workspace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (as null and empty texts do) or have a blocked source.

    A null source is never blocked, and duplicate rows are either all kept or all dropped.
    """
    return filter_quality_documents(_prepare_documents(docs), host="source")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Duplicate rows are kept once. Null and blank texts match nothing, and null ids rank last.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated 35-word passage and update `n_chars`.

    Documents that lose all their words are dropped, including duplicate rows of 35 or more words.
    Null, empty and shorter texts pass through unchanged.
    """
    cleaned = remove_repeated_passages(_prepare_documents(docs))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    remaining = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents together into 4096-token sequences, returning one row per piece.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return pack_documents(spread(docs))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each stage's table is freed once the next one is written."""
    workspace = Workspace()
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            workspace.keep(result)
            if docs is source
            else workspace.advance(docs, result)
        )
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return spread(docs.select(*DOCUMENT_COLUMNS))
