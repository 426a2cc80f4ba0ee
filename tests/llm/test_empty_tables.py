"""Test that queries return empty results for empty input tables."""

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA
from tetralake.llm import queries
from tetralake.sources.tables import create_local_dataframe

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
    "labels": "doc_id long, quality int, toxic int",
}
QUERIES = (
    queries.training_shards,
    queries.host_quality,
    queries.graph_neighbours,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.token_counts,
    queries.license_report,
    queries.packed_pieces,
    queries.passage_removal,
    queries.bpe_round_trip,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, folder_with, query):
    tables = {
        name: create_local_dataframe(spark, [], schema)
        for name, schema in SCHEMAS.items()
    }
    assert query(spark, folder_with(**tables)).collect() == []
