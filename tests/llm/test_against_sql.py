"""Compare query results with their reference SQL, run by DuckDB on the same tables."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from tetralake.llm import queries, sql

REFERENCE_SQL = {
    queries.near_duplicates: sql.WORD_PAIR_COMPONENTS,
    queries.passage_removal: sql.WORDS_OUTSIDE_REPEATS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_same_rows(
        query(spark, medium_tables),
        run_duckdb_query(medium_tables, REFERENCE_SQL[query]),
    )
