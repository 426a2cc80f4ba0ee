"""Tests that every query runs on empty tables."""

import pytest

from tests import awkward_tables
from tetralake.cli import discover_queries
from tetralake.models.calls import Model

# These reports return rows even for empty input: stages, combinations, scorers and totals.
FIXED_ROW_COUNTS = {
    "row_filter_lifecycle": 21,
    "rls_multi_group_filter": 8,
    "generate_and_evaluate": 8,
    "stored_run_report": 16,
    "rls_is_member": 1,
    "secured_sales_rollup": 1,
    "distinct_inputs_estimate": 1,
}
# Queries that require a caller-supplied engine or model.
REQUIRED_PARAMS = {
    "ocr_scanned_pages": {"engine": lambda: lambda image: []},
    "score_with_model_judges": {"model": Model("silent", lambda: lambda request: "")},
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    awkward_tables.write(folder, empty=True)
    return folder


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, empty_tables, name):
    rows = discover_queries()[name](
        spark, empty_tables, **REQUIRED_PARAMS.get(name, {})
    ).collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", REQUIRED_PARAMS)
def test_missing_ocr_engine_or_judge_model_raises(spark, empty_tables, name):
    with pytest.raises(ValueError, match="OCR engine|judge model"):
        discover_queries()[name](spark, empty_tables)
