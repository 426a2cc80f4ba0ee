"""Tests for the command-line interface."""

import pytest

from tests.support import collect_sorted_rows
from tetralake import cli


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_parameters_to_query(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_path = f"{tmp_path}/result"
    parameters = ["--set", "count=2", "--set", "origin=POINT(5 5)"]
    cli.main(
        [
            "run",
            "closest_points_topk",
            small_tables,
            "--output",
            output_path,
            *parameters,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "rank") == [(1,), (2,)]


def test_list_parameter_accepts_single_value(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_path = f"{tmp_path}/result"
    cli.main(
        [
            "run",
            "score_safety",
            small_tables,
            "--output",
            output_path,
            "--set",
            "blocked=dear",
        ]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(output_path), "blocked_words")
    ) >= {("dear",), ("",)}


@pytest.mark.parametrize("assignment", ["stritc=true", "strict=maybe"])
def test_invalid_parameter_is_rejected_before_spark_starts(assignment):
    with pytest.raises(SystemExit):
        cli.main(["run", "geo_from_wkt", "anywhere", "--set", assignment])
