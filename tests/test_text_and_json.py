"""Test the text helpers and strict JSON parsing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tetralake.functions import text
from tetralake.functions.markdown import build_cell_grid, render_pipe_table
from tetralake.functions.strict_json import json_schema, parse_strict_json
from tetralake.sources.tables import create_local_dataframe


def apply_to_values(spark, column_fn, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_file_stems(spark):
    stems = {
        "a.b/c.tar.gz": "c.tar",
        ".hidden": ".hidden",
        "a.b/c": "c",
        "..x": ".",
        "end.": "end",
    }
    assert apply_to_values(spark, text.file_stem, stems) == list(stems.values())


def test_tokenizes_before_lowercasing(spark):
    actual = apply_to_values(spark, text.tokens, ["İz it's 2x 🙂 IT", "", None])
    assert actual == [["İz".lower(), "it", "s", "2x"], [], None]


def test_template_values_are_inserted_literally(spark):
    def render(value):
        return text.fill_template("{{a}} 100% {a}!", {"a": value})

    assert apply_to_values(spark, render, ["{a} %s $1", None]) == [
        "{a} 100% {a} %s $1!",
        "{a} 100% !",
    ]
    with pytest.raises(ValueError, match="asks for 'b'"):
        text.fill_template("{b}", {"a": F.lit("")})


def test_duplicate_json_keys_use_last_value(spark):
    schema = StructType.fromDDL("n int, inner struct<flag: boolean>")
    expected = {
        '{"n": 1, "n": 2, "inner": {"flag": false, "flag": true}}': (2, (True,)),
        '{"n": 1, "n": "2", "inner": {"flag": true}, "inner": null}': (None, None),
        '{"inner": {"flag": "true"}, "other": {"x": 1, "x": 2}}': (None, (None,)),
    }
    assert apply_to_values(
        spark, lambda col: parse_strict_json(col, schema), expected
    ) == list(expected.values())


def test_malformed_json_parses_to_null(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        "{} {}",
        "{}, {}",
        "{}]",
        '{"n": 1} // note',
        '{"s": "a\nb"}',
        '{"n": +1}',
        '{"n": "',
    ]
    malformed += ['{"a": "\\x"}', '{"a": [}', "{" * 5000, "", None]
    schema = StructType.fromDDL("n int")
    assert apply_to_values(
        spark, lambda col: parse_strict_json(col, schema), malformed
    ) == [None] * len(malformed)


def test_json_schema_for_nested_type(spark):
    assert json_schema(StructType.fromDDL("sums array<double>")) == {
        "type": "object",
        "properties": {
            "sums": {"type": "array", "items": {"type": ["number", "null"]}}
        },
        "required": ["sums"],
    }


def test_renders_table_with_missing_and_duplicate_cells(spark):
    cells = [(7, 5, "a|b\r\nc"), (-1, 0, "x"), (-1, 5, "y"), (-1, 5, "z")]
    schema = "cells array<struct<row_index: int, col_index: int, text: string>>"
    rendered_df = create_local_dataframe(spark, [(cells,)], schema).select(
        render_pipe_table(build_cell_grid(F.col("cells")))
    )
    assert rendered_df.first()[0] == "| x | y |\n| --- | --- |\n|  | a\\|b  c |"
