"""Build grids of cell text and render them as Markdown. A grid is an array of equal-length rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tetralake.functions.binding import let

BLOCK_SEPARATOR = "\n\n"


def build_cell_grid(cells: Column) -> Column:
    """Build a grid from a non-empty array of `(row_index, col_index, text)` structs.

    Rows and columns follow the distinct indexes in ascending order. Missing cells become ''.
    """

    def reshape(sorted_cells: Column, rows: Column, columns: Column) -> Column:
        width = F.size(columns)
        is_complete = sorted_cells["col_index"] == F.flatten(
            F.array_repeat(columns, F.size(rows))
        )
        texts = F.when(is_complete, sorted_cells["text"]).otherwise(
            _fill_missing_cells(sorted_cells, rows, columns)
        )
        return let(
            texts,
            lambda flat: F.transform(
                rows, lambda _, i: F.slice(flat, i * width + 1, width)
            ),
        )

    def build_grid(sorted_cells: Column) -> Column:
        rows, columns = (
            F.array_distinct(sorted_cells[name]) for name in ("row_index", "col_index")
        )
        return let(
            F.array(rows, F.sort_array(columns)),
            lambda axes: reshape(sorted_cells, axes[0], axes[1]),
        )

    return let(F.sort_array(cells), build_grid)


def _fill_missing_cells(cells: Column, rows: Column, columns: Column) -> Column:
    """Return the cell texts in row-major order, with '' for missing cells.

    Blank placeholders are merged in by sorting, because a lookup per cell would be quadratic.
    """

    def make_entry(row: Column, column: Column, is_blank: bool, text: Column) -> Column:
        position = F.struct(row.alias("row"), column.alias("column"))
        return F.struct(
            position.alias("position"),
            F.lit(is_blank).alias("blank"),
            text.alias("text"),
        )

    def deduplicate_by_position(entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return ~entry["position"].eqNullSafe(F.get(entries, index - 1)["position"])

        return F.filter(entries, is_first)["text"]

    existing = F.transform(
        cells, lambda c: make_entry(c["row_index"], c["col_index"], False, c["text"])
    )
    placeholders = F.transform(
        rows,
        lambda row: F.transform(
            columns, lambda column: make_entry(row, column, True, F.lit(""))
        ),
    )
    return let(
        F.sort_array(F.concat(existing, F.flatten(placeholders))),
        deduplicate_by_position,
    )


def render_pipe_table(grid: Column) -> Column:
    """Render a grid as an unpadded Markdown table whose first row is the header."""

    def escape(text: Column) -> Column:
        return F.replace(text, F.lit("|"), F.lit("\\|"))

    def render_row(row: Column, index: Column) -> Column:
        separator = F.concat(F.lit("\n|"), F.repeat(F.lit(" --- |"), F.size(row)))
        cells = F.regexp_replace(
            F.array_join(F.transform(row, escape), " | "), r"[\r\n]", " "
        )
        return F.concat(
            F.lit("| "), cells, F.lit(" |"), F.when(index == 0, separator).otherwise("")
        )

    return F.array_join(F.transform(grid, render_row), "\n")


def join_labelled_tables(tables: Column) -> Column:
    """Join rendered tables, each under a 'Table <index>:' line. Return '' for an empty array."""
    labelled = F.transform(
        tables, lambda table, i: F.format_string("Table %s:\n%s", i, table)
    )
    return F.array_join(labelled, "\n")
