"""Build tables, markdown and quality metrics from the OCR elements of scanned documents.

`elements` has one row per page, text block, cell box or word, and may contain duplicates.
Words are matched to cells by an equi-join on horizontal page strips, then aggregated by cell and
by table, so a large document is only collected into a single row for final rendering.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.functions.markdown import (
    BLOCK_SEPARATOR,
    build_cell_grid,
    join_labelled_tables,
    render_pipe_table,
)
from tetralake.functions.text import file_stem, ordered_concat, normalize_whitespace
from tetralake.operators.relational import skew_join
from tetralake.sources.scratch import materialize

TEXT_KINDS = ("heading", "paragraph", "list_item")

_TABLE = ["path", "page", "block_index"]
_CELL = [*_TABLE, "row_index", "col_index"]
_IS_CELL = """kind = 'cell'
    AND block_index IS NOT NULL AND row_index IS NOT NULL AND col_index IS NOT NULL"""
_IS_WORD = "kind = 'word' AND text != ''"
_STRIP_HEIGHT_POINTS = 32
# Strip indices wrap at this limit, which caps the row fan-out for arbitrarily tall boxes.
_MAX_STRIPS = 4096


def table_cells(elements: DataFrame) -> DataFrame:
    """Return one row per cell, with its table index within the document and the text in its box."""
    cell_boxes = _get_cell_boxes(elements)
    table_indices = _with_table_index(cell_boxes.select(*_TABLE).distinct())
    return skew_join(
        _assign_words_to_cells(elements, cell_boxes), table_indices, _TABLE
    ).select("path", "table_index", "row_index", "col_index", "page", "text")


def build_table_grids(elements: DataFrame) -> DataFrame:
    """Return one row per table with `path`, `page`, `block_index` and a `grid` of cell text."""
    cells = F.collect_list(F.struct("row_index", "col_index", "text")).alias("cells")
    tables = (
        _assign_words_to_cells(elements, _get_cell_boxes(elements))
        .groupBy(*_TABLE)
        .agg(cells)
    )
    return tables.select(*_TABLE, build_cell_grid(F.col("cells")).alias("grid"))


def select_per_table(elements: DataFrame, *exprs: Column) -> DataFrame:
    """Select `path`, `table_index` and the given expressions over each table's `grid`."""
    return _with_table_index(build_table_grids(elements).select(*_TABLE, *exprs)).drop(
        "page", "block_index"
    )


def tables_markdown(elements: DataFrame) -> DataFrame:
    """Return each document's table count and its labelled tables as one markdown string."""
    entry = F.struct(
        "page", "block_index", render_pipe_table(F.col("grid")).alias("markdown")
    )
    tables = _add_placeholder_rows(
        build_table_grids(elements).select("path", entry.alias("entry")), elements
    )
    documents = tables.groupBy("path").agg(
        F.sort_array(F.collect_list("entry")).alias("tables")
    )
    return documents.select(
        "path",
        F.size("tables").alias("num_tables"),
        join_labelled_tables(F.col("tables.markdown")).alias("tables_markdown"),
    )


def build_document_records(elements: DataFrame) -> DataFrame:
    """Build one record per document with its full and table-only markdown in reading order."""
    prefix = F.expr("""CASE kind
        WHEN 'heading' THEN repeat('#', least(greatest(coalesce(heading_level, 2), 1), 6)) || ' '
        WHEN 'list_item' THEN '- ' ELSE '' END""")
    text_blocks = (
        elements.filter(F.col("kind").isin(*TEXT_KINDS) & F.col("text").rlike(r"\S"))
        .select(
            *_TABLE,
            "element_id",
            F.concat(prefix, normalize_whitespace(F.col("text"))).alias("markdown"),
        )
        .distinct()
    )
    tables = build_table_grids(elements).select(
        *_TABLE, render_pipe_table(F.col("grid")).alias("markdown")
    )
    blocks = _add_placeholder_rows(
        text_blocks.unionByName(tables, allowMissingColumns=True), elements
    )
    # Null block indices sort last on each page. On ties, tables (null element id) follow text.
    block_sql = """struct(page, block_index IS NULL, block_index, element_id IS NULL AS is_table,
        element_id, markdown)"""
    sorted_blocks = F.expr(
        f"sort_array(collect_list(IF(markdown IS NULL, NULL, {block_sql}))) AS blocks"
    )
    table_blocks = F.filter("blocks", lambda block: block["is_table"])
    return (
        blocks.groupBy("path")
        .agg(sorted_blocks)
        .select(
            "path",
            file_stem(F.col("path")).alias("document"),
            F.size("blocks").alias("num_blocks"),
            F.array_join("blocks.markdown", BLOCK_SEPARATOR).alias("full_markdown"),
            join_labelled_tables(table_blocks["markdown"]).alias("tables_markdown"),
        )
    )


def compute_scan_quality(elements: DataFrame) -> DataFrame:
    """Compute page, table and word counts and scan quality metrics for each document."""
    element_stats = elements.select(
        "path",
        "page",
        (F.col("kind") != "page").alias("has_content"),
        F.expr(f"IF({_IS_WORD}, element_id, NULL) AS word_id"),
        F.expr(
            f"IF({_IS_WORD} AND confidence BETWEEN 0 AND 1, confidence, NULL) AS confidence"
        ),
    ).distinct()
    page_stats = element_stats.groupBy("path", "page").agg(
        F.bool_or("has_content").alias("has_content"),
        F.count("word_id").alias("words"),
        F.sum("confidence").alias("confidence"),
        F.count("confidence").alias("rated_words"),
    )
    tables = _assign_words_to_cells(elements, _get_cell_boxes(elements)).groupBy(
        *_TABLE
    )
    tables = tables.agg(
        F.expr("count_if(words = 0) AS empty"), F.sum("words").alias("matched")
    )
    return (
        page_stats.unionByName(tables, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            file_stem(F.col("path")).alias("document"),
            F.count("has_content").alias("num_pages"),
            F.expr("count_if(NOT has_content) AS blank_pages"),
            F.count("block_index").alias("num_tables"),
            F.expr("coalesce(sum(empty), 0) AS empty_cells"),
            F.sum("words").alias("num_words"),
            F.expr("sum(words) - coalesce(sum(matched), 0) AS unmatched_words"),
            F.expr("try_divide(sum(confidence), sum(rated_words)) AS mean_confidence"),
        )
    )


def _with_table_index(tables: DataFrame) -> DataFrame:
    """Add a zero-based `table_index` within each document. Expects one narrow row per table."""
    document_window = Window.partitionBy("path").orderBy("page", "block_index")
    return tables.withColumn("table_index", F.row_number().over(document_window) - 1)


def _add_placeholder_rows(blocks: DataFrame, elements: DataFrame) -> DataFrame:
    """Add placeholder rows so that documents without blocks still appear after aggregation."""
    return blocks.unionByName(elements.select("path"), allowMissingColumns=True)


def _explode_strips(df: DataFrame, top_col: str, bottom_col: str) -> DataFrame:
    """Explode each row into one row per horizontal page `strip` from `top_col` to `bottom_col`."""
    first, last = (
        f"floor(least(greatest({y}, -1e15D), 1e15D) / {_STRIP_HEIGHT_POINTS})"
        for y in (top_col, bottom_col)
    )
    strips = F.expr(
        f"explode(sequence({first}, least({last}, {first} + {_MAX_STRIPS - 1})))"
    )
    return df.withColumn("strip", strips).withColumn(
        "strip", F.pmod("strip", F.lit(_MAX_STRIPS))
    )


def _get_cell_boxes(elements: DataFrame) -> DataFrame:
    """Materialize one box per cell position, keeping the lowest element id as `cell_id`."""
    edge_exprs = (
        f"nanvl(min_by({col}, element_id), NULL) AS {col}"
        for col in ("x0", "y0", "x1", "y1")
    )
    grouped_cells = elements.filter(_IS_CELL).groupBy(*_CELL)
    return materialize(
        grouped_cells.agg(
            F.min("element_id").alias("cell_id"), *map(F.expr, edge_exprs)
        )
    )


def _assign_words_to_cells(elements: DataFrame, cell_boxes: DataFrame) -> DataFrame:
    """Return the `text` and word count (`words`) for each cell from `_get_cell_boxes`.

    A word is assigned to the cell whose box contains its centre, excluding the right and bottom
    edges. If several cells match, the one with the lowest element id is used.
    """
    cell_strips = _explode_strips(cell_boxes.filter("x0 < x1 AND y0 < y1"), "y0", "y1")
    centre_exprs = "(x0 + x1) / 2 AS x", "(y0 + y1) / 2 AS y"
    words = elements.filter(_IS_WORD).selectExpr(
        "path", "page", "element_id", "text", "x0 AS left", *centre_exprs
    )
    matched_words = (
        skew_join(
            _explode_strips(words, "y", "y"), cell_strips, ["path", "page", "strip"]
        )
        .filter("x0 <= x AND x < x1 AND y0 <= y AND y < y1")
        .groupBy("element_id", "path", "page", "text", "left")
        .agg(*(F.min_by(key, "cell_id").alias(key) for key in _CELL[2:]))
    )
    return (
        matched_words.unionByName(cell_boxes.select(*_CELL), allowMissingColumns=True)
        .groupBy(*_CELL)
        .agg(
            ordered_concat("text", " ", "left", "element_id").alias("text"),
            F.count("text").alias("words"),
        )
    )
