"""Derive reading order, table cells and markdown from converted files.

Each converted file is a single, independent row, so everything runs as array expressions in the
same stage as the conversion, without a shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions.binding import let
from tetralake.functions.markdown import (
    BLOCK_SEPARATOR,
    build_cell_grid,
    join_labelled_tables,
    render_pipe_table,
)
from tetralake.functions.text import file_stem
from tetralake.operators.relational import with_computed

TITLE_SIZE = 18
HEADING_SIZE = 14


def extract_text_blocks(converted_df: DataFrame) -> DataFrame:
    """Return one row per text block, indexed within each page top to bottom, left to right."""
    pages = converted_df.select(
        "path", F.posexplode("pages.blocks").alias("nth", "blocks")
    )
    blocks = F.posexplode(_sort_by_reading_order(F.col("blocks"))).alias(
        "block_index", "block"
    )
    return pages.select("path", (F.col("nth") + 1).alias("page"), blocks).select(
        "path", "page", "block_index", "block.*"
    )


def extract_table_cells(converted_df: DataFrame) -> DataFrame:
    """Return one row per cell, with its table index within the file, position and text."""

    def extract_tables(page: Column, page_index: Column) -> Column:
        tables = _page_tables(page, cell_matching=True)
        return F.transform(
            tables, lambda table: table.withField("page", page_index + 1)
        )

    tables = F.posexplode(F.flatten(F.transform("pages", extract_tables))).alias(
        "table_index", "found"
    )
    return (
        converted_df.select("path", tables)
        .select("path", "table_index", "found.page", F.inline("found.cells"))
        .select("path", "table_index", "row_index", "col_index", "page", "text")
    )


def build_document_records(
    converted_df: DataFrame, cell_matching: bool = True
) -> DataFrame:
    """Build one record per file with its name, page count, full and table markdown, or error.

    `unread_pages` lists the numbers of pages that contain an image but yielded no text.
    """
    unread_pages = F.transform(
        "pages", lambda page, idx: F.when(_page_status(page) == "scanned", idx + 1)
    )
    tables = F.filter("items", lambda item: item["is_table"])
    return with_computed(converted_df, "items", _document_items(cell_matching)).select(
        "path",
        file_stem(F.col("path")).alias("document"),
        F.col("error").isNull().alias("converted"),
        F.array_size("pages").cast("long").alias("num_pages"),
        F.array_join("items.markdown", BLOCK_SEPARATOR).alias("full_markdown"),
        join_labelled_tables(tables["markdown"]).alias("tables_markdown"),
        F.col("seconds").alias("total_conversion_time_secs"),
        "error",
        F.array_compact(unread_pages).alias("unread_pages"),
        "content_digest",
    )


def compute_page_coverage(converted_df: DataFrame) -> DataFrame:
    """Return `(path, page, status, error)`, with status 'text', 'scanned', 'mixed' or 'blank'.

    A file that could not be opened yields one row with status 'unreadable' and a null page.
    """
    statuses = F.posexplode_outer(F.transform("pages", _page_status)).alias(
        "nth", "status"
    )
    return converted_df.select("path", statuses, "error").selectExpr(
        "path", "nth + 1 AS page", "coalesce(status, 'unreadable') AS status", "error"
    )


def _page_status(page: Column) -> Column:
    has_text = F.exists(page["blocks"], lambda block: block["text"] != "")
    image_status = F.when(has_text, "mixed").otherwise("scanned")
    return (
        F.when(page["has_image"], image_status)
        .when(has_text, "text")
        .otherwise("blank")
    )


def _sort_by_reading_order(blocks: Column) -> Column:
    keyed = F.transform(
        blocks, lambda b, idx: F.struct(-b["y"], b["x"], idx, b.alias("block"))
    )
    return F.sort_array(keyed)["block"]


def _page_tables(page: Column, cell_matching: bool) -> Column:
    """Return a page's tables in reading order, each with its top-left corner and cells."""

    def get_cell_text(box: Column) -> Column:
        cell_blocks = _sort_by_reading_order(
            _blocks_at(page, F.sort_array(box["blocks"]))
        )
        return F.array_join(cell_blocks["text"], " ") if cell_matching else F.lit("")

    def build_table(boxes: Column) -> Column:
        def build_from_edges(edges: Column) -> Column:
            def build_cell(box: Column) -> Column:
                return F.struct(
                    (F.array_position(edges[0], -box["top"]) - 1)
                    .cast("int")
                    .alias("row_index"),
                    (F.array_position(edges[1], box["left"]) - 1)
                    .cast("int")
                    .alias("col_index"),
                    get_cell_text(box).alias("text"),
                )

            top_left = edges[0][0].alias("depth"), edges[1][0].alias("x")
            return F.struct(*top_left, F.transform(boxes, build_cell).alias("cells"))

        negated_tops = F.transform(boxes, lambda box: -box["top"])
        sorted_edges = (
            F.sort_array(F.array_distinct(coords))
            for coords in (negated_tops, boxes["left"])
        )
        return let(F.array(*sorted_edges), build_from_edges)

    return F.sort_array(F.transform(page["tables"], build_table))


def _blocks_at(page: Column, indices: Column) -> Column:
    return F.transform(indices, lambda idx: page["blocks"][idx])


@cache
def _document_items(cell_matching: bool) -> Column:
    """Return all pages' items. Cached: the expression is slow to build and every batch uses it."""
    return F.flatten(
        F.transform("pages", lambda page: _page_items(page, cell_matching))
    )


def _page_items(page: Column, cell_matching: bool) -> Column:
    """Render a page's tables and the text outside them as markdown items in reading order."""

    def build_item(
        depth: Column, x: Column, is_table: bool, idx: Column, markdown: Column
    ) -> Column:
        sort_keys = {"depth": depth, "x": x, "is_table": F.lit(is_table), "nth": idx}
        sort_cols = (value.alias(name) for name, value in sort_keys.items())
        return F.struct(*sort_cols, markdown.alias("markdown"))

    body_indices = F.transform(page["blocks"], lambda _, idx: idx)
    if cell_matching:
        body_indices = F.array_except(
            body_indices, F.flatten(F.flatten(page["tables"])["blocks"])
        )
    text_items = F.transform(
        _blocks_at(page, body_indices),
        lambda block, idx: build_item(
            -block["y"], block["x"], False, idx, _block_markdown(block)
        ),
    )
    table_items = F.transform(
        _page_tables(page, cell_matching),
        lambda t, idx: build_item(
            t["depth"],
            t["x"],
            True,
            idx,
            render_pipe_table(build_cell_grid(t["cells"])),
        ),
    )
    return F.sort_array(F.concat(text_items, table_items))


def _block_markdown(block: Column) -> Column:
    font_size = block["font_size"]
    text = block["text"]
    return (
        F.when(font_size >= TITLE_SIZE, F.concat(F.lit("# "), text))
        .when(font_size >= HEADING_SIZE, F.concat(F.lit("## "), text))
        .otherwise(F.regexp_replace(text, r"\A• ", "- "))
    )
