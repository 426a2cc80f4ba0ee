"""Table detection from text positions alone, for pages without ruling lines.

Blocks that share a baseline form a line. Closely spaced lines form a table if at least two of them
have multiple blocks and they are not multi-column prose. The font size may change only between
lines whose columns align, such as below a header. Column boundaries are inferred from the rows with
the most blocks. Text that spans several columns, or sits halfway between two rows, is a merged cell.

Every step operates within a page, so they all share a single shuffle on `(path, page)`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tetralake.functions.text import ordered_concat

# All in multiples of the font size.
_BASELINE_TOLERANCE = 0.3
_MAX_ROW_PITCH = 2.5
_CHARACTER_WIDTH = 0.45
# Lines count as prose if more than this fraction of their blocks have at least this many words.
_PROSE_SHARE, _PROSE_WORDS = 0.75, 4

_PAGE = ["path", "page"]
_TABLE = [*_PAGE, "run"]


def recognise_tables(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty table cell, given `blocks` from `layout.extract_text_blocks`.

    `table_on_page`, `row_index` and `col_index` are zero-based. Merged cells have a `row_span` or
    `col_span` greater than 1.
    """
    rows = _number_rows(_find_table_lines(_group_into_lines(blocks)))
    row_blocks = rows.select("*", F.posexplode("pieces").alias("nth", "piece")).drop(
        "pieces"
    )
    cells = _assign_columns(row_blocks).groupBy(*_TABLE, "row_index", "col_index")
    page_window = Window.partitionBy(*_PAGE).orderBy("run")
    return cells.agg(
        F.max("row_span").alias("row_span"),
        F.max("col_span").alias("col_span"),
        ordered_concat("piece.text", " ", "line", "nth").alias("text"),
    ).select(
        *_PAGE,
        (F.dense_rank().over(page_window) - 1).alias("table_on_page"),
        *("row_index", "col_index", "row_span", "col_span", "text"),
    )


def _group_into_lines(blocks: DataFrame) -> DataFrame:
    """Group blocks into lines with a `y`, font `size`, block `count` and left-to-right `pieces`."""
    page_window = Window.partitionBy(*_PAGE).orderBy("block_index")
    y_gap = F.lag("y").over(page_window) - F.col("y")
    block = F.expr(
        f"struct(x, x + {_CHARACTER_WIDTH} * font_size * length(text) AS end, text)"
    )
    return (
        blocks.filter(F.col("text").rlike(r"\S"))
        .withColumn("starts_line", y_gap > _BASELINE_TOLERANCE * F.col("font_size"))
        .withColumn("line", F.count_if("starts_line").over(page_window))
        .groupBy(*_PAGE, "line")
        .agg(
            F.max("y").alias("y"),
            F.max("font_size").alias("size"),
            F.count("*").alias("count"),
            F.sort_array(F.collect_list(block)).alias("pieces"),
        )
    )


def _find_table_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that belong to tables, with `run` identifying each table on its page.

    A table may include one leading and one trailing single-block line.
    """
    page_window = Window.partitionBy(*_PAGE).orderBy("line")
    table_window = Window.partitionBy(*_TABLE)
    lag_cols = {
        f"{name}_above": F.lag(name).over(page_window)
        for name in ("y", "size", "pieces")
    }
    num_aligned = """size(filter(pieces_above, upper -> exists(pieces,
        lower -> upper.x < lower.end + size AND lower.x < upper.end + size)))"""
    starts_run = f"""y_above - y > {_MAX_ROW_PITCH} * greatest(size, size_above)
        OR (size != size_above AND (count < 2 OR {num_aligned} < 2))"""
    prose_blocks = F.filter(
        "pieces.text", lambda x: F.regexp_count(x, F.lit(r"\S+")) >= _PROSE_WORDS
    )
    multi_block_line = F.when(F.col("count") > 1, F.col("line"))
    prose_ratio = F.when(F.col("count") > 1, F.size(prose_blocks) / F.col("count"))
    return (
        lines.withColumns(lag_cols)
        .withColumn("starts_run", F.expr(starts_run))
        .withColumn("run", F.count_if("starts_run").over(page_window))
        .withColumns(
            {
                "first": F.min(multi_block_line).over(table_window),
                "last": F.max(multi_block_line).over(table_window),
                "is_prose": F.avg(prose_ratio).over(table_window) > _PROSE_SHARE,
                "is_full": F.col("count") == F.max("count").over(table_window),
            }
        )
        .filter("first < last AND NOT is_prose AND line BETWEEN first - 1 AND last + 1")
    )


def _number_rows(lines: DataFrame) -> DataFrame:
    """Add `row_index` and `row_span`.

    A line between two closely spaced lines with more blocks spans both instead of starting a row.
    """
    window = Window.partitionBy(*_TABLE).orderBy("line")
    y_gap = F.lag("y").over(window) - F.lead("y").over(window)
    min_adjacent_count = F.least(
        F.lag("count").over(window), F.lead("count").over(window)
    )
    spans_rows = (y_gap <= _MAX_ROW_PITCH * F.col("size")) & (
        F.col("count") < min_adjacent_count
    )
    row_index = F.count_if(F.col("row_span") == 1).over(window).cast("int") - 1
    return lines.withColumn("row_span", F.when(spans_rows, 2).otherwise(1)).withColumn(
        "row_index", row_index
    )


def _assign_columns(blocks: DataFrame) -> DataFrame:
    """Add `col_index` and `col_span` to each block.

    Column bounds cover the blocks of fully populated rows, regardless of text alignment. Blocks in
    other rows are assigned to the columns they overlap, falling back to the nearest column.
    """
    column_window = Window.partitionBy(*_TABLE, "nth")
    left = F.min(F.expr("IF(is_full, piece.x, NULL)")).over(column_window).alias("left")
    right = (
        F.max(F.expr("IF(is_full, piece.end, NULL)")).over(column_window).alias("right")
    )
    column_bounds = F.collect_set(F.when(F.col("is_full"), F.col("column")))
    candidate_index = (
        "greatest(size(filter(columns, it -> it.left - size <= piece.x)) - 1, 0)"
    )
    # A block starting in the gap after a column may be long, right-aligned text in the next column.
    is_closer_to_next = """piece.x - columns[begun].right
        > greatest(get(columns, begun + 1).left - piece.end, 0)"""
    start_index = f"IF(is_full, nth, begun + int(begun + 1 < size(columns) AND {is_closer_to_next}))"
    end_index = "size(filter(columns, it -> it.left <= piece.end))"
    return (
        blocks.withColumn("column", F.struct(left, right))
        .withColumn(
            "columns", F.sort_array(column_bounds.over(Window.partitionBy(*_TABLE)))
        )
        .withColumn("begun", F.expr(candidate_index))
        .withColumn("col_index", F.expr(start_index))
        .withColumn(
            "col_span", F.expr(f"IF(is_full, 1, greatest({end_index} - col_index, 1))")
        )
    )
