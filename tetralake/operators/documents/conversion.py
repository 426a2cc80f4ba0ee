"""Run a document converter over a collection of files.

A converter parses one file into pages of positioned text blocks and cell bounding boxes. It is the
only step that runs in Python, and the extension point for a full PDF or OCR engine.
"""

import time
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tetralake.models.calls import describe_error
from tetralake.operators.relational import skew_join
from tetralake.sources.folders import BatchTransform, read_files
from tetralake.sources.pdf import MAX_STREAM_BYTES, UnreadablePdf, read_drawings
from tetralake.sources.scratch import materialize

Box = tuple[float, float, float, float]

_FILES_PER_BATCH = 64
_BLOCK = pa.struct(
    dict.fromkeys(("x", "y", "font_size"), pa.float64()) | {"text": pa.string()}
)
_CELL = pa.struct(
    {"left": pa.float64(), "top": pa.float64(), "blocks": pa.list_(pa.int32())}
)
_PAGE = pa.struct(
    {
        "blocks": pa.list_(_BLOCK),
        "tables": pa.list_(pa.list_(_CELL)),
        "has_image": pa.bool_(),
    }
)
_CONVERTED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "pages": pa.list_(_PAGE),
        "seconds": pa.float64(),
        "error": pa.string(),
    }
    | {"content_digest": pa.string()}
)


@dataclass(frozen=True)
class ConversionOptions:
    """Options passed to a converter."""

    ocr: bool = True
    """Run OCR on image-only pages, if the converter supports it."""
    table_structure: bool = True
    """Detect tables and their cells."""
    cell_matching: bool = True
    """Assign text inside a cell's bounding box to that cell; otherwise it remains body text."""
    max_stream_bytes: int = MAX_STREAM_BYTES
    """Maximum decompressed stream size, to protect task memory. Files exceeding it get an error."""


class Page(NamedTuple):
    """A converted page, with coordinates in points from its bottom-left corner."""

    blocks: list[tuple[float, float, float, str]]
    """`(x, y, font size, text)` in any order."""
    tables: list[list[Box]]
    """For each table, the `(left, bottom, right, top)` of its cells."""
    has_image: bool = False


Converter = Callable[[ConversionOptions], Callable[[bytes], list[Page]]]


def text_layer_converter(options: ConversionOptions) -> Callable[[bytes], list[Page]]:
    """Build the default converter, which extracts the text layer and ruled tables without OCR."""

    def convert(content: bytes) -> list[Page]:
        pages = text_layer(content, options)
        if not has_text(pages):
            raise UnreadablePdf(
                "there is no text layer, and this converter has no OCR engine"
            )
        return pages

    return convert


def text_layer(content: bytes, options: ConversionOptions) -> list[Page]:
    def detect_tables(rectangles: list[Box]) -> list[list[Box]]:
        return _group_by_shared_corners(rectangles) if options.table_structure else []

    drawings = read_drawings(content, options.max_stream_bytes)
    if not drawings:
        raise UnreadablePdf("the file has no page")
    return [
        Page(page.texts, detect_tables(page.rectangles), bool(page.pictures))
        for page in drawings
    ]


def has_text(pages: list[Page]) -> bool:
    return any(text for page in pages for *_, text in page.blocks)


def convert_files(
    files: DataFrame,
    converter: Converter = text_layer_converter,
    options: ConversionOptions = ConversionOptions(),
) -> DataFrame:
    """Convert each `(path, content)` row to `(path, pages, seconds, error, content_digest)`.

    The converter is initialised once per task. A file that fails to convert has an `error` instead
    of pages. The binary content is dropped after this step.
    """
    step = _make_conversion_step(converter, options)
    return files.select("path", "content").mapInArrow(
        step, from_arrow_schema(_CONVERTED_SCHEMA)
    )


def convert_listed_files(
    listing: DataFrame,
    folder: str,
    converter: Converter = text_layer_converter,
    options: ConversionOptions = ConversionOptions(),
) -> DataFrame:
    """Convert a listing of `folder` like `convert_files`, with bounded read-ahead per task."""
    step = _make_conversion_step(converter, options)
    return read_files(listing, folder, step, from_arrow_schema(_CONVERTED_SCHEMA))


def _make_conversion_step(
    converter: Converter, options: ConversionOptions
) -> BatchTransform:
    def hash_content(content: bytes | None) -> dict:
        return {
            "content_digest": "" if content is None else sha256(content).hexdigest()
        }

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = converter(options)

        def try_convert(content: bytes | None) -> dict:
            start_time = time.perf_counter()
            try:
                if content is None:
                    raise OSError("the file could not be read")
                pages = [
                    _assign_blocks_to_cells(Page(*page)) for page in convert(content)
                ]
            except Exception as error:
                return {"error": describe_error(error)}
            return {"pages": pages, "seconds": time.perf_counter() - start_time}

        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                rows = batch.slice(offset, _FILES_PER_BATCH).to_pylist()
                records = [
                    row | hash_content(row["content"]) | try_convert(row["content"])
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(records, _CONVERTED_SCHEMA)

    return convert_batches


def content_digest() -> Column:
    """Return the SHA-256 digest identifying a file version, or an empty string if unreadable."""
    return F.coalesce(F.sha2("content", 256), F.lit("")).alias("content_digest")


def profile_files(files: DataFrame) -> DataFrame:
    """Return the size, PDF flag and number of identical files for each `(path, content)` row."""
    content = F.col("content")
    profiles = files.select(
        "path",
        F.length(content).cast("long").alias("size_bytes"),
        (F.substring(content, 1, 5) == F.lit(b"%PDF-")).alias("is_pdf"),
        F.sha2(content, 256).alias("digest"),
    )
    profiles = materialize(profiles)
    digest_counts = profiles.groupBy("digest").agg(
        F.count("*").alias("identical_files")
    )
    return skew_join(profiles, digest_counts, ["digest"], "left").drop("digest")


def _assign_blocks_to_cells(page: Page) -> tuple:
    """Return the page with each cell as `(left, top, indices of blocks starting in its box)`.

    When boxes in a table share a top-left corner, such as a cell and an outer border, only the
    smallest is kept. Blocks are located by binary search, first by row and then by cell.
    """
    blocks_by_y = sorted((y, x, idx) for idx, (x, y, *_) in enumerate(page.blocks))

    def slice_range(positions: list[tuple], low: float, high: float) -> list[tuple]:
        return positions[
            bisect_left(positions, (low,)) : bisect_left(positions, (high,))
        ]

    @cache
    def get_row_blocks(bottom: float, top: float) -> list[tuple]:
        return sorted(
            position[1:] for position in slice_range(blocks_by_y, bottom, top)
        )

    def size_key(box: Box) -> tuple[float, float]:
        return round((box[2] - box[0]) * (box[3] - box[1]), 6), box[2] - box[0]

    def build_cells(boxes: list[Box]) -> list[tuple]:
        smallest_by_corner = {
            (box[0], box[3]): box for box in sorted(boxes, key=size_key, reverse=True)
        }
        return [
            (
                left,
                top,
                [
                    idx
                    for _, idx in slice_range(get_row_blocks(bottom, top), left, right)
                ],
            )
            for left, bottom, right, top in smallest_by_corner.values()
        ]

    return (
        page.blocks,
        [build_cells(boxes) for boxes in page.tables if boxes],
        page.has_image,
    )


def _group_by_shared_corners(rectangles: list[Box]) -> list[list[Box]]:
    """Group a page's distinct rectangles into connected components by shared corners."""

    def get_corners(box: Box) -> list[tuple[float, float]]:
        return [(x, y) for x in box[0::2] for y in box[1::2]]

    unvisited = set(rectangles)
    boxes_by_corner = defaultdict(list)
    for box in unvisited:
        for corner in get_corners(box):
            boxes_by_corner[corner].append(box)
    tables = []
    while unvisited:
        table = [unvisited.pop()]
        for box in table:
            for corner in get_corners(box):
                neighbours = unvisited.intersection(boxes_by_corner.pop(corner, ()))
                unvisited -= neighbours
                table += neighbours
        tables.append(table)
    return tables
