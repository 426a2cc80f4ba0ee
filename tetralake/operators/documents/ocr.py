"""Run an OCR engine over the image-only pages of a collection of files.

Images are extracted and repartitioned before recognition, so a long scan is spread across many
tasks. The caller supplies the engine: a function, initialised once per task, that maps a greyscale
image to its words in reading order.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tetralake.models.calls import describe_error
from tetralake.operators.documents.conversion import (
    ConversionOptions,
    Converter,
    Page,
    has_text,
    text_layer,
)
from tetralake.sources.pdf import ScannedImage, UnreadablePdf, read_scans


class Word(NamedTuple):
    """A word, its bounding box in pixels from the top left, and a confidence from 0 to 1."""

    text: str
    x0: float
    y0: float
    x1: float
    y1: float
    confidence: float


Engine = Callable[[], Callable[[np.ndarray], list[Word]]]

_IMAGE = pa.struct(
    dict.fromkeys(("width", "height", "bits"), pa.int32()) | {"data": pa.binary()}
)
_SCAN_SCHEMA = pa.schema(
    {"path": pa.string(), "page": pa.int32(), "image": _IMAGE, "error": pa.string()}
    | dict.fromkeys(("left", "top", "width", "height"), pa.float64())
)
_WORD = pa.struct({"text": pa.string()} | dict.fromkeys(Word._fields[1:], pa.float64()))
_OCR_RESULT = pa.struct({"words": pa.list_(_WORD), "error": pa.string()})


def recognise_scans(files: DataFrame, engine: Engine) -> DataFrame:
    """Run OCR on the image-only pages of `(path, content)` files, returning one row per word.

    Bounding boxes are in points from the top left of the page. An image with no words yields one
    row with null text, and an unreadable file or image yields one row with an `error`.
    """

    @F.arrow_udf(from_arrow_type(_OCR_RESULT))
    def read_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        recognise = engine()

        def try_recognise(image: dict | None) -> dict:
            try:
                return {"words": recognise(_to_greyscale(**image)) if image else None}
            except Exception as error:
                return {"error": describe_error(error)}

        for images in batches:
            yield pa.array(
                [try_recognise(image.as_py()) for image in images], _OCR_RESULT
            )

    scans = files.select("path", "content").mapInArrow(
        _extract_images, from_arrow_schema(_SCAN_SCHEMA)
    )
    ocr_df = scans.repartition("path", "page").withColumn(
        "reading", read_words("image")
    )
    return ocr_df.selectExpr(
        "*", "posexplode_outer(reading.words) AS (word_index, word)"
    ).selectExpr(
        "path",
        "page",
        "word_index",
        "word.text",
        "left + word.x0 * width / image.width AS x0",
        "top + word.y0 * height / image.height AS y0",
        "left + word.x1 * width / image.width AS x1",
        "top + word.y1 * height / image.height AS y1",
        "word.confidence",
        "coalesce(error, reading.error) AS error",
    )


def make_ocr_converter(engine: Engine) -> Converter:
    """Extend the default converter with a text block for each line `engine` finds in a scan."""

    def build_converter(options: ConversionOptions) -> Callable[[bytes], list[Page]]:
        recognise = engine() if options.ocr else None

        def convert(content: bytes) -> list[Page]:
            pages = text_layer(content, options)
            for scan in (
                read_scans(content, options.max_stream_bytes) if recognise else ()
            ):
                # A page whose image cannot be extracted is still reported in `unread_pages`.
                with suppress(UnreadablePdf):
                    image = _to_greyscale(*scan.read_image())
                    pages[scan.page - 1].blocks.extend(
                        _group_words_into_lines(scan, image, recognise(image))
                    )
            if not has_text(pages):
                raise UnreadablePdf("no text was found")
            return pages

        return convert

    return build_converter


def _extract_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_image_row(scan: ScannedImage) -> dict:
        try:
            return scan._asdict() | {"image": scan.read_image()}
        except Exception as error:
            return {"page": scan.page, "error": describe_error(error)}

    def iter_image_rows(content: bytes) -> Iterator[dict]:
        try:
            yield from map(build_image_row, read_scans(content))
        except Exception as error:
            yield {"error": describe_error(error)}

    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in iter_image_rows(content.as_py()):
                yield pa.RecordBatch.from_pylist([row | {"path": path}], _SCAN_SCHEMA)


def _group_words_into_lines(
    scan: ScannedImage, image: np.ndarray, words: list[Word]
) -> Iterator[tuple]:
    """Group consecutive left-to-right words into lines and convert them to page coordinates."""
    x_scale = scan.width / image.shape[1]
    y_scale = scan.height / image.shape[0]
    for line in split_where(
        words, lambda prev, word: word.x0 < prev.x0 or word.y0 >= prev.y1
    ):
        first = line[0]
        x = scan.left + first.x0 * x_scale
        y = scan.page_height - scan.top - first.y1 * y_scale
        yield x, y, (first.y1 - first.y0) * y_scale, " ".join(
            word.text for word in line
        )


def _to_greyscale(width: int, height: int, bits: int, data: bytes) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(height, -1)
    if bits == 1:
        return np.unpackbits(rows, axis=1, count=width) * np.uint8(255)
    if bits != 8:
        raise ValueError(f"images of {bits} bits per component are not supported")
    return rows.reshape(height, width, -1).mean(axis=2).astype(np.uint8)


def split_where(items: list, should_split: Callable[..., bool]) -> list[list]:
    groups = []
    for item in items:
        if not groups or should_split(groups[-1][-1], item):
            groups.append([])
        groups[-1].append(item)
    return groups
