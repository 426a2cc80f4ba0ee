"""Tests that the OCR job extracts text from image-only pages."""

import numpy as np

from tests.pdf_samples import LETTER_PDF, assemble_pdf
from tests.support import collect_sorted_rows
from tests.template_ocr import template_engine
from tetralake.operators.documents.conversion import ConversionOptions
from tetralake.operators.documents.ocr import make_ocr_converter, recognise_scans
from tetralake.plans.documents import queries
from tetralake.plans.documents.jobs import ConversionConfig
from tetralake.sources.tables import create_local_dataframe

GLYPH_PATTERNS = {
    "L": "#.. #.. #.. #.. ###",
    "O": "### #.# #.# #.# ###",
    "T": "### .#. .#. .#. .#.",
}
GLYPHS = {
    letter: np.array([list(row) for row in pattern.split()]) == "#"
    for letter, pattern in GLYPH_PATTERNS.items()
}


def make_scanned_pdf(line: str, first_marks: bytes = b"") -> bytes:
    """Build a PDF with a blank page followed by a greyscale scan of `line`.

    Glyphs are upscaled 3x and placed at two pixels per point. `first_marks` is prepended to the
    scanned page's content stream.
    """
    text_mask = np.zeros((9, 40), bool)
    for i, letter in enumerate(line):
        text_mask[2:7, 2 + 4 * i : 5 + 4 * i] = GLYPHS.get(letter, False)
    pixels = (
        np.where(text_mask, 40, 230)
        .astype(np.uint8)
        .repeat(3, axis=0)
        .repeat(3, axis=1)
        .tobytes()
    )
    content_stream = first_marks + b"q 60 0 0 13.5 10 66.5 cm /Im Do Q"
    return assemble_pdf(
        [
            b"<< /Pages 2 0 R >>",
            b"<< /Kids [3 0 R 4 0 R] >>",
            b"<< /Type /Page >>",
            b"<< /MediaBox [0 0 99 100] /Contents 5 0 R"
            b" /Resources << /XObject << /Im 6 0 R >> >> >>",
            b"<< /Length %d >>\nstream\n%s\nendstream"
            % (len(content_stream), content_stream),
            b"<< /Width 120 /Height 27 /BitsPerComponent 8 /Length %d >>\nstream\n%s\nendstream"
            % (len(pixels), pixels),
        ]
    )


def files(spark):
    contents = {
        "scan": make_scanned_pdf("LOT TO"),
        "blank": make_scanned_pdf(""),
        "text": LETTER_PDF,
        "bad": b"?",
    }
    return create_local_dataframe(
        spark, contents.items(), "path string, content binary"
    )


def test_ocr_returns_words_and_bounding_boxes(spark):
    assert collect_sorted_rows(
        recognise_scans(files(spark), template_engine(GLYPHS))
    ) == [
        ("bad", *[None] * 8, "UnreadablePdf: not a PDF"),
        ("blank", 2, *[None] * 8),
        ("scan", 2, 0, "LOT", 13, 23, 29.5, 30.5, 1, None),
        ("scan", 2, 1, "TO", 37, 23, 47.5, 30.5, 1, None),
    ]


def test_engine_errors_are_recorded_per_page(spark):
    ocr_df = recognise_scans(files(spark), lambda: lambda image: 1 / 0)
    assert collect_sorted_rows(ocr_df.filter("error LIKE 'ZeroDivision%'"), "path") == [
        ("blank",),
        ("scan",),
    ]


def test_conversion_runs_ocr_only_when_enabled(spark):
    def convert_to_markdown(ocr):
        config = ConversionConfig(
            make_ocr_converter(template_engine(GLYPHS)), ConversionOptions(ocr=ocr)
        )
        return collect_sorted_rows(
            config.records(files(spark)).filter("converted"), "path", "full_markdown"
        )

    assert convert_to_markdown(True) == [("scan", "LOT TO"), ("text", " Just text ")]
    assert convert_to_markdown(False) == [("text", " Just text ")]


def test_missing_image_does_not_affect_other_images(spark):
    rows = [("scan", make_scanned_pdf("LOT", first_marks=b"/Gone Do "))]
    corrupt_df = create_local_dataframe(spark, rows, "path string, content binary")
    ocr_df = recognise_scans(corrupt_df, template_engine(GLYPHS))
    result_df = ocr_df.selectExpr("page", "text", "error IS NULL")
    assert collect_sorted_rows(result_df) == [(2, None, False), (2, "LOT", True)]


def test_engine_receives_exactly_the_scanned_pages(spark, medium_tables):
    ocr_df = queries.ocr_scanned_pages(spark, medium_tables, lambda: lambda image: [])
    scanned_df = queries.pdf_page_coverage(spark, medium_tables).filter(
        "status = 'scanned'"
    )
    ocr_pages = collect_sorted_rows(ocr_df.filter("error IS NULL"), "path", "page")
    assert ocr_pages and ocr_pages == collect_sorted_rows(scanned_df, "path", "page")
