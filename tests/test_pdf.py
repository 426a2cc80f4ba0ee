"""Tests for extracting text blocks, table cells, markdown and financials from synthetic PDFs."""

import json
import re
import time
import zlib
from pathlib import Path

import pytest

from tests import pdf_samples
from tests.pdf_samples import SAMPLE_FILES, pdf, table, text
from tests.support import (
    with_call_counter,
    get_executed_plan,
    collect_sorted_rows,
    inject_failure,
    read_table_rows,
)
from tetralake.models import standins
from tetralake.models.calls import Model
from tetralake.operators.documents import layout
from tetralake.operators.documents.conversion import (
    ConversionOptions,
    Page,
    convert_files,
    text_layer_converter,
)
from tetralake.operators.documents.summaries import SUMMARY_INSTRUCTION
from tetralake.operators.documents.unruled_tables import recognise_tables
from tetralake.plans.documents import jobs, queries
from tetralake.sources.folders import list_files, read_files, read_folder, write_folder
from tetralake.sources.pdf import UnreadablePdf, read_drawings
from tetralake.sources.storage import Folder
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import create_local_dataframe
from tetralake.streaming.queries import stream_pdf_ingest

REPORT_PATHS = ["Relatório 100% [a]#?.PDF", "report.v2.pdf"]
LETTER_PATHS = [".letter", "_letter.pdf.gz"]
TOP_LEVEL_PATHS = sorted(path for path in SAMPLE_FILES if "/" not in path)
TABLES = [
    "|  A\\|rea\\ | EXPENDITURES | Profits | profits |\n| --- | --- | --- | --- |\n"
    "| Fuel | 1,234.10 | n/a | 9 |\n| Rent | -0.2 |  | 9 |\n| TOTAL | 1,233.90 | 5 |  |",
    "| Notes |\n| --- |",
    "| Profits |\n| --- |\n| 0.1 |\n| 0.2 |",
]
TABLES_MARKDOWN = "\n".join(
    f"Table {i}:\n{markdown}" for i, markdown in enumerate(TABLES)
)
FULL_MARKDOWN = "\n\n".join(
    [
        "# Annual report",
        "## • Costs",
        TABLES[0],
        "- Café (ET) \\ /Encrypt endstream",
        *TABLES[1:],
    ]
)
EXPECTED_ENTRIES = [
    (0, 1233.9, None, "A|rea\\"),
    (1, None, None, "Notes"),
    (2, None, 0.3, "Profits"),
]


def make_files_df(spark, contents):
    return create_local_dataframe(
        spark, contents.items(), "path string, content binary"
    )


def expected_rows_per_file(report_values, letter_values, unreadable_values=None):
    """Build the expected row for each file from the values given for its file type."""
    values_by_path = dict.fromkeys(REPORT_PATHS, report_values) | dict.fromkeys(
        LETTER_PATHS, letter_values
    )
    paths = TOP_LEVEL_PATHS if unreadable_values else sorted(values_by_path)
    return [(path, *values_by_path.get(path, unreadable_values)) for path in paths]


@pytest.fixture
def folder(spark, tmp_path):
    write_folder(make_files_df(spark, SAMPLE_FILES), str(tmp_path))
    return str(tmp_path)


def test_parses_literal_escaped_and_hex_strings():
    content_stream = (
        rb"% (comment"
        b"\n"
        rb"BT /F1 9 Tf 1 2 Td (a(b)\051\351\n) Tj [<41 4> -20 (c)] TJ ET"
    )
    assert read_drawings(pdf([content_stream]))[0].texts == [(1, 2, 9, "a(b))é\n A@c")]


def test_parses_deeply_nested_parentheses_in_strings():
    nested = "(" * 50 + "50% \\) off" + ")" * 50
    content_stream = f"% ((\nBT ({nested}) Tj (next) Tj ET".encode()
    assert (
        read_drawings(pdf([content_stream]))[0].texts[0][3]
        == nested.replace("\\", "") + " next"
    )


def test_stream_size_limit_is_configurable():
    content = pdf([text(0, 0, "x" * 5000)], compress=True)
    assert text_layer_converter(ConversionOptions(max_stream_bytes=6000))(content)
    with pytest.raises(UnreadablePdf, match="too large"):
        text_layer_converter(ConversionOptions(max_stream_bytes=4000))(content)


def test_applies_translation_and_scaling():
    content_stream = b"q 2 0 0 2 10 0 cm 5 5 -1 -2 re BT /F1 3 Tf 4 0 0 4 1 1 Tm (x) Tj ET Q 0 0 1 1 re"
    page = read_drawings(pdf([content_stream]))[0]
    assert page.texts == [(12, 2, 24, "x")]
    assert page.rectangles == [(18, 6, 20, 10), (0, 0, 1, 1)]


# Synthetic files, deliberately corrupted for this test.
@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (pdf([b"BT (open Tj ET"]), "string is not closed"),
        (pdf([b"BT (x) Tj"]), "text object is not closed"),
        (pdf([b"0 1 -1 0 0 0 cm"]), "rotated"),
        (pdf_samples.assemble_pdf([b"<< /Subtype /Type0 >>"]), "composite"),
        (pdf([b"q Q"]).replace(b"/Length 3", b"/Length 1"), "wrong length"),
        (pdf([b"q Q"]).replace(b"[3 0 R]", b"[2 0 R]"), "cycle"),
        (pdf([b"q Q"]).replace(b"[3 0 R]", b"[9 0 R]"), "missing"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_pdf_raises_with_reason(content, reason):
    with pytest.raises(UnreadablePdf, match=reason):
        read_drawings(content)


def test_read_folder_returns_all_top_level_files(spark, folder):
    assert dict(read_folder(spark, folder).collect()) == {
        path: SAMPLE_FILES[path] for path in TOP_LEVEL_PATHS
    }
    assert collect_sorted_rows(list_files(spark, folder, "*letter*"), "path") == [
        (path,) for path in LETTER_PATHS
    ]
    missing_df = create_local_dataframe(
        spark, [("gone.pdf", 9)], "path string, size_bytes bigint"
    )
    assert collect_sorted_rows(read_files(missing_df, folder)) == [("gone.pdf", None)]


def test_inventory_avoids_folder_listing(spark, database, folder, monkeypatch):
    entries = [(path, len(SAMPLE_FILES[path]), 0) for path in TOP_LEVEL_PATHS]
    inventory_df = create_local_dataframe(
        spark, entries, "path string, size_bytes bigint, modified_ms bigint"
    )
    monkeypatch.delattr("tetralake.sources.folders.list_files")
    letters_df = read_folder(spark, folder, "*letter*", inventory_df)
    assert dict(letters_df.collect()) == {
        path: SAMPLE_FILES[path] for path in LETTER_PATHS
    }
    records_df = jobs.convert_folder(
        spark, folder, f"{database}.t", inventory=inventory_df
    )
    assert collect_sorted_rows(records_df, "path") == collect_sorted_rows(
        inventory_df, "path"
    )


def test_write_folder_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path below"):
        write_folder(
            make_files_df(spark, {"../outside": b""}), str(tmp_path / "inside")
        )


def test_binary_files_query_reports_size_format_and_duplicates(spark, tables):
    files = {
        row["path"]: row["content"] for row in read_table_rows(tables, "pdf_files")
    }
    files = {path: content for path, content in files.items() if "/" not in path}
    assert collect_sorted_rows(queries.src_binary_files(spark, tables)) == sorted(
        (
            path,
            len(content),
            content.startswith(b"%PDF-"),
            list(files.values()).count(content),
        )
        for path, content in files.items()
    )


def test_read_text_layer_returns_blocks_and_records_errors(spark, database):
    blocks_df = jobs.read_text_layer(
        make_files_df(spark, SAMPLE_FILES), f"{database}.unreadable"
    )
    assert collect_sorted_rows(
        blocks_df.filter("path = 'archive/old.pdf' AND block_index < 2").drop("path")
    ) == [
        (1, 0, 56, 780, 18, "Annual report"),
        (1, 1, 56, 740, 14, "• Costs"),
        (3, 0, 60, 487, 9, "Notes"),
        (3, 1, 304, 487, 9, "Profits"),
    ]
    errors_by_path = dict(spark.table(f"{database}.unreadable").collect())
    assert set(errors_by_path) == set(TOP_LEVEL_PATHS) - {*REPORT_PATHS, *LETTER_PATHS}
    assert (
        "encrypted" in errors_by_path["locked.pdf"]
        and "no text layer" in errors_by_path["picture.pdf"]
    )


def test_text_blocks_match_regex_extraction_from_raw_streams(spark, medium_tables):
    expected = []
    for file in read_table_rows(medium_tables, "pdf_files"):
        if (
            not file["content"].rstrip().endswith(b"%%EOF")
            or b"/Encrypt" in file["content"]
        ):
            continue
        streams = re.findall(
            rb"(?s)(Decode)? >>\nstream\n(.*?)\nendstream", file["content"]
        )
        for compressed, data in streams:
            content_stream = zlib.decompress(data) if compressed else data
            text_objects = re.findall(
                rb"F1 (\S+) Tf (?:12 TL )?(\S+) (\S+) Td (.*) ET", content_stream
            )
            for size, x, y, text_ops in text_objects:
                joined = b" ".join(text_ops[1:-4].split(b") Tj T* ("))
                unescaped = re.sub(rb"\\([()])|(\\.)", rb"\1\2", joined).decode(
                    "unicode_escape"
                )
                geometry = float(x), float(y), float(size)
                expected.append(
                    (
                        file["path"],
                        *geometry,
                        unescaped.encode("latin-1").decode("cp1252"),
                    )
                )
    blocks_df = queries.pdf_text_blocks(spark, medium_tables)
    assert collect_sorted_rows(
        blocks_df, "path", "x", "y", "font_size", "text"
    ) == sorted(expected)


def test_extracted_cells_match_source_tables(spark, odd_tables):
    source_tables = [
        (1, pdf_samples.FINANCIAL_TABLE),
        (3, [["Notes"]]),
        (3, [["Profits"], ["0.1"], ["0.2"]]),
    ]
    assert collect_sorted_rows(queries.pdf_table_cells(spark, odd_tables)) == [
        (path, table_index, row_index, col_index, page, cell)
        for path in sorted([*REPORT_PATHS, "archive/old.pdf"])
        for table_index, (page, rows) in enumerate(source_tables)
        for row_index, row in enumerate(rows)
        for col_index, cell in enumerate(row)
        if cell is not None
    ]


def test_folder_to_table(spark, odd_tables):
    records_df = queries.pdf_folder_to_table(spark, odd_tables)
    columns = "path", "converted", "num_pages", "full_markdown", "tables_markdown"
    assert collect_sorted_rows(records_df, *columns) == expected_rows_per_file(
        (True, 3, FULL_MARKDOWN, TABLES_MARKDOWN),
        (True, 1, " Just text ", ""),
        (False, None, None, None),
    )
    for row in records_df.collect():
        assert row.total_conversion_time_secs >= 0 if row.converted else row.error


def laid_out_by_hand(page):
    """Return a page's markdown blocks using a brute-force reference implementation."""

    def get_corners(boxes):
        return {(x, y) for box in boxes for x in box[::2] for y in box[1::2]}

    def starts_in_box(block, box):
        return box[0] <= block[0] < box[2] and box[1] <= block[1] < box[3]

    blocks, groups, items = (
        sorted(page.texts, key=lambda block: (-block[1], block[0])),
        [],
        [],
    )
    for box in page.rectangles:
        connected = [
            group for group in groups if get_corners(group) & get_corners([box])
        ]
        groups = [group for group in groups if group not in connected] + [
            {box}.union(*connected)
        ]
    for group in groups:
        cells = {
            (-b[3], b[0]): " ".join(t[3] for t in blocks if starts_in_box(t, b))
            for b in group
        }
        row_edges, col_edges = (sorted(set(edges)) for edges in zip(*cells))
        rows = [
            [cells.get((y, x), "").replace("|", "\\|") for x in col_edges]
            for y in row_edges
        ]
        rows.insert(1, ["---"] * len(col_edges))
        items.append(
            (
                row_edges[0],
                col_edges[0],
                "\n".join(f"| {' | '.join(row)} |" for row in rows),
            )
        )
    for x, y, size, block_text in blocks:
        if not any(starts_in_box((x, y), box) for box in page.rectangles):
            prefix = "# " if size >= 18 else "## " if size >= 14 else ""
            items.append((-y, x, re.sub("^• ", "- ", prefix + block_text)))
    return [markdown for *_, markdown in sorted(items, key=lambda item: item[:2])]


def test_markdown_matches_reference_implementation(spark, medium_tables):
    contents = {
        row["path"]: row["content"]
        for row in read_table_rows(medium_tables, "pdf_files")
    }
    records = (
        queries.pdf_folder_to_table(spark, medium_tables).filter("converted").collect()
    )
    assert records
    for record in records:
        pages = map(laid_out_by_hand, read_drawings(contents[record.path]))
        assert record.full_markdown == "\n\n".join(
            block for page in pages for block in page
        )


def test_conversion_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        jobs.ConversionConfig().records(make_files_df(spark, SAMPLE_FILES))
    )


def test_options_are_passed_to_converter(spark):
    def convert_to_markdown(*config_args):
        files_df = make_files_df(spark, {"t": pdf(table(0, 99, [["x"]]))})
        return (
            jobs.ConversionConfig(*config_args).records(files_df).first().full_markdown
        )

    def make_echo_converter(options):
        return lambda content: [Page([(0, 0, 9, f"ocr {options.ocr}")], [])]

    assert (
        convert_to_markdown(make_echo_converter, ConversionOptions(ocr=False))
        == "ocr False"
    )
    assert (
        convert_to_markdown(
            text_layer_converter, ConversionOptions(table_structure=False)
        )
        == "x"
    )
    unmatched_markdown = convert_to_markdown(
        text_layer_converter, ConversionOptions(cell_matching=False)
    )
    assert unmatched_markdown == "|  |\n| --- |\n\nx"


def test_structured_replies(spark, odd_tables):
    replies_df = queries.model_structured(spark, odd_tables)
    assert collect_sorted_rows(
        replies_df.drop("asset_financials")
    ) == expected_rows_per_file((3, 1233.9, 0.3), (0, 0, 0))
    reply = json.loads(replies_df.filter("num_entries > 0").first().asset_financials)
    assert [
        tuple(entry.values()) for entry in reply["table_summary"]
    ] == EXPECTED_ENTRIES


def test_financial_rows(spark, odd_tables):
    summary = " ".join(FULL_MARKDOWN.split()[:40])
    assert collect_sorted_rows(queries.pdf_to_financial_rows(spark, odd_tables)) == [
        (path, path[:-4], *entry, summary)
        for path in REPORT_PATHS
        for entry in EXPECTED_ENTRIES
    ]


def test_streaming_pdf_ingestion(spark, odd_tables):
    expected = expected_rows_per_file(
        (True, 3, 3, 1233.9, 0.3), (True, 1, 0, 0, 0), (False, *[None] * 4)
    )
    assert collect_sorted_rows(stream_pdf_ingest(spark, odd_tables)) == expected


def test_incremental_conversion_matches_full_conversion(spark, tables):
    incremental_df = queries.pdf_convert_resume(spark, tables)
    columns = "path", "converted", "num_pages", "tables_markdown"
    full_df = queries.pdf_folder_to_table(spark, tables)
    assert collect_sorted_rows(incremental_df, *columns) == collect_sorted_rows(
        full_df, *columns
    )
    modified_at_by_path = {
        row["path"]: row["modified_at"] for row in read_table_rows(tables, "pdf_files")
    }
    for path, run_number in collect_sorted_rows(incremental_df, "path", "run_number"):
        assert run_number == (
            1 if modified_at_by_path[path] < queries.SECOND_DELIVERY else 2
        )


def test_incremental_conversion_skips_committed_files(
    spark, database, folder, monkeypatch
):
    converter_calls = spark.sparkContext.accumulator(0)

    def make_counting_converter(options):
        convert = text_layer_converter(options)
        return lambda content: converter_calls.add(1) or convert(content)

    def run_job():
        converter_calls.value = 0
        return jobs.convert_new_files(
            spark,
            folder,
            f"{database}.t",
            jobs.ConversionConfig(make_counting_converter),
        )

    initial_rows = collect_sorted_rows(run_job())
    Path(folder, "late.pdf").write_bytes(pdf_samples.LETTER_PDF)
    inject_failure(monkeypatch, Folder, "publish_as")
    with pytest.raises(InterruptedError):
        run_job()
    assert collect_sorted_rows(spark.table(f"{database}.t")) == initial_rows
    updated_rows = collect_sorted_rows(run_job())
    assert converter_calls.value == 1 and [
        row[0] for row in updated_rows if row not in initial_rows
    ] == ["late.pdf"]
    assert collect_sorted_rows(run_job()) == updated_rows and converter_calls.value == 0


def test_restart_skips_completed_calls_and_malformed_replies_are_quarantined(
    spark, database, folder
):
    summariser, summariser_calls = with_call_counter(
        spark, standins.lead_summariser(SUMMARY_INSTRUCTION)
    )
    extractor, extractor_calls = with_call_counter(
        spark, Model("chatty", lambda: lambda request: "No idea.")
    )
    table_names = jobs.ExtractionTables.in_database(database)
    for _ in range(2):
        assert jobs.folder_to_financial_rows(
            spark, folder, table_names, summariser, extractor
        ).isEmpty()
    assert summariser_calls.value == extractor_calls.value == 4
    failure = "malformed", "No idea."
    failures_df = spark.table(table_names.failures)
    assert collect_sorted_rows(
        failures_df, "path", "status", "asset_financials"
    ) == expected_rows_per_file(failure, failure)

    documents_df = spark.table(table_names.conversions).filter("converted")
    retry_extractor = standins.column_adder()
    financials_df = jobs.extract_financial_rows(
        documents_df, table_names, summariser, retry_extractor, retry_failures=True
    )
    assert financials_df.count() == 6 and spark.table(table_names.failures).isEmpty()


def test_borderless_table_with_merged_cells(spark):
    rows = [
        ["Site", "Figures for the whole of the year", ""],
        ["", "Costs", "Profits"],
        ["", "10", "20"],
        ["", "30", "40"],
        ["South", "50", "60"],
    ]
    prose_ops = [text(56, 700 - 12 * n, "Just a line of prose") for n in range(3)]
    page_ops = [
        *prose_ops,
        *table(56, 600, rows, ruled=False),
        text(60, 542, "North", size=9),
    ]
    cells_df = recognise_tables(
        layout.extract_text_blocks(
            convert_files(make_files_df(spark, {"t": pdf(page_ops)}))
        )
    )
    actual = collect_sorted_rows(
        cells_df, "row_index", "col_index", "row_span", "col_span", "text"
    )
    merged_cells = [(0, 1, 1, 2, rows[0][1]), (2, 0, 2, 1, "North")]
    unmerged_cells = [
        (r, c, 1, 1, value)
        for r, row in enumerate(rows)
        for c, value in enumerate(row)
        if value
    ]
    assert actual == sorted(
        merged_cells + [cell for cell in unmerged_cells if cell[:2] != (0, 1)]
    )


def test_borderless_table_recognition_matches_border_based_extraction(
    spark, medium_tables
):
    columns = "path", "page", "row_index", "col_index", "text"
    non_empty_cells_df = queries.pdf_table_cells(spark, medium_tables).filter(
        "text != ''"
    )
    expected = set(collect_sorted_rows(non_empty_cells_df, *columns))
    actual = set(
        collect_sorted_rows(
            queries.table_structure_recognition(spark, medium_tables), *columns
        )
    )
    assert len(expected & actual) / len(expected | actual) > 0.99


def extract_borderless_cells(spark, page_ops):
    blocks_df = layout.extract_text_blocks(
        convert_files(make_files_df(spark, {"t": pdf(page_ops)}))
    )
    return collect_sorted_rows(
        recognise_tables(blocks_df), "row_index", "col_index", "col_span", "text"
    )


def test_borderless_table_with_large_header_and_right_aligned_numbers(spark):
    rows = [["Site", "In", "Out"], ["North", "5", "1,200"], ["South", "41", "7"]]
    rows += [["", "", "12,345,678.90"], ["", "9,876,543.21", "3"], ["Total", "46", ""]]
    page_ops = [text(56, 618, "Figures for the year", size=14)]
    expected = []
    for row_index, row in enumerate(rows):
        size = 9 if row_index else 12
        x_positions = 56, 250 - 0.5 * size * len(row[1]), 350 - 0.5 * size * len(row[2])
        page_ops += [
            text(x, 600 - 16 * row_index, value, size=size)
            for x, value in zip(x_positions, row)
            if value
        ]
        expected += [
            (row_index, col_index, 1, value)
            for col_index, value in enumerate(row)
            if value
        ]
    assert extract_borderless_cells(spark, page_ops) == expected


def test_two_column_prose_is_not_detected_as_table(spark):
    lines = ["and so the year went on"] * 4 + ["to its end."]
    page_ops = [
        text(x, 700 - 12 * n, line) for x in (56, 300) for n, line in enumerate(lines)
    ]
    assert extract_borderless_cells(spark, page_ops) == []


def test_outer_table_border_is_not_detected_as_cell(spark):
    bordered_pdf = pdf(
        [b"56 664 200.2 36 re S", *table(56, 700, [["a", "b"], ["c", "d"]])]
    )
    cells_df = layout.extract_table_cells(
        convert_files(make_files_df(spark, {"t": bordered_pdf}))
    )
    actual = collect_sorted_rows(cells_df, "row_index", "col_index", "text")
    assert actual == [(0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (1, 1, "d")]


def test_converts_ten_thousand_cell_page_within_time_limit(spark):
    rows = [
        [f"{row_index}/{col_index}" for col_index in range(100)]
        for row_index in range(100)
    ]
    files_df = make_files_df(spark, {"t": pdf(table(0, 2000, rows))})
    start_time = time.perf_counter()
    lines = jobs.ConversionConfig().records(files_df).first().full_markdown.split("\n")
    assert time.perf_counter() - start_time < 10
    assert lines[2:] == [f"| {' | '.join(row)} |" for row in rows[1:]]


def test_scanned_pages_are_reported(spark, tmp_path):
    cover_ops = [text(0, 0, "Cover")]
    image_ops = [b"/Im1 Do"]
    contents = {
        "mixed": pdf(cover_ops, image_ops, cover_ops + image_ops, table(0, 99, [[""]])),
        "scan": pdf(image_ops),
    }
    files_df = make_files_df(
        spark, contents | {"a/blank": pdf([]), "no page": pdf(), "other": b"?"}
    )
    files_df.write.parquet(f"{tmp_path}/pdf_files.parquet")
    coverage_df = queries.pdf_page_coverage(spark, str(tmp_path))
    assert collect_sorted_rows(
        coverage_df.selectExpr("path", "page", "status", "error != ''")
    ) == [
        ("a/blank", 1, "blank", None),
        *(
            ("mixed", page, status, None)
            for page, status in enumerate(["text", "scanned", "mixed", "blank"], 1)
        ),
        ("no page", None, "unreadable", True),
        ("other", None, "unreadable", True),
        ("scan", 1, "scanned", None),
    ]
    converted_df = jobs.ConversionConfig().records(files_df).filter("converted")
    assert collect_sorted_rows(converted_df, "path", "unread_pages") == [("mixed", [2])]


def test_remote_folder_listing_matches_local_listing(spark, folder):
    mount_key = "fs.viewfs.mounttable.listed.link./files"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, f"file://{folder}")
    assert collect_sorted_rows(
        list_files(spark, "viewfs://listed/files")
    ) == collect_sorted_rows(list_files(spark, folder))


def test_only_modified_files_are_reprocessed(spark, database, tmp_path):
    summariser, summariser_calls = with_call_counter(
        spark, standins.lead_summariser(SUMMARY_INSTRUCTION)
    )
    table_names = jobs.ExtractionTables.in_database(database)
    extractor = standins.column_adder()

    def run_with_profit(profit):
        for name, value in (("steady.pdf", "7"), ("moving.pdf", profit)):
            (tmp_path / name).write_bytes(pdf(table(56, 700, [["Profits"], [value]])))
        financials_df = jobs.folder_to_financial_rows(
            spark, str(tmp_path), table_names, summariser, extractor
        )
        return (
            collect_sorted_rows(financials_df, "profits"),
            summariser_calls.value,
            spark.table(table_names.conversions).count(),
        )

    assert run_with_profit("010") == ([(7,), (10,)], 2, 2)
    assert run_with_profit("999") == ([(7,), (999,)], 3, 3)
    assert run_with_profit("010") == ([(7,), (10,)], 3, 3)


@pytest.mark.parametrize("saved_batches", [1, 4], ids=["converting", "asking"])
def test_interrupted_job_resumes_from_failed_batch(
    spark, database, tmp_path, monkeypatch, saved_batches
):
    converter_calls = spark.sparkContext.accumulator(0)

    def make_counting_converter(options):
        convert = text_layer_converter(options)
        return lambda content: converter_calls.add(1) or convert(content)

    for i in range(60):
        (tmp_path / f"{i}.pdf").write_bytes(pdf_samples.REPORT_PDF)
    summariser, summariser_calls = with_call_counter(
        spark, standins.lead_summariser(SUMMARY_INSTRUCTION)
    )
    table_names = jobs.ExtractionTables.in_database(database)
    extractor = standins.column_adder()
    job_args = (
        spark,
        str(tmp_path),
        table_names,
        summariser,
        extractor,
        jobs.ConversionConfig(make_counting_converter),
    )
    inject_failure(monkeypatch, StoredTable, "append", after=saved_batches)
    with pytest.raises(InterruptedError):
        jobs.folder_to_financial_rows(*job_args, batch_size=20)
    assert 0 < (converter_calls.value + summariser_calls.value) % 60 < 30
    assert jobs.folder_to_financial_rows(*job_args, batch_size=20).count() == 60 * len(
        EXPECTED_ENTRIES
    )
    assert converter_calls.value == summariser_calls.value == 60


def test_sql_extraction_calls_both_models_once_per_readable_file(spark, odd_tables):
    sum_columns = standins.column_adder().connect()

    def make_wrapped_reply(request):
        assert (
            request.response_schema["properties"]["result"]["required"][2]
            == "table_summary"
        )
        return f'{{"result": {sum_columns(request)}}}'

    extractor, extractor_calls = with_call_counter(
        spark, Model("wrapping", lambda: make_wrapped_reply)
    )
    result_df = queries.sql_document_extraction(spark, odd_tables, extractor=extractor)
    assert collect_sorted_rows(
        result_df, "path", "ai_summary", "total_profits", "table_summary"
    ) == expected_rows_per_file(
        (" ".join(FULL_MARKDOWN.split()[:40]), 0.3, EXPECTED_ENTRIES),
        ("Just text", 0, []),
        [None] * 3,
    )
    assert (
        "result" not in result_df.filter("total_profits = 0").first().asset_financials
    )
    assert extractor_calls.value == 4


def test_structured_replies_with_custom_schema(spark, odd_tables):
    model = Model("fixed", lambda: lambda request: '{"currency": "EUR"}')
    replies_df = queries.model_structured(spark, odd_tables, model, "currency string")
    assert collect_sorted_rows(
        replies_df, "path", "currency"
    ) == expected_rows_per_file(["EUR"], ["EUR"])
