"""Document queries over `pdf_files`, `ocr_elements`, `extraction_replies` and `documents`.

Queries that accept a model default to a deterministic stub.
"""

from datetime import UTC, datetime
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tetralake.models import standins
from tetralake.models.calls import Model
from tetralake.operators.documents import (
    block_kinds,
    financials,
    layout,
    scans,
    summaries,
)
from tetralake.operators.documents.conversion import (
    ConversionOptions,
    Converter,
    convert_files,
    profile_files,
    text_layer,
    text_layer_converter,
)
from tetralake.operators.documents.ocr import Engine, recognise_scans
from tetralake.operators.documents.unruled_tables import recognise_tables
from tetralake.operators.relational import spread
from tetralake.plans.documents import jobs
from tetralake.sources.folders import read_folder, write_folder
from tetralake.sources.scratch import (
    materialize,
    get_or_create_output_database,
    create_scratch_database,
    create_scratch_folder,
)
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import load

SECOND_DELIVERY = datetime(2025, 9, 8, tzinfo=UTC)


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(load(spark, sf_dir, "pdf_files"))


def _load_elements(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "ocr_elements")


def _replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(load(spark, sf_dir, "extraction_replies"))


def _resolve_models(
    summariser: Model | None, extractor: Model | None
) -> tuple[Model, Model]:
    return (
        summariser or standins.lead_summariser(summaries.SUMMARY_INSTRUCTION),
        extractor or standins.column_adder(),
    )


def _write_pdf_folder(spark: SparkSession, sf_dir: str) -> str:
    """Write each row of `pdf_files` as a file in a scratch folder and return the folder path."""
    folder = create_scratch_folder(spark, "files")
    write_folder(_files(spark, sf_dir), folder)
    return folder


def src_binary_files(
    spark: SparkSession, sf_dir: str, pattern: str | None = None
) -> DataFrame:
    """Profile a folder before conversion: file sizes, file types and duplicates."""
    return profile_files(read_folder(spark, _write_pdf_folder(spark, sf_dir), pattern))


def pdf_text_blocks(
    spark: SparkSession, sf_dir: str, unreadable_table: str | None = None
) -> DataFrame:
    """Read the text layer of every PDF as positioned blocks in reading order."""
    unreadable_table = (
        unreadable_table or f"{create_scratch_database(spark)}.unreadable_files"
    )
    return jobs.read_text_layer(_files(spark, sf_dir), unreadable_table)


def pdf_page_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each PDF page has text, an image or both, to identify scanned pages."""
    converted = convert_files(
        _files(spark, sf_dir),
        lambda options: partial(text_layer, options=options),
        ConversionOptions(table_structure=False),
    )
    return layout.compute_page_coverage(converted)


def ocr_scanned_pages(
    spark: SparkSession, sf_dir: str, engine: Engine | str | None = None
) -> DataFrame:
    """Run OCR on image-only PDF pages. `engine` is a callable or a 'module:function' path."""
    if engine is None:
        raise ValueError("name an OCR engine; the library has none of its own")
    engine = resolve_name(engine) if isinstance(engine, str) else engine
    return recognise_scans(_files(spark, sf_dir), engine)


def pdf_table_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the row, column and text of each cell in the ruled tables of every PDF."""
    return layout.extract_table_cells(convert_files(_files(spark, sf_dir)))


def table_structure_recognition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer table rows, columns and merged cells from text positions, without ruling lines."""
    text_only = ConversionOptions(table_structure=False)
    blocks = layout.extract_text_blocks(
        convert_files(_files(spark, sf_dir), options=text_only)
    )
    return recognise_tables(blocks)


def pdf_folder_to_table(
    spark: SparkSession,
    sf_dir: str,
    table: str | None = None,
    converter: Converter = text_layer_converter,
    options: ConversionOptions = ConversionOptions(),
) -> DataFrame:
    """Convert a folder of PDFs to markdown and write one record per file to a table.

    The table also stores each file's `unread_pages`: scanned pages with no extracted text.
    """
    table = table or f"{create_scratch_database(spark)}.conversions"
    folder = _write_pdf_folder(spark, sf_dir)
    config = jobs.ConversionConfig(converter, options)
    records = jobs.convert_folder(spark, folder, table, config)
    return records.drop("unread_pages", "content_digest")


def pdf_convert_resume(
    spark: SparkSession,
    sf_dir: str,
    second_delivery: datetime = SECOND_DELIVERY,
    batch_size: int = jobs.BATCH_SIZE,
) -> DataFrame:
    """Incrementally convert files that arrive in two deliveries, processing each file only once."""
    folder = create_scratch_folder(spark, "files")
    table = f"{create_scratch_database(spark)}.conversions"
    in_first_delivery = F.col("modified_at") < second_delivery
    for delivery_filter in (in_first_delivery, ~in_first_delivery):
        write_folder(_files(spark, sf_dir).filter(delivery_filter), folder)
        records = jobs.convert_new_files(spark, folder, table, batch_size=batch_size)
    return records.select(
        "path", "run_number", "converted", "num_pages", "tables_markdown"
    )


def pdf_to_financial_rows(
    spark: SparkSession,
    sf_dir: str,
    summariser: Model | None = None,
    extractor: Model | None = None,
    database: str | None = None,
    batch_size: int = jobs.BATCH_SIZE,
) -> DataFrame:
    """Convert a PDF folder, summarise each document and extract its figures, one row per table."""
    tables = jobs.ExtractionTables.in_database(
        get_or_create_output_database(spark, database)
    )
    folder = _write_pdf_folder(spark, sf_dir)
    models = _resolve_models(summariser, extractor)
    return jobs.folder_to_financial_rows(
        spark, folder, tables, *models, batch_size=batch_size
    )


def sql_document_extraction(
    spark: SparkSession,
    sf_dir: str,
    summariser: Model | None = None,
    extractor: Model | None = None,
    database: str | None = None,
) -> DataFrame:
    """Save a folder's conversions, then summarise them and extract figures in one SQL statement."""
    tables = jobs.ExtractionTables.in_database(
        get_or_create_output_database(spark, database)
    )
    jobs.convert_folder(spark, _write_pdf_folder(spark, sf_dir), tables.conversions)
    models = _resolve_models(summariser, extractor)
    return jobs.extract_by_sql(spark, tables.conversions, tables.replies, *models)


def doc_table_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each scan's tables and assign OCR words to their cells by bounding box."""
    return scans.table_cells(_load_elements(spark, sf_dir))


def doc_tables_markdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each scan's tables as a single labelled markdown string for use as model input."""
    return scans.tables_markdown(_load_elements(spark, sf_dir))


def doc_markdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each scan as markdown, with headings, paragraphs, lists and tables in order."""
    documents = scans.build_document_records(_load_elements(spark, sf_dir))
    return documents.select("path", "num_blocks", "full_markdown")


def doc_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report size and OCR quality per scan, to identify scans that need reprocessing."""
    return scans.compute_scan_quality(_load_elements(spark, sf_dir))


def scans_to_financial_rows(
    spark: SparkSession,
    sf_dir: str,
    summariser: Model | None = None,
    extractor: Model | None = None,
    database: str | None = None,
) -> DataFrame:
    """Render each scan as markdown, summarise it and extract its figures, one row per table."""
    tables = jobs.ExtractionTables.in_database(
        get_or_create_output_database(spark, database)
    )
    documents = StoredTable(spark, tables.conversions)
    documents.replace(scans.build_document_records(_load_elements(spark, sf_dir)))
    return jobs.extract_financial_rows(
        documents.read(), tables, *_resolve_models(summariser, extractor)
    )


def learned_block_kinds(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a text block classifier on odd pages and predict on the held-out even pages."""
    blocks = materialize(block_kinds.get_labelled_blocks(_load_elements(spark, sf_dir)))
    on_odd_page = F.bit_get("page", F.lit(0)) == 1
    model_path = model_path or f"{create_scratch_folder(spark, 'models')}/block_kinds"
    return jobs.train_block_classifier(
        blocks.filter(on_odd_page), blocks.filter(~on_odd_page), model_path
    )


def model_text(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    instruction: str = summaries.SUMMARY_INSTRUCTION,
    table: str | None = None,
) -> DataFrame:
    """Summarise each document with one model call, and save the summaries and any errors."""
    documents = spread(load(spark, sf_dir, "documents"))
    model = model or standins.lead_summariser(instruction)
    target = StoredTable(spark, table or f"{create_scratch_database(spark)}.summaries")
    target.replace(
        summaries.summarise(documents, "text", model, instruction).drop("text")
    )
    return target.read().drop("summary_error")


def long_document_summary(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    context_words: int = 512,
    instruction: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Summarise documents exceeding the context window in chunks, then summarise the results.

    The summaries are saved along with the error for each failed document.
    """
    documents = spread(load(spark, sf_dir, "documents"))
    model = model or standins.skimming_summariser(context_words)
    target = StoredTable(spark, table or f"{create_scratch_database(spark)}.summaries")
    target.replace(
        summaries.summarise_in_chunks(documents, model, context_words, instruction)
    )
    return target.read().drop("error")


def model_structured(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    schema: StructType | str = financials.FINANCIAL_SCHEMA,
    table: str | None = None,
) -> DataFrame:
    """Use a model to extract JSON matching `schema` from each converted document's tables.

    Schema fields become columns, except `table_summary`, whose size is returned as `num_entries`.
    The replies are written to `table` with their validation status.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = _files(spark, sf_dir).filter(~F.col("path").contains("/"))
    converted = jobs.ConversionConfig().records(files).filter("converted")
    documents = converted.select("path", "tables_markdown")
    target = StoredTable(spark, table or f"{create_scratch_database(spark)}.replies")
    replies = financials.extract(documents, model or standins.column_adder(), schema)
    target.replace(replies.drop("tables_markdown"))
    normalised_json = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
    reply_json = F.when(F.col("status") == "ok", normalised_json).otherwise(
        F.col("asset_financials")
    )
    field_cols = [F.col(name) for name in schema.names if name != "table_summary"]
    if "table_summary" in schema.names:
        field_cols.insert(0, F.array_size("table_summary").alias("num_entries"))
    return target.read().select(
        "path", reply_json.alias("asset_financials"), *field_cols
    )


def extraction_parse(
    spark: SparkSession, sf_dir: str, quarantine_table: str | None = None
) -> DataFrame:
    """Validate every model reply against the financial schema and quarantine those that fail."""
    quarantine_table = (
        quarantine_table or f"{create_scratch_database(spark)}.rejected_replies"
    )
    quarantine = StoredTable(spark, quarantine_table)
    return jobs.validate_and_quarantine_replies(
        _replies(spark, sf_dir), quarantine
    ).select(
        "reply_id",
        "path",
        "status",
        "total_expenditures",
        "total_profits",
        F.array_size("table_summary").alias("num_entries"),
    )


def extraction_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the per-table records of the model replies into one typed row each."""
    validated = financials.validate(_replies(spark, sf_dir))
    deduplicated = validated.select("reply_id", "path", "table_summary").distinct()
    entries = financials.explode_table_entries(deduplicated, "reply_id", "path")
    return entries.select(
        "reply_id", "entry_index", "path", *financials.TABLE_ENTRY.names
    )


def agg_financial_totals(
    spark: SparkSession, sf_dir: str, flag_overflow: bool = False
) -> DataFrame:
    """Sum each document's figures and reconcile them with the totals reported by the model.

    Sums of 1e25 or more only have double precision; `flag_overflow` adds a column that flags them.
    """
    current_replies = financials.current_replies(
        financials.validate(_replies(spark, sf_dir))
    )
    totals = financials.reconcile_totals(current_replies)
    return totals if flag_overflow else totals.drop("overflowed")


def extraction_vs_tables(
    spark: SparkSession, sf_dir: str, flag_overflow: bool = False
) -> DataFrame:
    """Audit the extracted figures against the values in the scanned source tables.

    Sums of 1e25 or more only have double precision; `flag_overflow` adds a column that flags them.
    """
    current_replies = financials.current_replies(
        financials.validate(_replies(spark, sf_dir))
    )
    audit = financials.audit_against_scans(
        materialize(current_replies), _load_elements(spark, sf_dir)
    )
    return audit if flag_overflow else audit.drop("overflowed")


def extraction_quality_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the extraction models by schema validation pass rate."""
    return financials.compute_quality_by_model(
        financials.validate(_replies(spark, sf_dir))
    )


def extraction_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of each document's latest totals by upserting replies in daily batches."""
    database = create_scratch_database(spark)
    store = jobs.ReplyStore(
        spark, f"{database}.current_replies", f"{database}.rejected_replies"
    )
    jobs.load_replies_by_day(_replies(spark, sf_dir), store)
    return store.current.read().drop("table_summary")
