"""Document jobs that convert folders, extract financial figures and write the results to tables.

Conversions and model calls are expensive, so their output is persisted before it is used. Backlogs
are written in batches of about `batch_size` documents, so an interruption loses at most one batch.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.functions.dates import DAY_MS
from tetralake.models.calls import Model, register_model
from tetralake.operators.documents import block_kinds, financials, layout, summaries
from tetralake.operators.documents.conversion import (
    ConversionOptions,
    Converter,
    content_digest,
    convert_files,
    convert_listed_files,
    text_layer_converter,
)
from tetralake.operators.relational import iter_batches, spread
from tetralake.sources.folders import list_files, read_files
from tetralake.sources.scratch import materialize
from tetralake.sources.stored import KeyedTable, StoredTable, checked_name

log = logging.getLogger(__name__)

BATCH_SIZE = 20_000
_LISTING_COLUMNS = ["path", "size_bytes", "modified_ms"]
_SUMMARISE_AND_EXTRACT_SQL = """
    SELECT path, document, full_markdown,
           summariser(:summary_instruction || full_markdown) AS summary,
           extractor(:extraction_instruction || tables_markdown, CAST(NULL AS STRUCT<
               result: STRUCT<
                   total_expenditures: DOUBLE,
                   total_profits: DOUBLE,
                   table_summary: ARRAY<STRUCT<
                       table_index: INT, expenditures: DOUBLE, profits: DOUBLE, notes: STRING>>>>)
           ) AS extraction
    FROM IDENTIFIER(:conversions)"""


@dataclass(frozen=True)
class ConversionConfig:
    """A document converter and its options."""

    converter: Converter = text_layer_converter
    options: ConversionOptions = ConversionOptions()

    def records(self, files: DataFrame) -> DataFrame:
        """Convert each `(path, content)` row to a record containing markdown or an error."""
        converted = convert_files(files, self.converter, self.options)
        return layout.build_document_records(converted, self.options.cell_matching)

    def records_in(self, listing: DataFrame, folder: str) -> DataFrame:
        """Like `records`, but read and convert each listed file of `folder` in the same task."""
        converted = convert_listed_files(listing, folder, self.converter, self.options)
        return layout.build_document_records(converted, self.options.cell_matching)


def convert_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    config: ConversionConfig = ConversionConfig(),
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Convert the top-level files in `folder`, overwrite `table` and return its records.

    Pass an `inventory` with the `list_files` schema to skip listing the folder.
    """
    target = StoredTable(spark, table)
    listing = list_files(spark, folder) if inventory is None else inventory
    target.replace(config.records_in(listing, folder))
    return target.read()


def convert_new_files(
    spark: SparkSession,
    folder: str,
    table: str,
    config: ConversionConfig = ConversionConfig(),
    batch_size: int = BATCH_SIZE,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Convert the files in `folder` not yet in `table` and append them with a `run_number`.

    Processed files, including failed ones, are not reopened. Pass an `inventory` with the
    `list_files` schema to skip listing the folder.
    """
    target = StoredTable(spark, table)
    listing = list_files(spark, folder) if inventory is None else inventory
    _convert_in_batches(
        target.unsaved(listing, "path"), folder, target, config, batch_size
    )
    return target.read()


def convert_changed_files(
    spark: SparkSession,
    folder: str,
    table: str,
    config: ConversionConfig = ConversionConfig(),
    batch_size: int = BATCH_SIZE,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Convert new and changed files, and return the records for the folder's current contents.

    A processed file is reread only if its size or mtime differs, and reconverted if its bytes do.
    """
    target = StoredTable(spark, table)
    if not target.exists():
        return convert_new_files(spark, folder, table, config, batch_size, inventory)
    listing = list_files(spark, folder) if inventory is None else inventory
    unmodified = (
        target.read()
        .join(listing, _LISTING_COLUMNS, "left_semi")
        .select("path", "content_digest")
    )
    modified = target.unsaved(listing, *_LISTING_COLUMNS).join(
        target.read(), "path", "left_semi"
    )
    digests = unmodified.union(
        read_files(modified, folder).select("path", content_digest())
    )
    versions = materialize(listing.join(digests, "path", "left"))
    pending = target.unsaved(versions, "path", "content_digest")
    _convert_in_batches(pending, folder, target, config, batch_size)
    records = target.read().join(
        versions.selectExpr("path", "content_digest AS wanted"), "path"
    )
    return records.filter("wanted IS NULL OR wanted = content_digest").drop("wanted")


def _convert_in_batches(
    pending: DataFrame,
    folder: str,
    target: StoredTable,
    config: ConversionConfig,
    batch_size: int,
) -> None:
    if target.exists() and pending.isEmpty():
        return
    last_run_number = (
        target.exists() and target.read().agg(F.max("run_number")).first()[0]
    )
    with target.loading():
        for batch in iter_batches(
            pending.select(*_LISTING_COLUMNS), "path", batch_size
        ):
            records = config.records_in(batch, folder).join(batch, "path", "left")
            target.append(
                records.withColumn("run_number", F.lit((last_run_number or 0) + 1))
            )


def read_text_layer(files: DataFrame, unreadable_table: str) -> DataFrame:
    """Extract text blocks from `files`, writing failed paths and errors to `unreadable_table`."""
    converted = materialize(
        convert_files(files, options=ConversionOptions(table_structure=False))
    )
    error_table = StoredTable(files.sparkSession, unreadable_table)
    error_table.replace(converted.filter("error IS NOT NULL").select("path", "error"))
    log.info("unreadable files and their reasons are in %s", error_table.name)
    return layout.extract_text_blocks(converted)


@dataclass(frozen=True)
class ExtractionTables:
    """Output table names for `folder_to_financial_rows`."""

    conversions: str
    replies: str
    failures: str
    financial_rows: str

    @classmethod
    def in_database(cls, database: str) -> "ExtractionTables":
        return cls(*(f"{database}.{name}" for name in cls.__dataclass_fields__))


def folder_to_financial_rows(
    spark: SparkSession,
    folder: str,
    tables: ExtractionTables,
    summariser: Model,
    extractor: Model,
    config: ConversionConfig = ConversionConfig(),
    batch_size: int = BATCH_SIZE,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Run `convert_changed_files`, then `extract_financial_rows` on the successful conversions."""
    records = convert_changed_files(
        spark, folder, tables.conversions, config, batch_size, inventory
    )
    documents = records.filter("converted")
    return extract_financial_rows(
        documents, tables, summariser, extractor, batch_size=batch_size
    )


def extract_financial_rows(
    documents: DataFrame,
    tables: ExtractionTables,
    summariser: Model,
    extractor: Model,
    retry_failures: bool = False,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Summarise each stored document, extract its figures and write one row per extracted table.

    Replies are keyed by path and text digest, so a document is reprocessed only when it changes.
    Documents with a failed model call or a reply that fails schema validation are written to the
    failures table, and are retried only if `retry_failures` is set.
    """
    spark = documents.sparkSession
    replies_table = StoredTable(spark, tables.replies)
    has_failed = F.expr("status != 'ok' OR summary_error IS NOT NULL")
    if retry_failures and replies_table.exists():
        replies_table.replace(replies_table.read().filter(~has_failed))
    text_cols = ["full_markdown", "tables_markdown"]
    key_cols = ["path", "input_digest"]
    digest = F.sha2(F.to_json(F.struct(*text_cols)), 256).alias("input_digest")
    inputs = documents.select("path", "document", *text_cols, digest)
    with replies_table.loading():
        for batch in iter_batches(
            replies_table.unsaved(inputs, *key_cols), "path", batch_size
        ):
            summarised = summaries.summarise(spread(batch), "full_markdown", summariser)
            replies_table.append(
                financials.extract(summarised, extractor).drop(
                    *text_cols, "prompt_chars"
                )
            )

    current_replies = replies_table.read().join(inputs, key_cols, "left_semi")
    failed = current_replies.filter(has_failed)
    StoredTable(spark, tables.failures).replace(
        failed.select(
            "path", "status", "asset_financials", "extraction_error", "summary_error"
        )
    )
    valid = current_replies.filter("status = 'ok'")
    entries = financials.explode_table_entries(valid, "path", "document", "ai_summary")
    target = StoredTable(spark, tables.financial_rows)
    target.replace(
        entries.select("path", "document", *financials.TABLE_ENTRY.names, "ai_summary")
    )
    return target.read()


def extract_by_sql(
    spark: SparkSession,
    conversions_table: str,
    replies_table: str,
    summariser: Model,
    extractor: Model,
) -> DataFrame:
    """Call both models on every row of `conversions_table` in a single SQL statement.

    The raw results, including errors, overwrite `replies_table` and are then read back and parsed.
    """
    register_model(spark, "summariser", summariser)
    register_model(spark, "extractor", extractor)
    sql_args = {
        "conversions": checked_name(conversions_table),
        "summary_instruction": summaries.SUMMARY_INSTRUCTION,
        "extraction_instruction": financials.EXTRACTION_INSTRUCTION,
    }
    target = StoredTable(spark, replies_table)
    target.replace(spark.sql(_SUMMARISE_AND_EXTRACT_SQL, args=sql_args))
    figures = F.from_json("extraction.text", financials.FINANCIAL_SCHEMA)
    parsed = target.read().withColumn("figures", figures)
    reply_exprs = "summary.text AS ai_summary", "extraction.text AS asset_financials"
    return parsed.selectExpr(
        "path", "document", "full_markdown", *reply_exprs, "figures.*"
    )


class ReplyStore:
    """A table of the latest valid reply per document and a quarantine table of rejected replies."""

    def __init__(self, spark: SparkSession, table: str, quarantine_table: str):
        self.current = KeyedTable(
            spark,
            table,
            ["path"],
            newest_by=["replied_ms", "reply_id"],
            least=["first_ms"],
        )
        self.quarantine = StoredTable(spark, quarantine_table)

    def accept(self, validated: DataFrame, label: str | None = None) -> None:
        """Upsert the valid replies by path. The upsert is idempotent and order-independent."""
        valid = validated.filter("status = 'ok'").withColumn(
            "first_ms", F.col("replied_ms")
        )
        columns = "path", "reply_id", "model", "replied_ms", "first_ms"
        self.current.upsert(
            valid.select(*columns, *financials.FINANCIAL_SCHEMA.names), label
        )

    def financial_rows(self) -> DataFrame:
        """Return one row per entry of each current reply. A newer reply replaces all entries."""
        return financials.explode_table_entries(self.current.read(), "path", "reply_id")


def validate_and_quarantine_replies(
    replies: DataFrame, quarantine: StoredTable, *partition_cols: str
) -> DataFrame:
    """Validate, deduplicate and materialize replies, appending new rejects to `quarantine`."""
    validated = financials.validate(replies)
    raw_if_rejected = F.expr("IF(status = 'ok', NULL, asset_financials)")
    validated = validated.withColumn("asset_financials", raw_if_rejected).distinct()
    validated = materialize(validated, *partition_cols)
    rejected = financials.rejected(validated).drop(*partition_cols)
    quarantine.append(quarantine.unsaved(rejected, "reply_id"))
    return validated


def load_replies_by_day(replies: DataFrame, store: ReplyStore) -> None:
    """Backfill replies in one batch per UTC day. Safe to rerun after an interruption."""
    replies_with_day = replies.withColumn("day", F.floor(F.col("replied_ms") / DAY_MS))
    validated = validate_and_quarantine_replies(
        replies_with_day, store.quarantine, "day"
    )
    days = sorted(day for (day,) in validated.select("day").distinct().collect())
    for batch in [validated.filter(F.col("day") == day) for day in days] or [validated]:
        store.accept(batch)


def train_block_classifier(
    train_df: DataFrame, holdout_df: DataFrame, model_path: str
) -> DataFrame:
    """Train and save the block classifier, log per-class recall and return holdout predictions."""
    model = block_kinds.train(train_df)
    model.save(model_path)
    predictions = block_kinds.predict(model, holdout_df)
    predictions = materialize(
        predictions.select("element_id", "kind", "predicted_kind")
    )
    for kind, num_blocks, recall in block_kinds.share_correct(predictions).collect():
        log.info(
            "%s: %.3f of %d held-out blocks predicted correctly",
            kind,
            recall,
            num_blocks,
        )
    return predictions
