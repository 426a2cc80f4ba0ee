"""Extract financial figures with a model, then validate and audit its replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from tetralake.functions.binding import let
from tetralake.functions.text import strip
from tetralake.models.calls import Model, prompt_model
from tetralake.models.replies import validate_reply
from tetralake.operators.documents import scans
from tetralake.operators.relational import skew_join, get_latest_per_key, with_computed

FINANCIAL_FIELDS = ("expenditures", "profits")

TABLE_ENTRY = (
    StructType()
    .add("table_index", IntegerType())
    .add("expenditures", DoubleType())
    .add("profits", DoubleType())
    .add("notes", StringType())
)
FINANCIAL_SCHEMA = (
    StructType()
    .add("total_expenditures", DoubleType())
    .add("total_profits", DoubleType())
    .add("table_summary", ArrayType(TABLE_ENTRY))
)

EXTRACTION_INSTRUCTION = (
    "For each table below, add up its expenditures and its profits and note what it is about. "
    "Then give both totals over all tables. Answer with JSON in the declared schema only.\n\n"
)

# Amounts that differ by less than half a cent are considered equal.
_AMOUNT_TOLERANCE = 0.005


def extract(
    documents: DataFrame,
    model: Model,
    schema: StructType = FINANCIAL_SCHEMA,
    instruction: str = EXTRACTION_INSTRUCTION,
) -> DataFrame:
    """Call the model once per non-null `tables_markdown` and validate its JSON against `schema`.

    Adds the raw `asset_financials`, `extraction_error` and the columns added by `validate`.
    """
    prompt = F.concat(F.lit(instruction), F.col("tables_markdown"))
    results = documents.withColumn(
        "outcome", prompt_model(model, prompt, response_schema=schema)
    )
    replies = results.selectExpr(
        "* EXCEPT (outcome)",
        "outcome.text AS asset_financials",
        "outcome.error AS extraction_error",
    )
    return validate(replies, schema)


def validate(replies: DataFrame, schema: StructType = FINANCIAL_SCHEMA) -> DataFrame:
    """Parse `asset_financials`, adding a validation `status` and a typed column per field."""
    parsed_df = with_computed(
        replies, "checked", validate_reply(F.col("asset_financials"), schema)
    )
    return parsed_df.select(*replies.columns, "checked.status", "checked.value.*")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the logged replies that failed validation, with their status and raw text."""
    return validated_df.filter("status != 'ok'").drop(*FINANCIAL_SCHEMA.names)


def explode_table_entries(validated_df: DataFrame, *keys: str) -> DataFrame:
    """Explode `table_summary` into rows of `keys`, `entry_index` and the typed entry fields."""
    entries = F.posexplode("table_summary").alias("entry_index", "entry")
    return validated_df.select(*keys, entries).select(*keys, "entry_index", "entry.*")


def current_replies(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid reply for each document."""
    valid_replies = validated_df.filter("status = 'ok'")
    valid_replies = valid_replies.select(
        "path", "reply_id", "replied_ms", *FINANCIAL_SCHEMA.names
    )
    return get_latest_per_key(valid_replies, ["path"], ["replied_ms", "reply_id"])


def reconcile_totals(latest_replies: DataFrame) -> DataFrame:
    """Compare each reply's reported totals with the sums of its entries, to the cent.

    `overflowed` flags replies whose amounts reach 1e25 and were therefore summed as doubles.
    """
    sums, gaps = {}, {}
    for field, gap_col in zip(FINANCIAL_FIELDS, ("expenditure_gap", "profit_gap")):
        amounts = F.array_compact(f"table_summary.{field}")
        gap_terms = F.array_append(
            F.transform(amounts, lambda x: -x), F.col(f"total_{field}")
        )
        sums[f"summed_{field}"] = _decimal_sum(amounts, decimals=2)
        gaps[gap_col] = _decimal_sum(gap_terms, decimals=2)
    reply_cols = "path", "reply_id", "total_expenditures", "total_profits"
    sum_cols = (total.alias(name) for name, total in (sums | gaps).items())
    return _unpack_sums(latest_replies.select(*reply_cols, *sum_cols), [*sums, *gaps])


def compute_quality_by_model(validated_df: DataFrame) -> DataFrame:
    """Count replies by status and documents with no valid reply for each model."""
    statuses = ("ok", "incomplete", "malformed", "empty")
    status_counts = (
        validated_df.select("reply_id", "model", "path", "status")
        .distinct()
        .groupBy("model", "path")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            )
        )
    )
    reply_count = F.expr(f"sum({' + '.join(statuses)})")
    return status_counts.groupBy("model").agg(
        reply_count.alias("replies"),
        *(F.sum(status).alias(f"{status}_replies") for status in statuses),
        (F.sum("ok") / reply_count).alias("ok_rate"),
        F.count("*").alias("num_documents"),
        F.expr("count_if(ok = 0) AS unanswered_documents"),
    )


def audit_against_scans(latest_replies: DataFrame, elements: DataFrame) -> DataFrame:
    """Compare each reply's entries with the column sums of the scanned tables.

    Each table's `verdict` is 'match', 'differs', 'missed' (scan only) or 'invented' (reply only).
    `overflowed` flags sums that reach 1e25 and were therefore computed as doubles.
    `latest_replies` is read twice, so materialize it first.
    """
    sums = (
        _column_sum(F.col("grid"), field).alias(f"scan_{field}")
        for field in FINANCIAL_FIELDS
    )
    scan_totals = scans.select_per_table(elements, *sums, F.lit(True).alias("in_scan"))
    scan_totals = _unpack_sums(
        scan_totals, [f"scan_{field}" for field in FINANCIAL_FIELDS]
    )
    scan_totals = skew_join(scan_totals, latest_replies, ["path"], "left_semi")
    reply_totals = (
        explode_table_entries(
            latest_replies.join(
                elements.select("path").distinct(), "path", "left_semi"
            ),
            "path",
        )
        .filter("table_index IS NOT NULL")
        .groupBy("path", "table_index")
        .agg(
            *(
                F.min_by(field, "entry_index").alias(f"reply_{field}")
                for field in FINANCIAL_FIELDS
            ),
            F.lit(True).alias("in_reply"),
        )
    )
    match_condition = " AND ".join(
        f"(scan_{field} <=> reply_{field} OR abs(scan_{field} - reply_{field}) < {_AMOUNT_TOLERANCE})"
        for field in FINANCIAL_FIELDS
    )
    return scan_totals.join(reply_totals, ["path", "table_index"], "full").selectExpr(
        "* EXCEPT (in_scan, in_reply)",
        f"""CASE WHEN in_reply IS NULL THEN 'missed' WHEN in_scan IS NULL THEN 'invented'
                 WHEN {match_condition} THEN 'match' ELSE 'differs' END AS verdict""",
    )


def _unpack_sums(df: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Replace `_decimal_sum` structs with their values and add a combined `overflowed` flag."""
    any_overflowed = F.expr(
        " OR ".join(f"{name}.overflowed IS TRUE" for name in sum_cols)
    )
    values = {name: F.col(name)["value"] for name in sum_cols}
    return df.withColumns(values | {"overflowed": any_overflowed})


def _decimal_sum(amounts: Column, decimals: int = 12) -> Column:
    """Return `(value, overflowed)`, summing at decimal scale 12, or as doubles on overflow."""
    decimal_type = "decimal(37, 12)"

    def add_decimal(acc: Column, amount: Column) -> Column:
        return (acc + amount.try_cast(decimal_type)).try_cast(decimal_type)

    decimal_total = F.aggregate(amounts, F.lit(0).cast(decimal_type), add_decimal)
    double_total = F.aggregate(
        amounts, F.lit(0.0), lambda acc, amount: acc + amount.cast("double")
    )

    def with_overflow_flag(total: Column) -> Column:
        value = F.coalesce(F.round(total, decimals).cast("double"), double_total)
        return F.struct(value.alias("value"), total.isNull().alias("overflowed"))

    return let(decimal_total, with_overflow_flag)


def _column_sum(grid: Column, header: str) -> Column:
    """Sum the first column matching `header`, skipping 'Total' rows; null if it has no numbers."""

    def matches_label(cell: Column, label: str) -> Column:
        return cell.rlike(rf"(?i)\A\s*{label}\s*\z")

    def sum_column(col_index: Column) -> Column:
        rows = F.filter(
            grid, lambda row, idx: (idx > 0) & ~matches_label(row[0], "total")
        )
        cells = F.transform(
            rows, lambda row: F.translate(strip(F.get(row, col_index)), ",", "")
        )
        numbers = F.filter(cells, lambda cell: cell.rlike(r"\A-?\d+(\.\d+)?\z"))
        return let(
            numbers, lambda values: F.when(F.size(values) > 0, _decimal_sum(values))
        )

    header_matches = F.transform(grid[0], lambda cell: matches_label(cell, header))
    return let((F.array_position(header_matches, True) - 1).cast("int"), sum_column)
