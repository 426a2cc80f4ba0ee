"""Key-based retrieval: look up each request's account documents by customer name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions.text import fill_template, join_or_default
from tetralake.operators.relational import skew_join

# (id suffix, document type, text template) for each account document, in retrieval order.
ACCOUNT_DOCUMENTS = (
    ("meeting", "meeting_notes", "Recent meeting: {recent_meeting}"),
    ("tickets", "support_status", "Support tickets: {support_tickets}"),
    (
        "contact",
        "contact_info",
        "Contact: {contact_name}, Account Manager: {account_manager}",
    ),
)
NO_TICKETS = "No open tickets"
_ACCOUNT_NOTE_FIELDS = (
    "recent_meeting",
    "support_tickets",
    "contact_name",
    "account_manager",
)


def with_documents(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `account_found`, `contact_name`, `documents` and their concatenated text as `context`.

    Accounts are matched on exact `customer_name`. Unmatched requests are kept with no documents.
    The documents stay in an array, which preserves their order without a second shuffle.
    """
    return build_account_documents(with_account(requests, accounts))


def with_account(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join accounts to add the `account_notes` struct, null for unmatched requests."""
    lookup = accounts.select(
        "customer_name", F.struct(*_ACCOUNT_NOTE_FIELDS).alias("account_notes")
    )
    joined = skew_join(requests, lookup, ["customer_name"], "left")
    return joined.select(*requests.columns, "account_notes")


def build_account_documents(joined: DataFrame) -> DataFrame:
    """Derive the `with_documents` columns from `with_account` output. Reads no other table."""
    has_account = F.col("account_notes").isNotNull()
    enriched = joined.select(
        *joined.drop("account_notes").columns,
        has_account.alias("account_found"),
        "account_notes.contact_name",
        F.when(has_account, _documents()).otherwise(F.array()).alias("documents"),
    )
    return enriched.select(
        "*", F.array_join("documents.page_content", "\n").alias("context")
    )


def explode_documents(retrieved: DataFrame, key: str) -> DataFrame:
    """Return one row per retrieved document, with its zero-based `position`."""
    return retrieved.select(
        key, F.posexplode("documents").alias("position", "found")
    ).select(
        key,
        "position",
        F.col("found.id").alias("document_id"),
        F.col("found.metadata")["type"].alias("doc_type"),
        "found.page_content",
    )


def _documents() -> Column:
    values = {name: F.col("account_notes")[name] for name in _ACCOUNT_NOTE_FIELDS}
    values["support_tickets"] = join_or_default(
        values["support_tickets"], ", ", NO_TICKETS
    )

    def build_document(suffix: str, doc_type: str, template: str) -> Column:
        return F.struct(
            F.concat("customer_name", F.lit(f"_{suffix}")).alias("id"),
            fill_template(template, values).alias("page_content"),
            F.create_map(F.lit("type"), F.lit(doc_type)).alias("metadata"),
        )

    return F.array(*(build_document(*spec) for spec in ACCOUNT_DOCUMENTS))
