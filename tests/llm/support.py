"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\r\n\r\nWORDS  ",
    "no\xa0break\u2003or\x85split\x1fhere, nor\x00there \x00",
    "It's what they're told: we'll\n\n\n've 12,345.60 \u20ac!!  \n",
    "Caf\xe9 cafe\u0301 \u0301 \u039f\u0394\u039f\u03a3 \u0130",
    "\u4e2d\u6587 \U0001f469\u200d\U0001f4bb",
    "a <|endoftext|>b!<|endoftext|><|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endof",
]
# Column names that the operators use internally or return.
CONFLICTING_COLUMNS = """row columns carried digest key_digest values spans cut set node component host signals
    failed kept n_words n_removed ids steps length position content hilbert_key start offset slot
    shard wave notices vector block score rank tokens token basket path rule verdict
    count""".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate `count` random words, varied enough that different seeds share no passage."""
    rng = Random(str(seed))
    return ["".join(rng.choices("aeinorst", k=rng.randint(3, 8))) for _ in range(count)]


def join_words(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    records = [
        (doc_id, text, "en", source[0] if source else "web", len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_rows(long_text: str) -> list[tuple]:
    """Return rows with edge-case texts, a long text, a null id, a duplicate row and a reused id."""
    extra = [
        (90, long_text),
        (None, "nobody's text"),
        (91, "twice"),
        (91, "twice"),
        (91, "other"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra]


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
