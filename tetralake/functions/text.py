"""Helpers for tokenization, templates and file names. Whitespace always means ASCII whitespace."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def words(text: Column) -> Column:
    """Split `text` on whitespace without normalizing the words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def normalize_whitespace(text: Column) -> Column:
    """Strip `text` and collapse consecutive whitespace into a single space."""
    return F.array_join(words(text), " ")


def tokens(text: Column) -> Column:
    """Extract distinct, lowercased Unicode alphanumeric tokens in order of appearance."""
    raw_tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(raw_tokens, lambda token: F.lower(token)))


def containment_ratio(expected: Column, actual: Column) -> Column:
    """Return the fraction of `expected` (assumed distinct) found in `actual`.

    Returns null if `expected` is empty.
    """
    match_count = F.array_size(F.array_intersect(expected, actual))
    return F.try_divide(match_count, F.array_size(expected))


def join_or_default(items: Column, separator: str, default: str) -> Column:
    """Join the non-null `items`, or return `default` if there are none."""
    has_items = F.exists(items, lambda item: item.isNotNull())
    return F.when(has_items, F.array_join(items, separator)).otherwise(F.lit(default))


def ordered_concat(
    text: Column | str, separator: str, *order_by: Column | str
) -> Column:
    """Concatenate a group's non-null strings sorted by `order_by`; return '' if there are none."""
    text = F.col(text) if isinstance(text, str) else text
    entry = F.when(text.isNotNull(), F.struct(*order_by, text.alias("joined_text")))
    return F.array_join(F.sort_array(F.collect_list(entry))["joined_text"], separator)


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute `values` verbatim for the `{name}` placeholders, treating null as ''."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if placeholder is not None:
            if placeholder not in values:
                raise ValueError(
                    f"the template asks for {placeholder!r}; it can use {sorted(values)}"
                )
            parts.append(values[placeholder].cast("string"))
    return F.concat_ws("", *parts)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension. A leading dot does not mark an extension."""
    return F.regexp_replace(
        F.substring_index(path, "/", -1), r"(?s)(?<=.)\.[^.]*\z", ""
    )


def to_sql_literal(value: str) -> str:
    """Escape `value` as a SQL literal, for stored definitions that cannot be parameterized."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
