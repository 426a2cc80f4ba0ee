"""Tests for ReplyStore, which holds the latest reply per document. All replies are synthetic."""

import json

import pytest

from tests.support import collect_sorted_rows, inject_failure
from tetralake.functions.dates import DAY_MS
from tetralake.operators.documents import financials
from tetralake.plans.documents.jobs import ReplyStore, load_replies_by_day
from tetralake.plans.documents.queries import scans_to_financial_rows
from tetralake.sources.tables import SCHEMAS, create_local_dataframe


def reply(reply_id, day, *notes):
    entries = [{"notes": note} for note in notes]
    payload = json.dumps(
        {"total_expenditures": 0, "total_profits": 0, "table_summary": entries}
    )
    return reply_id, "scan.pdf", None, day * DAY_MS, payload


@pytest.fixture
def store(spark, database):
    return ReplyStore(spark, f"{database}.current", f"{database}.rejected")


@pytest.fixture
def load(spark, store):
    def load_rows(*rows):
        load_replies_by_day(
            create_local_dataframe(spark, rows, SCHEMAS["extraction_replies"]), store
        )

    return load_rows


def test_newer_reply_replaces_all_rows_but_late_arriving_reply_does_not(store, load):
    load(reply(1, 5, "a", "b", "c"), reply(2, 6, "d"))
    load(reply(3, 1, "late", "later"))
    assert collect_sorted_rows(store.financial_rows(), "reply_id", "notes") == [
        (2, "d")
    ]
    load(reply(4, 7))
    assert store.financial_rows().isEmpty()
    assert collect_sorted_rows(store.current.read(), "reply_id", "first_ms") == [
        (4, DAY_MS)
    ]


def test_restart_does_not_duplicate_quarantined_replies(store, load, monkeypatch):
    refusal = 9, "scan.pdf", "m", 8 * DAY_MS, "I cannot read this."
    inject_failure(monkeypatch, store, "accept")
    with pytest.raises(InterruptedError):
        load(reply(1, 5, "a"), refusal, refusal)
    load(reply(1, 5, "a"), refusal, refusal)
    assert collect_sorted_rows(store.quarantine.read()) == [(*refusal, "malformed")]
    assert collect_sorted_rows(store.current.read(), "reply_id") == [(1,)]


def test_reconcile_totals_flags_decimal_overflow(spark):
    def make_reply_with_profits(path, *amounts):
        entries = [{"profits": amount} for amount in amounts]
        payload = json.dumps(
            {"total_expenditures": 0, "total_profits": 0, "table_summary": entries}
        )
        return 1, path, None, 0, payload

    rows = [
        make_reply_with_profits("huge", 1e30, 1e30),
        make_reply_with_profits("usual", 0.1, 0.2),
    ]
    validated_df = financials.validate(
        create_local_dataframe(spark, rows, SCHEMAS["extraction_replies"])
    )
    totals = collect_sorted_rows(
        financials.reconcile_totals(validated_df), "summed_profits", "overflowed"
    )
    assert totals == [(0.3, False), (2e30, True)]


def test_late_arriving_ocr_word_updates_financial_rows(spark, database, tmp_path):
    def make_element(element_id, kind, row_index, text=None):
        bbox = {"x0": 0, "x1": 50, "y0": 20 * row_index, "y1": 20 * row_index + 20}
        position = {"page": 1, "block_index": 0, "row_index": row_index, "col_index": 0}
        return (
            {"element_id": element_id, "path": "scan", "kind": kind, "text": text}
            | bbox
            | position
        )

    def append_and_get_profits(*elements):
        batch_df = create_local_dataframe(spark, elements, SCHEMAS["ocr_elements"])
        batch_df.write.parquet(f"{tmp_path}/ocr_elements.parquet", mode="append")
        return collect_sorted_rows(
            scans_to_financial_rows(spark, str(tmp_path), database=database), "profits"
        )

    words = make_element(3, "word", 0, "Profits"), make_element(4, "word", 1, "10")
    assert append_and_get_profits(
        *(make_element(i, "cell", i) for i in range(3)), *words
    ) == [(10,)]
    assert append_and_get_profits(make_element(5, "word", 2, "989")) == [(999,)]
