"""Tests that row filters return the rows granted to any of a reader's groups and fail closed."""

from itertools import combinations

import pytest
from pyspark.errors import AnalysisException

from tests.support import get_executed_plan, collect_sorted_rows
from tetralake.operators.access.membership import (
    acting_as,
    create_caller_membership_function,
    create_membership_function,
)
from tetralake.operators.access.row_filters import (
    RowFilter,
    SecuredTable,
    define_group_policy,
    define_policy,
)
from tetralake.plans.access import jobs, queries
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import SCHEMAS, create_local_dataframe

TOTALS = {"A": 450, "B": 480, "C": 510}
GRANTS = [(f"group {code}", code) for code in TOTALS]
READERS = ["".join(codes) for size in range(4) for codes in combinations(TOTALS, size)]
# A synthetic principal name that would break out of a naively quoted SQL string.
SQL_INJECTION_READER = "o'neil\\' OR true -- ${spark.app.name} {x}"


@pytest.fixture
def members(spark, database):
    current_user = spark.sql("SELECT current_user()").first()[0]
    rows = [(reader, f"group {code}") for reader in READERS for code in reader * 2]
    rows += [(current_user, "group B"), (SQL_INJECTION_READER, "group C")]
    table = StoredTable(spark, f"{database}.members")
    table.replace(create_local_dataframe(spark, rows, SCHEMAS["group_members"]))
    return table.name


@pytest.fixture
def sales(spark):
    rows = [
        (code, total // 3 + offset)
        for code, total in TOTALS.items()
        for offset in (-50, 0, 50)
    ]
    return create_local_dataframe(
        spark, [*rows, (None, 1), ("a", 1)], "uf string, amount bigint"
    )


@pytest.fixture
def secured(database, sales, members):
    return jobs.publish_sales(
        sales, f"{database}.sales", f"{database}.policy", members, GRANTS
    )


def test_reader_sees_union_of_group_grants(secured):
    assert collect_sorted_rows(
        jobs.summarise_visible_sales(secured, READERS)
    ) == sorted(
        (reader, 3 * len(reader), sum(map(TOTALS.get, reader)) or None)
        for reader in READERS
    )


def test_plain_sql_is_filtered_for_the_current_user(spark, secured):
    assert collect_sorted_rows(
        spark.sql(f"SELECT DISTINCT uf FROM {secured.name}")
    ) == [("B",)]
    assert secured.unfiltered.read().count() == 11


def test_principal_name_cannot_inject_sql(secured):
    assert collect_sorted_rows(
        secured.read(SQL_INJECTION_READER).select("uf").distinct()
    ) == [("C",)]


def test_publish_sales_is_idempotent(database, sales, members, secured):
    republished = jobs.publish_sales(
        sales, secured.name, f"{database}.policy", members, GRANTS
    )
    assert republished.read("AB").count() == 6


def test_row_filter_persists_after_overwrite_with_new_schema(spark, secured, sales):
    SecuredTable(spark, secured.name).overwrite(sales.selectExpr("uf", "1 AS other"))
    assert collect_sorted_rows(spark.table(secured.name)) == [("B", 1)] * 3
    with pytest.raises(ValueError, match="needs the columns"):
        secured.overwrite(sales.drop("uf"))


def test_reads_fail_when_policy_or_binding_is_missing(spark, database, secured, sales):
    with pytest.raises(AnalysisException):
        secured.set_row_filter(RowFilter(f"{database}.missing", ("uf",)))
    assert secured.read("A").count() == 3
    spark.sql(f"DROP FUNCTION {database}.policy")
    for reader in ("A", None):
        with pytest.raises(AnalysisException):
            secured.read(reader)
    spark.sql(f"DROP VIEW {secured.name}")
    with pytest.raises(AnalysisException):
        secured.overwrite(sales)
    with pytest.raises(AnalysisException):
        secured.read("A")


def test_overwrite_does_not_expose_new_rows_under_previous_filter(
    spark, database, secured, sales
):
    secured.drop_row_filter()
    with pytest.raises(AnalysisException):
        secured.overwrite(sales.limit(1), RowFilter(f"{database}.missing", ("uf",)))
    assert secured.read().count() == 11


def test_custom_policy_on_two_columns(spark, database, secured, members):
    create_membership_function(spark, f"{database}.is_member", members)
    membership_df = spark.sql(
        f"SELECT {database}.is_member('group B'), {database}.is_member('unknown')"
    )
    assert collect_sorted_rows(membership_df) == [(True, False)]
    predicate = f"{database}.is_member('group ' || code, reader) AND total < 150"
    define_policy(
        spark, f"{database}.small_sales", predicate, "code string, total bigint"
    )
    secured.set_row_filter(RowFilter(f"{database}.small_sales", ("uf", "amount")))
    assert collect_sorted_rows(secured.read("AC")) == [("A", 100), ("C", 120)]


def test_where_clause_checks_membership_of_session_caller(spark, secured, members):
    create_caller_membership_function(spark, "is_in", members)
    condition = " OR ".join(
        f"(is_in('group {code}') AND uf = '{code}')" for code in "ABC"
    )
    statement = f"SELECT DISTINCT uf FROM {secured.unfiltered.name} WHERE {condition}"
    with acting_as(spark, "AC"):
        impersonated_df = spark.sql(statement)
    assert collect_sorted_rows(spark.sql(statement)) == [("B",)]
    assert collect_sorted_rows(impersonated_df) == [("A",), ("C",)]


def test_membership_report_scans_once_and_matches_sql_function(spark, tables):
    report_df = queries.rls_is_member(spark, tables)
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    membership_exprs = (
        f"is_member('{group}', principal)" for group, _ in queries.GROUP_RULES.values()
    )
    assert collect_sorted_rows(
        report_df.selectExpr("principal", *membership_exprs)
    ) == collect_sorted_rows(report_df)


def test_policy_without_grants_returns_no_rows(spark, database, secured, members):
    define_group_policy(spark, f"{database}.policy", members, [])
    assert secured.read("ABC").isEmpty()


def test_row_filter_is_pushed_down_without_shuffling_sales(secured):
    plan_lines = get_executed_plan(secured.read("AB")).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "sales_unfiltered" in line
    )
    assert "In(uf, [A,B,C])" in plan_lines[scan_index]
    assert not any("Exchange" in line for line in plan_lines[:scan_index])
