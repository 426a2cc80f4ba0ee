"""Jobs that publish, retype and report on a sales table with row-level security by state code."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.functions.dates import parse_iso_date
from tetralake.operators.access.membership import acting_as
from tetralake.operators.access.row_filters import (
    RowFilter,
    SecuredTable,
    define_group_policy,
)
from tetralake.sources.stored import StoredTable


def publish_sales(
    sales: DataFrame,
    table: str,
    policy: str,
    members_table: str,
    grants: Iterable[tuple[str, str]],
) -> SecuredTable:
    """Write `sales` to `table` with a stored row filter on `uf` built from `(group, code)` grants.

    The table is never exposed without its filter, on the first run or on reruns. Its files are
    sorted by `uf` so that filtered reads can skip most row groups.
    """
    define_group_policy(sales.sparkSession, policy, members_table, grants)
    secured_table = SecuredTable(sales.sparkSession, table)
    secured_table.overwrite(
        sales.sortWithinPartitions("uf"), RowFilter(policy, ("uf",))
    )
    return secured_table


def retype_sales(table: StoredTable) -> DataFrame:
    """Deduplicate a sales table in place, replacing `sale_date` with the parsed date `sale_day`."""
    sale_day = parse_iso_date(F.col("sale_date")).alias("sale_day")
    table.replace(table.read().select("sale_id", "uf", sale_day, "amount").distinct())
    return table.read()


def summarise_visible_sales(
    table: SecuredTable, principals: Sequence[str]
) -> DataFrame:
    """Read `table` as each principal and return `(principal, visible_rows, total_amount)`."""
    principal_totals = (
        table.read(principal).agg(
            F.lit(principal).alias("principal"),
            F.count("*").alias("visible_rows"),
            F.sum("amount").alias("total_amount"),
        )
        for principal in principals
    )
    return reduce(DataFrame.union, principal_totals)


def run_as_principals(
    spark: SparkSession, statement: str, principals: Sequence[str]
) -> DataFrame:
    """Run a SQL `statement` as each principal and union the results with a `principal` column."""
    results = []
    for principal in principals:
        with acting_as(spark, principal):
            results.append(
                spark.sql(statement).select(F.lit(principal).alias("principal"), "*")
            )
    return reduce(DataFrame.union, results)


def build_monthly_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate deduplicated sales by state code and month, with state subtotals and a grand total.

    Total rows have null in the rolled-up columns. Invalid dates are grouped under month 'unknown'.
    """
    has_valid_date = parse_iso_date(F.col("sale_date")).isNotNull()
    month = F.when(has_valid_date, F.substring("sale_date", 1, 7)).otherwise("unknown")
    monthly_totals = (
        sales.select("sale_id", "uf", month.alias("sale_month"), "amount")
        .distinct()
        .groupBy("uf", "sale_month")
        .agg(F.count("*").alias("num_sales"), F.sum("amount").alias("total_amount"))
    )
    # A rollup over empty input has no grand total, so always add a zero-count placeholder row.
    placeholder_row = sales.sparkSession.sql("SELECT 0L AS num_sales")
    return (
        monthly_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("uf", "sale_month")
        .agg(
            F.sum("num_sales").alias("num_sales"),
            F.sum("total_amount").alias("total_amount"),
        )
        .filter("num_sales > 0 OR grouping(uf) = 1")
    )
