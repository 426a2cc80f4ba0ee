"""Row-level access policies and tables filtered by them.

A policy is a SQL function `(reader, column, ...) -> boolean` in the catalog. It is inlined into
each query, so changes to the policy, memberships and grants take effect on the next read.

A row filter is a view, not a security boundary by itself: restrict access to `<table>_unfiltered`
and its files with catalog and storage permissions.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tetralake.functions.text import to_sql_literal
from tetralake.sources.stored import StoredTable, checked_name


def define_policy(
    spark: SparkSession, name: str, predicate: str, parameters: str = "value string"
) -> None:
    """Create or replace a policy. The SQL `predicate` may reference `reader` and `parameters`."""
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {checked_name(name)}(reader string, {parameters})
        RETURNS boolean RETURN {predicate}""")


def define_group_policy(
    spark: SparkSession,
    name: str,
    members_table: str,
    grants: Iterable[tuple[str, str]],
) -> None:
    """Create a policy from static `(group, value)` grants, combined across a reader's groups.

    The granted values are pushed down to the scan and bound the broadcast size for each reader.
    """
    literals = [
        (to_sql_literal(group), to_sql_literal(value)) for group, value in grants
    ]
    if not literals:
        define_policy(spark, name, "false")
        return
    values_sql = ", ".join(f"({group}, {value})" for group, value in literals)
    grants_sql = f"(SELECT * FROM VALUES {values_sql} AS listed(group_name, uf))"
    value_filter = (
        f"value IS NOT NULL AND value IN ({', '.join(value for _, value in literals)})"
    )
    define_policy(
        spark,
        name,
        f"{value_filter} AND {_build_access_predicate(members_table, grants_sql, small=True)}",
    )


def define_grant_policy(
    spark: SparkSession, name: str, members_table: str, grants_table: str
) -> None:
    """Create a policy that looks up a table of `(group_name, uf)` grants on every read.

    The table may grow after the policy is created, so Spark picks the join strategy at read time.
    """
    define_policy(
        spark,
        name,
        _build_access_predicate(members_table, checked_name(grants_table), small=False),
    )


def _build_access_predicate(members_table: str, grants_sql: str, small: bool) -> str:
    return f"""EXISTS (
        SELECT {"/*+ BROADCAST(allowed) */" if small else ""} 1
        FROM (SELECT DISTINCT principal, uf
              FROM {checked_name(members_table)} JOIN {grants_sql} USING (group_name)) AS allowed
        WHERE allowed.principal = reader AND allowed.uf = value)"""


@dataclass(frozen=True)
class RowFilter:
    """A policy and the columns passed to it after the reader argument."""

    policy: str
    columns: tuple[str, ...]

    def condition(self, reader_sql: str) -> str:
        """Return the SQL predicate for the reader identified by the expression `reader_sql`."""
        arguments = ", ".join([reader_sql, *map(checked_name, self.columns)])
        return f"{checked_name(self.policy)}({arguments})"

    def fits(self, df: DataFrame) -> bool:
        return set(self.columns) <= set(df.columns)


class SecuredTable:
    """A table exposed through a view that applies a row filter for each reader.

    All rows are stored in `<name>_unfiltered`. `<name>` is a view that applies the filter for the
    current user and records it in its properties, so one statement updates both. If the view or
    its policy is missing, reads fail instead of returning unfiltered rows.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.unfiltered = StoredTable(spark, f"{name}_unfiltered")
        self.name = self.unfiltered.name.removesuffix("_unfiltered")

    def read(self, principal: str | None = None) -> DataFrame:
        """Return the rows visible to `principal`, which defaults to the current user."""
        if principal is None:
            return self.spark.table(self.name)
        row_filter = self.row_filter()
        df = self.unfiltered.read()
        return (
            df.filter(row_filter.condition(to_sql_literal(principal)))
            if row_filter
            else df
        )

    def row_filter(self) -> RowFilter | None:
        """Return the active row filter, if any."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if "row_filter.policy" not in properties:
            return None
        columns = tuple(properties["row_filter.columns"].split())
        return RowFilter(properties["row_filter.policy"], columns)

    def overwrite(self, df: DataFrame, row_filter: RowFilter | None = None) -> None:
        """Overwrite the data and schema, keeping the active filter unless a new one is given."""
        if row_filter is None and self.unfiltered.exists():
            row_filter = self.row_filter()
        if row_filter and not row_filter.fits(df):
            raise ValueError(
                f"the filter of {self.name} needs the columns {row_filter.columns}"
            )
        if row_filter and self.unfiltered.exists():
            # Never expose new rows through the previous filter, which may be less restrictive.
            if row_filter.fits(self.unfiltered.read()):
                self._define_view(row_filter)
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self.unfiltered.replace(df)
        self._define_view(row_filter)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows under the active filter. Appending with the same label again is a no-op."""
        self.unfiltered.append(df, label)

    def set_row_filter(self, row_filter: RowFilter) -> None:
        """Set or replace the row filter without exposing unfiltered rows in between."""
        self._define_view(row_filter)

    def drop_row_filter(self) -> None:
        """Remove the row filter, if any, making all rows visible to every reader."""
        self._define_view(None)

    def _define_view(self, row_filter: RowFilter | None) -> None:
        column_names = self.unfiltered.read().columns
        select_list = ", ".join(f"`{name.replace('`', '``')}`" for name in column_names)
        properties_clause = where_clause = ""
        if row_filter:
            where_clause = f"WHERE {row_filter.condition('current_user()')}"
            policy = row_filter.policy
            if "." not in policy:
                policy = f"{self.spark.catalog.currentDatabase()}.{policy}"
            properties_clause = f"""TBLPROPERTIES ('row_filter.policy' = '{policy}',
                'row_filter.columns' = '{" ".join(row_filter.columns)}')"""
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} {properties_clause}
            AS SELECT {select_list} FROM {self.unfiltered.name} {where_clause}""")
