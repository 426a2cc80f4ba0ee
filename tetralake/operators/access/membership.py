"""Group membership resolution. `members` has one `(principal, group_name)` row per membership.

A principal may itself be a group. Duplicate rows are allowed, and names are compared exactly.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.operators.graphs import shortest_paths
from tetralake.operators.relational import skew_join
from tetralake.sources.stored import checked_name

_CALLER_VARIABLE = "system.session.tetralake_caller"


def create_membership_function(
    spark: SparkSession, name: str, members_table: str, temporary: bool = False
) -> None:
    """Create the SQL function `name(group [, principal])`, which checks direct membership.

    The principal defaults to the current user. An unknown principal or group returns false.
    A `temporary` function is session-scoped and is not stored in a database.
    """
    spark.sql(f"""
        CREATE OR REPLACE {"TEMPORARY" if temporary else ""} FUNCTION {checked_name(name)}(
            wanted_group string, reader string DEFAULT current_user())
        RETURNS boolean
        RETURN EXISTS (
            SELECT 1 FROM (SELECT DISTINCT principal, group_name FROM {checked_name(members_table)})
            WHERE principal = reader AND group_name = wanted_group)""")


def create_caller_membership_function(
    spark: SparkSession, name: str, members_table: str
) -> None:
    """Create the temporary SQL function `name(group)`, which checks the caller's direct membership.

    The caller is the session user unless overridden by `acting_as`.
    """
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {_CALLER_VARIABLE} string DEFAULT current_user()"
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {checked_name(name)}(wanted_group string)
        RETURNS boolean
        RETURN EXISTS (SELECT 1 FROM {checked_name(members_table)}
                       WHERE principal = {_CALLER_VARIABLE} AND group_name = wanted_group)"""
    )


@contextmanager
def acting_as(spark: SparkSession, principal: str) -> Iterator[None]:
    """Set the caller to `principal` for statements issued in the block, even if they run later."""
    set_caller_sql = f"SET VARIABLE {_CALLER_VARIABLE} = :principal"
    previous_caller = spark.sql(f"SELECT {_CALLER_VARIABLE}").first()[0]
    spark.sql(set_caller_sql, args={"principal": principal})
    try:
        yield
    finally:
        spark.sql(set_caller_sql, args={"principal": previous_caller})


def build_membership_flags(members: DataFrame, groups: Mapping[str, str]) -> DataFrame:
    """Return one row per principal, with a direct-membership flag column for each key of `groups`.

    Checks all principals in a single scan, regardless of the number of groups.
    """
    flags = (
        F.bool_or(F.col("group_name").eqNullSafe(groups[flag])).alias(flag)
        for flag in groups
    )
    return members.groupBy("principal").agg(*flags)


def get_ancestor_groups(members: DataFrame) -> DataFrame:
    """Return `(group_name, outer_group, steps)` for each nested group's ancestors at any depth."""
    groups = members.selectExpr("group_name AS principal").distinct()
    group_edges = skew_join(members, groups, ["principal"], "left_semi")
    paths = shortest_paths(
        group_edges.selectExpr("principal AS src", "group_name AS dst")
    )
    return paths.selectExpr("src AS group_name", "dst AS outer_group", "depth AS steps")


def resolve_memberships(members: DataFrame) -> DataFrame:
    """Return `(principal, group_name, depth)` for direct and inherited memberships at minimum depth.

    Only the group graph is traversed iteratively. Users, who make up most rows, are joined once.
    """
    direct = members.select("principal", "group_name", F.lit(1).alias("depth"))
    inherited = skew_join(members, get_ancestor_groups(members), ["group_name"])
    return (
        direct.union(inherited.selectExpr("principal", "outer_group", "steps + 1"))
        .filter("principal != group_name")
        .groupBy("principal", "group_name")
        .agg(F.min("depth").alias("depth"))
    )
