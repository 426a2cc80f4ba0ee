"""Row-level entitlements. `grants` maps a `group_name` to a state code `uf`; `sales` has `uf`.

The audits aggregate sales to one row per code before any join, so they cost a single scan of two
columns regardless of the number of principals.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.operators.access.membership import get_ancestor_groups
from tetralake.operators.relational import is_broadcastable, skew_join


def filter_visible_rows(
    sales: DataFrame, members: DataFrame, grants: DataFrame, principal: str
) -> DataFrame:
    """Return rows whose code is granted to a direct group of `principal`, without join fan-out."""
    direct_groups = members.filter(F.col("principal") == principal)
    codes = (
        grants.join(direct_groups, "group_name", "left_semi").select("uf").distinct()
    )
    if is_broadcastable(grants):
        codes = F.broadcast(codes)
    return skew_join(sales, codes, ["uf"], "left_semi").select(*sales.columns)


def get_access_paths(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the direct groups that grant access for each principal and code."""
    access_paths = skew_join(
        members, _get_effective_grants(grants), ["group_name"]
    ).groupBy("principal", "uf")
    return access_paths.agg(
        F.sort_array(F.collect_set("group_name")).alias("via")
    ).selectExpr(
        "principal",
        "uf",
        "array_join(via, ',') AS via_groups",
        "size(via) AS num_groups",
    )


def compute_direct_exposure(
    sales: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Total the codes, rows and amount visible to each principal through their direct groups."""
    grant_totals = _get_effective_grants(grants).join(
        _totals_by_code(sales), "uf", "left"
    )
    codes = (
        skew_join(members, grant_totals, ["group_name"], "left")
        .drop("group_name")
        .distinct()
    )
    return codes.groupBy("principal").agg(
        F.count("uf").alias("granted_codes"),
        F.expr("coalesce(sum(sales_rows), 0) AS visible_rows"),
        F.sum("amount").alias("total_amount"),
    )


def compute_nested_exposure(
    sales: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Count each principal's visible codes and rows at any depth, and their inherited-only rows.

    Grants are propagated between groups first, to avoid joining users to all their ancestor groups.
    """
    direct_grants = _get_effective_grants(grants)
    # A group in a cycle is its own ancestor, but must not count as a member of itself.
    only_source = F.expr(
        "IF(min(outer_group) = max(outer_group), min(outer_group), NULL)"
    )
    inherited_grants = (
        skew_join(
            get_ancestor_groups(members),
            direct_grants.toDF("outer_group", "uf"),
            ["outer_group"],
        )
        .groupBy("group_name", "uf")
        .agg(only_source.alias("only_source"), F.lit(False).alias("direct"))
    )
    all_grants = direct_grants.withColumn("direct", F.lit(True)).unionByName(
        inherited_grants, True
    )
    grant_totals = skew_join(
        all_grants, _totals_by_code(sales).drop("amount"), ["uf"], "left"
    )
    codes = (
        skew_join(members, grant_totals, ["group_name"], "left")
        .withColumn("uf", F.expr("IF(only_source <=> principal, NULL, uf)"))
        .groupBy("principal", "uf")
        .agg(
            F.max("sales_rows").alias("sales_rows"), F.bool_or("direct").alias("direct")
        )
        .withColumn("sales_rows", F.expr("IF(uf IS NULL, 0, coalesce(sales_rows, 0))"))
    )
    return codes.groupBy("principal").agg(
        F.count("uf").alias("granted_codes"),
        F.sum("sales_rows").alias("visible_rows"),
        F.expr("sum(IF(direct, 0, sales_rows)) AS inherited_rows"),
    )


def compute_grant_coverage(
    sales: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Count sales, granting groups and readers for each code, and flag coverage gaps."""
    effective_grants = _get_effective_grants(grants)
    readers = (
        skew_join(members, effective_grants, ["group_name"])
        .select("uf", "principal")
        .distinct()
    )
    return (
        _totals_by_code(sales)
        .drop("amount")
        .join(
            effective_grants.groupBy("uf").agg(F.count("*").alias("granting_groups")),
            "uf",
            "full",
        )
        .join(readers.groupBy("uf").agg(F.count("*").alias("readers")), "uf", "left")
        .fillna(0)
        .withColumn(
            "finding",
            F.expr("""CASE WHEN sales_rows = 0 THEN 'no_sales'
                           WHEN granting_groups = 0 THEN 'not_granted'
                           WHEN readers = 0 THEN 'no_readers' ELSE 'visible' END"""),
        )
    )


def compute_group_totals(sales: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the count and total amount of sales visible to each group in `grants`."""
    grant_totals = skew_join(grants.distinct(), _totals_by_code(sales), ["uf"], "left")
    return grant_totals.groupBy("group_name").agg(
        F.expr("coalesce(sum(sales_rows), 0) AS num_sales"),
        F.sum("amount").alias("total_amount"),
    )


def compute_exposure_by_combination(
    sales: DataFrame,
    members: DataFrame,
    rules: Mapping[str, tuple[str, str]],
    max_groups: int = 10,
) -> DataFrame:
    """Compute a small policy's data exposure for every combination of group memberships.

    `rules` maps a flag column name to a `(group, code)` pair. Combinations are encoded as bitmasks.
    Each group doubles the output size, so exceeding `max_groups` raises `ValueError`.
    """
    if not 0 < len(rules) <= max_groups:
        raise ValueError(f"give 1 to {max_groups} groups, or raise max_groups")
    num_masks = 1 << len(rules)
    groups, codes = zip(*rules.values())

    def build_mask(column: str, names: tuple[str, ...]):
        return sum(
            (F.col(column) == name).cast("long") * 2**bit
            for bit, name in enumerate(names)
        )

    principal_masks = members.groupBy("principal").agg(
        F.bit_or(build_mask("group_name", groups)).alias("mask")
    )
    visible_totals = (
        _totals_by_code(sales.filter(F.col("uf").isin(*codes)))
        .withColumn("mask", F.expr(f"explode(sequence(0L, {num_masks - 1}L))"))
        .filter(F.col("mask").bitwiseAND(build_mask("uf", codes)) != 0)
    )
    all_masks = sales.sparkSession.range(num_masks, numPartitions=1).toDF("mask")
    combined = all_masks.unionByName(principal_masks, True).unionByName(
        visible_totals, True
    )
    return (
        combined.groupBy("mask")
        .agg(
            *(
                F.expr(f"bit_get(mask, {bit}) = 1").alias(flag)
                for bit, flag in enumerate(rules)
            ),
            F.count("principal").alias("principals"),
            F.expr("coalesce(sum(sales_rows), 0) AS visible_rows"),
            F.sum("amount").alias("total_amount"),
        )
        .drop("mask")
    )


def _get_effective_grants(grants: DataFrame) -> DataFrame:
    return grants.select("group_name", "uf").filter("uf IS NOT NULL").distinct()


def _totals_by_code(sales: DataFrame) -> DataFrame:
    totals = F.count("*").alias("sales_rows"), F.sum("amount").alias("amount")
    return sales.groupBy("uf").agg(*totals)
