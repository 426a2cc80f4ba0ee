"""Access control queries over the tables `regional_sales`, `group_members` and `group_grants`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tetralake.operators.access import entitlements, membership
from tetralake.operators.access.row_filters import (
    RowFilter,
    SecuredTable,
    define_grant_policy,
    define_group_policy,
)
from tetralake.plans.access import jobs
from tetralake.plans.inputs import create_grant_filter
from tetralake.sources.scratch import create_scratch_database
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import (
    SCHEMAS,
    load,
    create_local_dataframe,
    register_input,
)

ANALYST = "analyst@corp.example"
AUDITOR = "auditor@corp.example"
INTERN = "intern@corp.example"
VISITOR = "visitor@corp.example"

# The three-group policy: membership flag column -> (group name, granted state code).
GROUP_RULES = {
    "in_group_a": ("TEST_GROUP_A", "A"),
    "in_group_b": ("TEST_GROUP_B", "B"),
    "in_group_c": ("TEST_GROUP_C", "C"),
}


def _load_inputs(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    table_names = ("regional_sales", "group_members", "group_grants")
    return [load(spark, sf_dir, name) for name in table_names]


def secured_sales_table(
    spark: SparkSession, sf_dir: str, principal: str = ANALYST
) -> DataFrame:
    """Publish the sales table with the three-group row filter and read it as `principal`."""
    database = create_scratch_database(spark)
    table = jobs.publish_sales(
        load(spark, sf_dir, "regional_sales"),
        f"{database}.sales",
        f"{database}.sales_policy",
        register_input(spark, sf_dir, "group_members", database),
        GROUP_RULES.values(),
    )
    return table.read(principal)


def secured_sales_rollup(
    spark: SparkSession, sf_dir: str, principal: str = ANALYST
) -> DataFrame:
    """Roll up sales by state and month after row filtering, so totals do not leak hidden rows."""
    database = create_scratch_database(spark)
    table = SecuredTable(spark, f"{database}.sales")
    table.overwrite(
        load(spark, sf_dir, "regional_sales"),
        create_grant_filter(spark, sf_dir, database),
    )
    return jobs.build_monthly_rollup(table.read(principal))


def row_filter_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply seven access changes to a copy and report what three principals can see after each."""
    database = create_scratch_database(spark)
    sales, members, _ = _load_inputs(spark, sf_dir)
    grants_table = register_input(spark, sf_dir, "group_grants", database)
    members_table = StoredTable(spark, f"{database}.directory")
    members_table.replace(members)
    table = SecuredTable(spark, f"{database}.sales")
    policy = f"{database}.sales_policy"

    def apply_group_policy() -> None:
        define_group_policy(spark, policy, members_table.name, GROUP_RULES.values())
        table.set_row_filter(RowFilter(policy, ("uf",)))

    def add_intern_to_group() -> None:
        members_table.append(
            create_local_dataframe(
                spark, [(INTERN, "TEST_GROUP_C")], SCHEMAS["group_members"]
            )
        )

    changes = (
        lambda: table.overwrite(sales),
        apply_group_policy,
        lambda: table.overwrite(table.unfiltered.read().distinct()),
        add_intern_to_group,
        lambda: define_grant_policy(spark, policy, members_table.name, grants_table),
        table.drop_row_filter,
        table.drop_row_filter,
    )
    result_rows = []
    for stage, apply_change in enumerate(changes, start=1):
        apply_change()
        visible_totals = jobs.summarise_visible_sales(table, (ANALYST, AUDITOR, INTERN))
        result_rows += [(stage, *row) for row in visible_totals.collect()]
    schema = "stage int, principal string, visible_rows bigint, total_amount bigint"
    return create_local_dataframe(spark, result_rows, schema)


def sink_overwrite_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sales table, then overwrite its data and schema with a typed, deduplicated copy."""
    table = StoredTable(spark, f"{create_scratch_database(spark)}.sales")
    table.replace(load(spark, sf_dir, "regional_sales"))
    return jobs.retype_sales(table)


def rls_is_member(
    spark: SparkSession, sf_dir: str, also_ask: Sequence[str] = (VISITOR,)
) -> DataFrame:
    """Return policy group membership flags for each principal in `group_members` or `also_ask`.

    Also registers the session SQL function `is_member(group [, principal])`, which takes any group.
    """
    members_table = register_input(
        spark, sf_dir, "group_members", create_scratch_database(spark)
    )
    membership.create_membership_function(
        spark, "is_member", members_table, temporary=True
    )
    extra_principals = create_local_dataframe(
        spark, [(name,) for name in also_ask], "principal string"
    )
    all_members = spark.table(members_table).unionByName(
        extra_principals, allowMissingColumns=True
    )
    group_by_flag = {flag: group for flag, (group, _) in GROUP_RULES.items()}
    return membership.build_membership_flags(all_members, group_by_flag)


def rls_caller_filter(
    spark: SparkSession,
    sf_dir: str,
    callers: Sequence[str] = (ANALYST, AUDITOR, INTERN, VISITOR),
) -> DataFrame:
    """Run the same SQL statement as each caller, checking group membership in its WHERE clause."""
    database = create_scratch_database(spark)
    sales_table = StoredTable(spark, f"{database}.sales")
    sales_table.replace(
        load(spark, sf_dir, "regional_sales").sortWithinPartitions("uf")
    )
    members_table = register_input(spark, sf_dir, "group_members", database)
    membership.create_caller_membership_function(spark, "caller_is_in", members_table)
    statement = f"""
        SELECT * FROM {sales_table.name}
        WHERE (caller_is_in('TEST_GROUP_A') AND uf = 'A')
           OR (caller_is_in('TEST_GROUP_B') AND uf = 'B')
           OR (caller_is_in('TEST_GROUP_C') AND uf = 'C')"""
    return jobs.run_as_principals(spark, statement, callers)


def rls_multi_group_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the sales visible under the three-group policy for all eight group combinations."""
    sales, members, _ = _load_inputs(spark, sf_dir)
    return entitlements.compute_exposure_by_combination(sales, members, GROUP_RULES)


def join_entitlement_semi(
    spark: SparkSession, sf_dir: str, principal: str = ANALYST
) -> DataFrame:
    """Return the sales whose state code is granted to any of the principal's groups."""
    return entitlements.filter_visible_rows(*_load_inputs(spark, sf_dir), principal)


def visible_sales_per_principal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the count and total amount of sales visible to each principal."""
    return entitlements.compute_direct_exposure(*_load_inputs(spark, sf_dir))


def visible_sales_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each principal's visible sales, and those visible only through nested groups."""
    return entitlements.compute_nested_exposure(*_load_inputs(spark, sf_dir))


def access_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the state codes each principal can access and the groups that grant them."""
    _, members, grants = _load_inputs(spark, sf_dir)
    return entitlements.get_access_paths(members, grants)


def sales_access_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report grant coverage by state code, flagging inaccessible sales and grants with no sales."""
    return entitlements.compute_grant_coverage(*_load_inputs(spark, sf_dir))


def nested_group_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each principal's direct and transitive group memberships."""
    return membership.resolve_memberships(load(spark, sf_dir, "group_members"))
