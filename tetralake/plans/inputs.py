"""Query inputs shared across domains, built from a directory of tables."""

from pyspark.sql import SparkSession

from tetralake.models import standins
from tetralake.models.calls import Model
from tetralake.operators.access.row_filters import RowFilter, define_grant_policy
from tetralake.operators.generation.emails import EmailWriter
from tetralake.operators.spatial.joins import ZoneIndex
from tetralake.operators.spatial.shapes import get_valid_zones
from tetralake.sources.tables import load, register_input

# Entries of a dataset record's `inputs` that queries select as columns.
REQUEST_COLUMNS = ("inputs.customer_name", "inputs.user_instructions")


def build_zone_index(spark: SparkSession, sf_dir: str) -> ZoneIndex:
    return ZoneIndex(get_valid_zones(load(spark, sf_dir, "geo_zones")))


def build_email_writer(
    spark: SparkSession, sf_dir: str, model: Model | None = None
) -> EmailWriter:
    """Build an email writer over the accounts table, defaulting to the template stub model."""
    return EmailWriter(
        load(spark, sf_dir, "crm_accounts"), model or standins.form_letter_writer()
    )


def create_grant_filter(spark: SparkSession, sf_dir: str, database: str) -> RowFilter:
    """Create a policy in `database` from memberships and grants; return its row filter on `uf`."""
    members = register_input(spark, sf_dir, "group_members", database)
    grants = register_input(spark, sf_dir, "group_grants", database)
    define_grant_policy(spark, f"{database}.sales_policy", members, grants)
    return RowFilter(f"{database}.sales_policy", ("uf",))
