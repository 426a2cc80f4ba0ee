"""The input tables and their explicit schemas.

An explicit schema avoids a schema inference job per read, is required for streams, and makes an
upstream type change fail at the scan. Logs may deliver the same row more than once; rows with the
same id are exact duplicates.
"""

from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tetralake.sources.storage import Folder

SCHEMAS = {
    "geo_features": "id bigint, layer string, wkt string, recorded_at timestamp",
    "geo_zones": "zone_id bigint, zone_name string, wkt string",
    "pdf_files": "path string, modified_at timestamp, content binary",
    "file_arrivals": "path string, size_bytes bigint",
    "ocr_elements": """
        element_id bigint, path string, page int, kind string, block_index int, heading_level int,
        row_index int, col_index int, text string, x0 double, y0 double, x1 double, y1 double,
        confidence double""",
    "extraction_replies": """
        reply_id bigint, path string, model string, replied_ms bigint, asset_financials string""",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "crm_accounts": """
        customer_name string, contact_name string, recent_meeting string,
        support_tickets array<string>, account_manager string""",
    "email_requests": """
        request_id bigint, requested_ms bigint, customer_name string, user_instructions string""",
    "traces": """
        trace_id string, run_id string, timestamp_ms bigint, status string,
        tags map<string,string>, inputs map<string,string>, outputs map<string,string>,
        error string,
        spans array<struct<span_id string, parent_id string, name string, span_type string,
                           start_ms bigint, end_ms bigint, inputs string, outputs string>>""",
    "assessments": """
        assessment_id bigint, trace_id string, run_id string, record_id bigint, scorer string,
        assessor string, passed boolean, rationale string, error string, created_ms bigint""",
    "regional_sales": "sale_id bigint, uf string, sale_date string, amount bigint",
    "group_members": "principal string, group_name string",
    "group_grants": "group_name string, uf string",
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be one file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def register_input(spark: SparkSession, folder: str, name: str, database: str) -> str:
    """Register an input as an external table in `database` and return its qualified name."""
    table = f"{database}.{name}"
    path = Folder(spark, f"{folder}/{name}.parquet").uri
    spark.catalog.createTable(table, path, "parquet", StructType.fromDDL(SCHEMAS[name]))
    return table


def create_local_dataframe(
    spark: SparkSession, records: Iterable | pd.DataFrame, schema: str
) -> DataFrame:
    """Create a DataFrame from local tuples, dicts or pandas data, such as settings or rules."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    if isinstance(records, pd.DataFrame):
        table = pa.Table.from_pandas(records, arrow_schema, preserve_index=False)
    else:
        table = pa.Table.from_struct_array(
            pa.array(list(records), pa.struct(arrow_schema))
        )
    return spark.createDataFrame(table, spark_schema)
