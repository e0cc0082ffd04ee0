"""Create the six record tables idempotently in a namespace.

Each table is a Parquet data-source table created with ``CREATE TABLE IF
NOT EXISTS`` at ``{location}/{table}``, laid out by its date column
(``PARTITIONED BY``) where it has one.  ``media_assets.dlp_scanned`` gets
``DEFAULT FALSE``.  Spark does not enforce ``NOT NULL`` on Parquet tables,
so the required columns are reported here and enforced by the writers
(``vetlake.plans.ingest.split_required``); files are sorted by the cluster
columns by ``vetlake.sources.sinks.write_table``.

``triage_sessions`` is laid out by the UTC date of ``created_at``; a
derived partition column would change the table's columns, so the table is
created unpartitioned and its writers sort files by ``created_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vetlake.schemas import RECORD_TABLES
from vetlake.session import scratch_dir
from vetlake.sources.tables import read_table

REPORTED_PARTITION = {
    "health_events": "event_date",
    "medications": "start_date",
    "media_assets": "upload_date",
    "daily_logs": "log_date",
    "triage_sessions": "created_at",
    "pets": None,
}


def _ddl(name: str, schema: StructType, namespace: str, location: str) -> str:
    spec = RECORD_TABLES[name]
    cols = []
    for f in schema.fields:
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in spec.defaults:
            col += f" DEFAULT {str(spec.defaults[f.name]).upper()}"
        cols.append(col)
    part = ""
    if spec.partition_column and spec.partition_source is None:
        part = f" PARTITIONED BY (`{spec.partition_column}`)"
    return (f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({', '.join(cols)}) "
            f"USING parquet{part} LOCATION '{location}/{name}' "
            f"TBLPROPERTIES ('vetlake.cluster' = '{','.join(spec.cluster)}')")


def create_tables(spark: SparkSession, schemas: dict[str, StructType], namespace: str,
                  location: str) -> DataFrame:
    """Create the tables (only when absent) and describe their columns."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    rows = []
    for name in RECORD_TABLES:
        schema = schemas[name]
        spark.sql(_ddl(name, schema, namespace, location))
        required = set(RECORD_TABLES[name].required)
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString(), f.name not in required,
                         REPORTED_PARTITION[name]))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, "
                                       "data_type string, nullable boolean, partition_column string")


def run_create_tables(spark: SparkSession, root: str, namespace: str = "vetlake_records",
                      location: str | None = None) -> DataFrame:
    """Create the tables with the columns of the tables under ``root``."""
    location = location or scratch_dir(spark, "tables")
    schemas = {n: read_table(spark, root, n).schema for n in RECORD_TABLES}
    return create_tables(spark, schemas, namespace, location)
