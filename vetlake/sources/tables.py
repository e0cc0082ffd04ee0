"""Readers for the record, intake and index tables.

Tables live as ``{root}/{name}.parquet`` (a file or a folder of part files).
Record tables are read with their registered schema so that a drifting writer
fails loudly instead of silently changing types; Parquet column pruning and
filter pushdown apply as usual because nothing is materialised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from vetlake.schemas import INTAKE_DDL, RECORD_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its registered schema when known."""
    reader = spark.read
    if name in RECORD_TABLES:
        reader = reader.schema(RECORD_TABLES[name].schema)
    elif name in INTAKE_DDL:
        reader = reader.schema(_parse_datatype_string(INTAKE_DDL[name]))
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
