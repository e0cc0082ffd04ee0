"""Keyed, re-runnable writes to date-partitioned Parquet tables.

Plain Parquet has no MERGE, so the sinks here build the same guarantees from
DataFrame operations:

* ``write_table``: lay rows out by their date partition and sort within files
  by the cluster columns, so min/max statistics skip files on pet lookups.
* ``append_new``: append only rows whose key is not yet in the table (a
  left-anti join against the table's key column), so a replayed batch writes
  nothing twice.
* ``upsert``: replace rows by key.  Only the date partitions touched by the
  new rows (or holding old versions of their keys) are rebuilt; the rebuilt
  rows are checkpointed to the shared folder to cut the lineage to the files
  being replaced, then written with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.session import shared_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files or partition folders.  (A dynamic
    partition overwrite writes no ``_SUCCESS`` marker, so it cannot be used.)"""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(hpath))


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def laid_out(df: DataFrame, partition_by: str | None, cluster_by=()) -> DataFrame:
    """Rows grouped into one writer task per date partition range and sorted
    by (date, cluster columns) within each file."""
    if partition_by:
        # Range keys include the cluster columns so one busy date still
        # spreads over several writer tasks.
        df = df.repartitionByRange(partition_by, *cluster_by)
        return df.sortWithinPartitions(partition_by, *cluster_by)
    if cluster_by:
        return df.sortWithinPartitions(*cluster_by)
    return df


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                cluster_by=(), mode: str = "overwrite", whole: bool = False) -> None:
    """Write ``df``.  Overwriting a partitioned table replaces only the
    partitions that ``df`` has, unless ``whole`` is set; the session's own
    overwrite setting has no say."""
    writer = laid_out(df, partition_by, cluster_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    writer.parquet(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str] | str,
               partition_by: str | None = None, cluster_by=(), dated_keys: bool = False) -> None:
    """Append rows whose key is absent from the table; rows are first made
    unique by key.

    With ``dated_keys``, rows of the same key always share their partition, so
    only the keys in the partitions of the new rows are read."""
    keys = [key] if isinstance(key, str) else list(key)
    fresh = df.dropDuplicates(keys)
    existing = read_existing(spark, path)
    if existing is not None:
        if dated_keys:
            dates = [row[0] for row in df.select(partition_by).distinct().collect()]     # one row per date
            existing = existing.where(F.col(partition_by).isin(dates))
        # Stage the new rows first: a job must not append to a table it is
        # still reading, or rows can be lost.
        fresh = materialize(fresh.join(existing.select(*keys), keys, "left_anti"), "append-stage")
    write_table(fresh, path, partition_by, cluster_by,
                mode="append" if existing is not None else "overwrite")


def upsert(spark: SparkSession, df: DataFrame, path: str, key: list[str] | str,
           partition_by: str | None = None, cluster_by=(), scope: DataFrame | None = None) -> None:
    """Insert or replace rows by key.  ``df`` must hold one row per key.

    With ``scope``, every stored row that shares its values is replaced, also
    by nothing: the findings of all re-scanned assets, say, clean ones included.
    """
    keys = scope.columns if scope is not None else [key] if isinstance(key, str) else list(key)
    replaced = (scope if scope is not None else df.select(*keys)).distinct()
    existing = read_existing(spark, path, df.schema if partition_by is None else None)
    if existing is None:
        write_table(df, path, partition_by, cluster_by)
        return
    existing = existing.select(*df.columns)
    if partition_by:
        old_parts = existing.join(replaced, keys, "left_semi").select(partition_by)
        touched = old_parts.union(df.select(partition_by)).distinct()
        in_scope = existing.join(touched, partition_by, "left_semi")
    else:
        in_scope = existing
    shared_dir(spark)
    merged = in_scope.join(replaced, keys, "left_anti").unionByName(df).checkpoint(eager=True)
    # A partition that lost its last row is not replaced by writing the others,
    # so the whole table is written then.
    emptied = bool(partition_by) and not touched.join(merged.select(partition_by).distinct(), partition_by, "left_anti").isEmpty()
    if emptied:
        merged = existing.join(replaced, keys, "left_anti").unionByName(df).checkpoint(eager=True)
    write_table(merged, path, partition_by, cluster_by, whole=emptied)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared area and read it
    back: a reusable intermediate with a short lineage, computed by one job."""
    from vetlake.session import scratch_dir
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
