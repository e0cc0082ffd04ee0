"""Session construction and shared-folder resolution.

A cluster names its shared folder in ``spark.checkpoint.dir``; every job that
writes side tables or cuts lineage uses a sub-folder of it.  Only a local
session (tests, laptops) may get a fresh folder made for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every vetlake session needs: UTC so dates derived from timestamps
# are the UTC calendar dates the tables describe, adaptive execution for
# runtime coalescing and skew splits, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "vetlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the vetlake settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting of the session for a while; its own value comes back afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    When the setting is absent on a local session a fresh folder is made and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        current = tempfile.mkdtemp(prefix="vetlake-")
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder holding the tables jobs write: ``vetlake.store`` or a sub-folder
    of the shared folder."""
    configured = spark.conf.get("vetlake.store", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/store"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder in the shared area for one run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local file system calls."""
    return path[5:] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if "://" not in path:
        os.makedirs(local_path(path), exist_ok=True)
