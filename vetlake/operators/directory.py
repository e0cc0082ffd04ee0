"""Import of a whole directory tree: list, validate, land and read every file.

Spark's own file sources skip names that start with '_' or '.', so tasks list
the folders themselves.  The driver lists only the root; files are then dealt
out one by one, so a full folder does not hold up one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs as pafs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.operators import intake
from vetlake.operators.intake import file_system

BLOCK_BYTES = 1 << 20


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """(path relative to ``root``, size_bytes) of every file at any depth."""
    fs, base = file_system(root)
    base = base.rstrip("/")
    top = fs.get_file_info(pafs.FileSelector(base))
    files = [(x.path[len(base) + 1:], x.size) for x in top if x.type == pafs.FileType.File]
    folders = [(x.path[len(base) + 1:],) for x in top if x.type == pafs.FileType.Directory]

    def walk(batches):
        fs, base = file_system(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = [x for x in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=True))
                         if x.type == pafs.FileType.File]
                yield pa.record_batch([pa.array([x.path[len(base) + 1:] for x in found], pa.string()),
                                       pa.array([x.size for x in found], pa.int64())], names=["path", "size_bytes"])

    schema = "path string, size_bytes long"
    below = spark.createDataFrame(folders, "folder string").repartition(max(1, min(len(folders), 1000)))
    return spark.createDataFrame(files, schema).union(below.mapInArrow(walk, schema))


def utf8_text(content: bytes) -> str:
    return content.decode("utf-8", "replace")


def import_directory(spark: SparkSession, root: str, landing: str,
                     recogniser: Callable[[bytes], str] = utf8_text) -> DataFrame:
    """Report every file under ``root`` and copy accepted ones to ``landing``.

    A file that is already landed in full is not written again, and one cut
    short by a lost task is.  Only accepted PDF files are read by the
    ``recogniser``; the others are hashed and copied in blocks.
    """
    suffix = intake.suffix(intake.file_name(F.col("path")))
    status = (F.when(suffix.isNull() | ~suffix.isin(*intake.ALLOWED_EXTENSIONS), "unsupported")
              .when(F.col("size_bytes") > intake.MAX_FILE_SIZE_BYTES, "too_large").otherwise("accepted"))
    files = list_tree(spark, root).select("path", "size_bytes", status.alias("status"),
                                          F.coalesce(intake.asset_type(suffix), F.lit("other")).alias("asset_type"))

    def handle(batches):
        source, base = file_system(root)
        target, landed = file_system(landing)
        for batch in batches:
            for row in batch.to_pylist():
                accepted, path = row["status"] == "accepted", f"{landed.rstrip('/')}/{row['path']}"
                digest, content, out = hashlib.sha256(), [], None
                if accepted and target.get_file_info(path).size != row["size_bytes"]:
                    target.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = target.open_output_stream(path)
                with source.open_input_stream(f"{base.rstrip('/')}/{row['path']}", compression=None) as stream:
                    while block := stream.read(BLOCK_BYTES):
                        digest.update(block)
                        if out:
                            out.write(block)
                        if accepted and row["asset_type"] == "pdf":
                            content.append(block)
                if out:
                    out.close()
                text = recogniser(b"".join(content)) if accepted and row["asset_type"] == "pdf" else ""
                yield pa.RecordBatch.from_pylist([{
                    "path": row["path"], "size_bytes": row["size_bytes"], "sha256": digest.hexdigest(),
                    "status": row["status"], "asset_type": row["asset_type"], "text": text}],
                    pa.schema([("path", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string()),
                               ("status", pa.string()), ("asset_type", pa.string()), ("text", pa.string())]))

    return files.repartition("path").mapInArrow(
        handle, "path string, size_bytes long, sha256 string, status string, asset_type string, text string")
