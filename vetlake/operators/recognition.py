"""Page texts from document files by a caller's recogniser.

Files come as rows of (gcs_uri, content), as Spark's own reader for binary files
gives them, so they can lie in any store that Spark reads.  A table function
turns each file into one row per page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES = "page_no int, text string, error string"
ERROR_CHARS = 500       # kept of what a recogniser says when it fails


def stored_files(spark: SparkSession, root: str, pattern: str = "*.pdf") -> DataFrame:
    """(gcs_uri, content) of the files below ``root`` whose name matches; Spark leaves out empty ones."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
            .select(F.col("path").alias("gcs_uri"), "content"))


def split_pages(content: bytes) -> list[str]:
    """Pages of a UTF-8 text that form feeds separate."""
    return content.decode("utf-8").split("\f")


def recognise(files: DataFrame, recogniser: Callable[[bytes], Iterable[str]] = split_pages) -> DataFrame:
    """(gcs_uri, page_no, text, error): the pages of each file, from 1.

    A file that the recogniser fails on gives a single row, with page_no 0 and
    the error, and does not stop the others.
    """
    class Pages:
        def eval(self, content: bytes):
            try:
                found = [str(x) for x in recogniser(bytes(content))]
            except Exception as error:          # a caller's function may fail in any way
                yield 0, None, f"{type(error).__name__}: {error}"[:ERROR_CHARS]
                return
            for number, text in enumerate(found, 1):
                yield number, text, None

    pages = F.udtf(Pages, returnType=PAGES)
    return files.where("content is not null").lateralJoin(pages(F.col("content").outer())).select("gcs_uri", "page_no", "text", "error")
