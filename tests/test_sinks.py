"""Keyed writes: moved keys, cleared findings, session settings, reused message ids."""

import datetime as dt
import tempfile

from vetlake.operators import pii
from vetlake.sources import sinks

ROWS = "asset_id string, upload_date date, caption string"


def day(n):
    return dt.date(2024, 1, n)


def test_upsert_moves_keys_and_ignores_session_setting(spark):
    path, mode = tempfile.mkdtemp() + "/assets", "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "static")
    try:
        for rows in ([("a", day(1), "x"), ("b", day(2), "x")], [("c", day(3), "x")], [("a", day(3), "moved")]):
            sinks.upsert(spark, spark.createDataFrame(rows, ROWS), path, "asset_id", "upload_date")
    finally:
        spark.conf.set(mode, before)
    got = sorted((r.asset_id, r.upload_date, r.caption) for r in spark.read.parquet(path).collect())
    assert got == [("a", day(3), "moved"), ("b", day(2), "x"), ("c", day(3), "x")]


def test_cleared_findings_go(spark):
    # Addresses made up for the test.
    path, schema = tempfile.mkdtemp() + "/findings", "asset_id string, pet_id string, ocr_text string"
    pii.save_findings(spark, spark.createDataFrame([("a", "p", "mail x@example.com"), ("b", "p", "mail y@example.com")], schema), path)
    pii.save_findings(spark, spark.createDataFrame([("a", "p", "nothing here")], schema), path)
    assert {r.asset_id for r in spark.read.parquet(path).collect()} == {"b"}
