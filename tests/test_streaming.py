"""Streams equal their batch counterparts across a restart and redelivery."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from helpers import spark_rows
from vetlake.operators import triage
from vetlake.schemas import INTAKE_DDL
from vetlake.sources.sinks import read_existing
from vetlake.sources.tables import read_table, table_path
from vetlake.streaming import jobs


def stage(root, table, order_col, parts=4):
    """Write a table as ``parts`` files in ``order_col`` order; returns the
    folder and the file paths (the first half is visible at first)."""
    t = pq.read_table(table_path(root, table)).sort_by(order_col)
    src = tempfile.mkdtemp(prefix=f"src-{table}-")
    hold = tempfile.mkdtemp(prefix=f"hold-{table}-")
    n = t.num_rows
    files = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(hold if i >= parts // 2 else src, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        files.append(path)
    return src, hold, files


def release(src, hold, files, redeliver=True):
    for path in files:
        if path.startswith(hold):
            os.rename(path, os.path.join(src, os.path.basename(path)))
    if redeliver:
        first = os.path.join(src, "part-000.parquet")
        pq.write_table(pq.read_table(first), os.path.join(src, "part-900-again.parquet"))


def run_twice(start, src, hold, files):
    q = start()
    q.awaitTermination()
    release(src, hold, files)
    q = start()
    q.awaitTermination()


def key(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_logs_stream(spark, sf01):
    src, hold, files = stage(sf01, "daily_logs", "created_at")
    out = tempfile.mkdtemp(prefix="logs-")
    run_twice(lambda: jobs.daily_logs_stream(spark, src, out + "/daily_logs", out + "/ckpt", 1),
              src, hold, files)
    got = spark.read.parquet(out + "/daily_logs")
    want = read_table(spark, sf01, "daily_logs").dropDuplicates(["log_id"])
    cols = want.columns
    assert got.count() == want.count() == got.select("log_id").distinct().count()
    assert key(spark_rows(got.select(*cols))) == key(spark_rows(want.select(*cols)))


def test_triage_stats_stream(spark, sf01):
    src, hold, files = stage(sf01, "triage_sessions", "session_id")
    out = tempfile.mkdtemp(prefix="triage-")
    run_twice(lambda: jobs.triage_stats_stream(spark, src, out + "/sessions", out + "/ckpt", 1),
              src, hold, files)
    got = spark_rows(jobs.triage_stats(spark, out + "/sessions"))
    want = spark_rows(triage.triage_audit_stats(read_table(spark, sf01, "triage_sessions")))
    assert key(got) == key(want)


def test_trigger_counts_stream(spark, sf01):
    src, hold, files = stage(sf01, "trigger_messages", "received_at")
    out = tempfile.mkdtemp(prefix="counts-")
    run_twice(lambda: jobs.trigger_counts_stream(spark, src, out + "/state", out + "/ckpt", 1),
              src, hold, files)
    got = {r.window_start: r for r in jobs.trigger_counts(spark, out + "/state").collect()}
    msgs = read_table(spark, sf01, "trigger_messages").collect()
    import json
    import base64
    want = {}
    for m in msgs:
        h = m.publish_time.replace(minute=0, second=0, microsecond=0)
        w = want.setdefault(h, {"ids": set(), "rows": 0, "re": 0, "assets": set()})
        w["ids"].add(m.message_id)
        w["rows"] += 1
        w["re"] += m.delivery_attempt > 1
        s = m.data.strip()
        try:
            obj = json.loads(s if s.startswith("{") else base64.b64decode(s, validate=True).decode())
        except Exception:
            obj = None
        if isinstance(obj, dict) and obj.get("asset_id") is not None:
            w["assets"].add(obj["asset_id"])
    # The redelivered file adds deliveries; compare the distinct counts exactly
    # and deliveries at least as many as the table holds.
    assert set(got) == set(want)
    for h, w in want.items():
        g = got[h]
        assert g.messages == len(w["ids"]) and g.assets == len(w["assets"])
        assert g.deliveries >= w["rows"] and g.redeliveries >= w["re"]


SIDE_TABLES = {"media_assets": ["created_at"], "health_events": ["created_at"], "medications": ["created_at", "updated_at"],
               "vector_index": ["updated_at"], "pii_findings": [], "quarantine": [], "quarantine_rows": []}


def test_an_earlier_announcement_replaces_what_followed_from_a_later_one(spark, tmp_path):
    # Announcements and records made up for the test.
    def send(message_id, minute, uri):
        at = dt.datetime(2025, 5, 1, 12, minute, tzinfo=dt.timezone.utc)
        data = json.dumps({"asset_id": "a", "pet_id": "p", "gcs_uri": uri, "filename": "x.pdf", "asset_type": "pdf", "uploaded_at": at.isoformat()})
        spark.createDataFrame([dict(message_id=message_id, publish_time=at, received_at=at, delivery_attempt=1, data=data)],
                              INTAKE_DDL["trigger_messages"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))

    at = dt.datetime(2025, 5, 2, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([dict(gcs_uri="late", page_no=1, text="Visit date: 2025-04-01\nDiagnosis: otitis", confidence=1.0, processed_at=at),
                                   dict(gcs_uri="early", page_no=1, text="no visit", confidence=1.0, processed_at=at)], INTAKE_DDL["ocr_pages"])
    store, events = str(tmp_path / "store"), []
    for message_id, minute, uri in [(1, 30, "late"), (2, 40, "early"), (3, 10, "early")]:
        send(message_id, minute, uri)
        jobs.ingest_stream(spark, str(tmp_path / "source"), pages, store, str(tmp_path / "checkpoint")).awaitTermination()
        tables = [read_existing(spark, f"{store}/{t}") for t in ("health_events", "vector_index")]
        events.append((jobs.ingested(spark, store).first().ocr_text, *(0 if t is None else t.count() for t in tables)))
    text = "Visit date: 2025-04-01\nDiagnosis: otitis"
    assert events == [(text, 1, 1), (text, 1, 1), ("no visit", 0, 0)]
