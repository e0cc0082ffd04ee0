"""Triage batch with a caller's model and with the default classifier."""

import tempfile

from pyspark.sql import functions as F

from vetlake.operators import triage
from vetlake.plans import triage_batch
from vetlake.sources.tables import read_table


def test_triage_batch_default_model(spark, sf001):
    names = ("triage_sessions", "kb_articles", "pets", "health_events", "medications")
    tables = [read_table(spark, sf001, n) for n in names]
    out = triage_batch.triage_batch(spark, *tables, tempfile.mkdtemp(prefix="triage-")).collect()
    assert out and all(r.urgency_level in ("emergency", "urgent", "monitor", "routine") for r in out)
    # A new batch has no reviewed labels, so it needs a classifier trained before.
    classifier = triage.train_urgency_model(tables[0])
    fresh = tables[0].withColumn("urgency_level", F.lit(None).cast("string"))
    again = triage_batch.triage_batch(spark, fresh, *tables[1:], tempfile.mkdtemp(prefix="triage-"), classifier=classifier)
    assert {(r.session_id, r.urgency_level) for r in again.collect()} == {(r.session_id, r.urgency_level) for r in out}
