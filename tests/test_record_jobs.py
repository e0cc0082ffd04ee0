"""Record jobs on small tables, made up for the test, with their expected rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vetlake.operators import extract, pii, triage
from vetlake.schemas import URGENCY_LEVELS

DAY = dt.date
NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
RECORDS = [
    ("a1", "p1", "pdf", "Visit date: 2025-03-01\nDiagnosis: Mild otitis.\nTreatment: Amoxicillin 50 mg PO BID x 10 days"),
    ("a2", "p1", "pdf", "Visit date: 2025-02-30\nTreatment: Amoxicillin 50 mg"),
    ("a3", "p2", "pdf", "Visit: 2025-04-01\nMedication: Meloxicam 1.5mg"),
    ("a4", "p2", "pdf", "Visit: 2025-01-05\nDiagnosis: Healthy"),
    ("a5", "p2", "txt", "Visit: 2025-01-05\nMedication: Meloxicam 1.5mg"),
    ("a6", "p2", "pdf", None),
]


def records(spark):
    return spark.createDataFrame(RECORDS, "asset_id string, pet_id string, asset_type string, ocr_text string")


def test_extract_medications(spark):
    for as_of, active in ((DAY(2025, 3, 10), True), (DAY(2025, 3, 11), False)):
        got = extract.medications_from_events(extract.extract_events(records(spark)), F.lit(as_of)).collect()
        assert sorted(tuple(r) for r in got) == [
            ("a1", "p1", "Amoxicillin", "50 mg", "twice daily", "oral", DAY(2025, 3, 1), DAY(2025, 3, 10), active),
            ("a3", "p2", "Meloxicam", "1.5mg", None, None, DAY(2025, 4, 1), None, False)]


def test_backfill_appends_once(spark, tmp_path):
    known = spark.createDataFrame([("a1",), ("",), (None,)], "source_doc_id string")
    events, medications = f"{tmp_path}/events", f"{tmp_path}/medications"
    first = extract.backfill_missing_events(spark, records(spark), known, events, medications)
    assert sorted((r.asset_id, r.event_date, r.title) for r in first.collect()) == [
        ("a3", DAY(2025, 4, 1), "Vet visit"), ("a4", DAY(2025, 1, 5), "Healthy")]
    written = spark.read.parquet(events)
    assert {(r.source_doc_id, r.extraction_confidence) for r in written.collect()} == {("a3", 0.95), ("a4", 0.95)}
    again = extract.backfill_missing_events(spark, records(spark), known.union(written.select("source_doc_id")), events, medications)
    assert again.count() == 0
    assert spark.read.parquet(events).count() == 2 and spark.read.parquet(medications).count() == 1


def test_rescan_sets_flags_truthfully(spark):
    rows = [("a", "Owner: Jane Roe\nMRN: A-12"), ("b", "nothing personal"), ("c", ""), ("d", None)]
    got = {r.asset_id: r for r in pii.rescan_assets_pii(spark.createDataFrame(rows, "asset_id string, ocr_text string")).collect()}
    assert {k: (r.dlp_scanned, r.finding_count) for k, r in got.items()} == {"a": (True, 2), "b": (True, 0), "c": (False, 0), "d": (False, 0)}
    assert [(x["info_type"], x["ordinal"], x["quote"]) for x in json.loads(got["a"].dlp_findings)] == [
        ("MEDICAL_RECORD_NUMBER", 1, "A-12"), ("PERSON_NAME", 1, "Jane Roe")]
    assert all(got[k].dlp_findings is None for k in "bcd")


def test_urgency_agreement(spark):
    low, high = URGENCY_LEVELS[0], URGENCY_LEVELS[-1]
    answer = json.dumps({"urgency_level": low.upper()})
    rows = [("m", low, answer), ("m", low, f"```json\n{answer}\n```"), ("m", high, answer), ("m", low, "call a vet"), ("m", None, answer)]
    got = triage.urgency_agreement(spark.createDataFrame(rows, "model_version string, urgency_level string, gemini_response string"))
    assert {tuple(r) for r in got.collect()} == {("m", low, low, True, 2), ("m", high, low, False, 1), ("m", low, None, False, 1)}
