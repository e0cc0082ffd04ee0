"""Jobs across tables, model extraction, embedding rebuilds and directory import."""

import datetime as dt
import hashlib
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_for
from vetlake.operators import directory, follow_up, model_extraction
from vetlake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [(follow_up.run_symptom_diagnoses, follow_up.SYMPTOM_DIAGNOSES_SQL),
                                     (follow_up.run_misfiled_records, follow_up.MISFILED_RECORDS_SQL)])
def test_matches_reference_sql(spark, data_dir, scale, run, sql):
    assert_same_rows(run(spark, f"{data_dir}/{scale}"), duck_for(f"{data_dir}/{scale}"), sql)


def test_diagnosis_counts_within_days_of_the_symptom(spark):
    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(n)
    logs = spark.createDataFrame([("1", "a", day(0), "Symptom ", "vomits vomits"), ("2", "b", day(5), "symptom", "Vomits"),
                                  ("3", "c", day(5), "note", "vomits")],
                                 "log_id string, pet_id string, log_date date, log_type string, value_text string")
    events = spark.createDataFrame([("a", day(30), ["Gastritis"]), ("a", day(31), ["late"]), ("b", day(4), ["early"]),
                                    ("b", day(5), [" gastritis", None])], "pet_id string, event_date date, diagnoses array<string>")
    assert [tuple(r) for r in follow_up.symptom_diagnoses(logs, events).collect()] == [("vomits", "gastritis", 2, 2, 1.0)]


def test_first_gap_of_each_upload(spark, sf01):
    rows = follow_up.run_reconcile_uploads(spark, sf01).toPandas().set_index("asset_id")
    assets = read_table(spark, sf01, "media_assets").toPandas().set_index("asset_id")
    linked = read_table(spark, sf01, "health_events").toPandas().source_doc_id.value_counts()
    assert rows.index.is_unique and set(rows.index[rows.stored]) == set(assets.index)
    assert (rows.gap == "not_stored").equals(~rows.stored)
    assert all(n == linked.get(i, 0) for i, n in rows.events.items())


def test_model_answers_become_events_once(spark):
    # Answers made up for the test.
    answers = {
        "good": '```json\n{"event_type": " Lab", "event_date": "2024-02-29", "title": "Blood", "medications": [{"name": "Ab"}, {"name": "Cd", "duration_days": 3}]}\n```',
        "none": None, "prose": "It is a dog.", "list": "[1]", "short": '{"event_type": "lab", "event_date": 5, "title": "x"}',
        "kind": '{"event_type": "walk", "event_date": "2024-01-01", "title": "x"}',
        "date": '{"event_type": "lab", "event_date": "2025-02-30", "title": "x"}'}
    assets = spark.createDataFrame([(k, "p", "pdf", k) for k in answers] + [("photo", "p", "photo", "x"), ("empty", "p", "pdf", "")],
                                   "asset_id string, pet_id string, asset_type string, ocr_text string")

    def model(prompts: pd.Series) -> pd.Series:
        return prompts.map(lambda p: answers[p.rsplit("\n", 1)[1]])

    read = model_extraction.extract_with_model(assets, model)
    rows = {r.asset_id: r for r in read.collect()}
    assert {k: r.reject_reason for k, r in rows.items()} == {
        "good": None, "none": "no_answer", "prose": "not_json", "list": "not_json", "short": "missing_field", "kind": "bad_type", "date": "bad_date"}
    good = rows["good"]
    assert (good.event_type, good.event_date, good.diagnoses, good.notes) == ("lab", dt.date(2024, 2, 29), [], None)
    assert [(m.name, m.duration_days) for m in good.medications] == [("Ab", None), ("Cd", 3)] and rows["kind"].title is None
    store = tempfile.mkdtemp()
    for _ in range(2):
        model_extraction.save_events(spark, read, store, F.current_date())
        assert [spark.read.parquet(f"{store}/{t}").count() for t in ("health_events", "medications", "rejected_answers")] == [1, 2, 6]


def test_import_lands_each_file_once(spark):
    root, landing = tempfile.mkdtemp(), tempfile.mkdtemp()
    files = {"a/_x.PDF": "Patient: Rex é".encode(), "a/b/.pdf": b"hidden", "top.txt": b"t", "a/b/c/empty.jpg": b"", "a/b/run.exe": b"no"}
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as out:
            out.write(content)
    rows = {r.path: r for r in directory.import_directory(spark, root, landing).collect()}
    assert {p: (r.size_bytes, r.sha256) for p, r in rows.items()} == {p: (len(c), hashlib.sha256(c).hexdigest()) for p, c in files.items()}
    assert {p: r.status for p, r in rows.items()} == {p: "unsupported" if p.endswith(("/.pdf", "exe")) else "accepted" for p in files}
    assert rows["a/_x.PDF"].text == "Patient: Rex é" and rows["top.txt"].text == ""
    landed = {p: os.stat(f"{landing}/{p}").st_mtime_ns for p, r in rows.items() if r.status == "accepted"}
    directory.import_directory(spark, root, landing).count()
    assert landed == {p: os.stat(f"{landing}/{p}").st_mtime_ns for p in landed}
    assert sum(len(f) for _, _, f in os.walk(landing)) == len(landed)
