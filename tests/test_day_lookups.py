"""Lookups by pet and day: what they return, and that they grow with the rows."""

import datetime as dt

import pytest

from helpers import most_rows, plan_of
from vetlake.operators import history, triage
from vetlake.plans import triage_batch
from vetlake.schemas import INTAKE_DDL, RECORD_TABLES
from vetlake.sources.tables import read_table

DAY = dt.date(2025, 3, 10)
NOON = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """One pet with 200 sessions, events and prescriptions each, as stored tables."""
    root = str(tmp_path_factory.mktemp("tables"))
    days = [DAY + dt.timedelta(i % 50) for i in range(200)]
    rows = {
        "pets": [dict(pet_id="p", name="Olive", species="dog", owner_id="o", created_at=NOON, updated_at=NOON)],
        "health_events": [dict(event_id=f"e{i:03}", pet_id="p", event_date=d, event_type="visit", title=f"t{i}", created_at=NOON) for i, d in enumerate(days)],
        "medications": [dict(medication_id=f"m{i}", pet_id="p", name=f" Drug{i % 3} ", start_date=DAY + dt.timedelta(i % 3), is_active=True,
                             end_date=None if i % 2 else DAY + dt.timedelta(9), updated_at=NOON) for i in range(200)],
        "triage_sessions": [dict(session_id=f"s{i}", pet_id="p", created_at=NOON + dt.timedelta(i % 100 - 40), user_query="limping", retrieved_doc_ids=["k"]) for i in range(200)],
        "kb_articles": [dict(article_id="a", body="a limping dog", lang="en", source_name="x", title="t", fetched_at=NOON)],
        "vector_index": [dict(embedding_id="k", source_type="kb", source_id="a", vector=[1.0] * 64, model_version="v", updated_at=NOON)],
    }
    for name, own in rows.items():
        schema = RECORD_TABLES[name].schema if name in RECORD_TABLES else spark.createDataFrame([], INTAKE_DDL[name]).schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in own], schema.simpleString()[7:-1]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_outcomes_are_found_by_day(spark, root):
    out = history.run_triage_outcomes(spark, root)
    assert "Broadcast" not in plan_of(out) and most_rows(out) <= 400
    got = {r.session_id: r[1:] for r in out.collect()}
    assert got["s40"] == ("e000", "visit", 0) and got["s10"] == ("e000", "visit", 30) and got["s9"] == (None, None, None)
    assert got["s89"] == ("e049", "visit", 0) and got["s90"] == (None, None, None) and len(got) == 200


def test_context_is_found_by_day(spark, root):
    out = triage.run_triage_context(spark, root)
    assert "Broadcast" not in plan_of(out) and most_rows(out) <= 800
    got = {r.session_id: r for r in out.collect()}
    assert got["s41"].recent_events == ["2025-03-11 t1", "2025-03-11 t51", "2025-03-11 t101"] and got["s41"].medications == ["drug0", "drug1"]
    assert got["s39"].recent_events == [] == got["s39"].medications and got["s39"].kb_sources == ["a"] and len(got) == 200


def test_prescriptions_are_counted_by_day(spark, root):
    out = history.run_medications_at_event(spark, root)
    assert most_rows(out) <= 800              # 200 events with up to 200 prescriptions each
    got = {r.event_id: r for r in out.collect()}
    assert [got[e].active_count for e in ("e000", "e001", "e009", "e010")] == [67, 134, 200, 100] and len(got) == 200
    assert got["e001"].medication_names == ["drug0", "drug1"] and got["e049"].medication_names == ["drug0", "drug1", "drug2"]


def test_a_batch_broadcasts_no_passages(spark, root, tmp_path, monkeypatch):
    plans, write = {}, triage_batch.sinks.materialize

    def noted(df, label):
        plans[label] = plan_of(df)
        return write(df, label)

    monkeypatch.setattr(triage_batch.sinks, "materialize", noted)
    tables = [read_table(spark, root, n) for n in ("triage_sessions", "kb_articles", "pets", "health_events", "medications")]
    out = triage_batch.triage_batch(spark, *tables, str(tmp_path), model=lambda prompts: prompts.str[-13:])
    assert {r.gemini_response for r in out.collect()} == {"a limping dog"} and out.count() == 200
    assert {"triage-prompts", "triage-answers"} <= {k for k, v in plans.items() if "Broadcast" not in v}
