"""Triage jobs against reference SQL, plain-Python models and tolerances."""

import calendar
import datetime as dt
import math

import numpy as np

from helpers import assert_same_rows, duck_for
from vetlake.operators import logs, triage
from vetlake.sources.tables import read_table


def test_parse_answers(spark):
    # Model answers below are made up for the test.
    rows = [
        ("s1", '```json\n{"urgency_level": " Urgent ", "likely_causes": ["a", 1, "b"], '
               '"recommended_action": "See a vet"}\n```'),
        ("s2", "The dog seems fine."),
        ("s3", "{}"),
        ("s4", '{"urgency_level": "soonish"}'),
        ("s5", None),
        ("s6", '{"urgency_level": 3}'),
        ("s7", '{"urgency_level": "routine", "likely_causes": "x"}'),
        ("s8", "   "),
    ]
    df = spark.createDataFrame(rows, "session_id string, gemini_response string")
    got = {r.session_id: r for r in triage.triage_responses(df).collect()}
    assert got["s1"].urgency_level == "urgent" and got["s1"].parsed_causes == ["a", "b"]
    assert got["s1"].recommended_action == "See a vet" and got["s1"].reject_reason is None
    assert got["s2"].reject_reason == "not_json"
    assert got["s3"].reject_reason == "missing_field"
    assert got["s4"].reject_reason == "bad_urgency" and got["s4"].urgency_level is None
    assert got["s5"].reject_reason == "no_response"
    assert got["s6"].reject_reason == "missing_field"
    assert got["s7"].parsed_causes == [] and got["s7"].recommended_action is None
    assert got["s8"].reject_reason == "no_response"


def test_audit_stats_match_sql(spark, sf01):
    assert_same_rows(triage.run_triage_audit_stats(spark, sf01), duck_for(sf01),
                     triage.TRIAGE_AUDIT_STATS_SQL)


def _within_rank(values, got, q):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= tol for r in ranks)


def test_latency_quantiles_within_tolerance(spark, sf01):
    sessions = read_table(spark, sf01, "triage_sessions")
    groups = {}
    for r in sessions.where("latency_ms is not null").collect():
        groups.setdefault(r.model_version, []).append(r.latency_ms)
    out = triage.triage_latency_quantiles(sessions).collect()
    assert {r.model_version for r in out} == set(groups)
    for r in out:
        vals = groups[r.model_version]
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, v, q)


def test_log_quantiles_and_active_pets_within_tolerance(spark, odd):
    d = read_table(spark, odd, "daily_logs")
    rows = {r.log_id: r for r in d.collect()}.values()
    groups = {}
    for r in rows:
        if r.value_numeric is None:
            continue
        key = (r.log_type.strip().lower(), r.unit.strip().lower() if r.unit is not None else None)
        groups.setdefault(key, []).append(r.value_numeric)
    for r in logs.log_value_quantiles(d).collect():
        vals = groups[(r.log_type, r.unit)]
        assert r.values == len(vals)
        assert _within_rank(vals, r.p50, 0.5) and _within_rank(vals, r.p90, 0.9)
    exact = {}
    for r in rows:
        exact.setdefault(r.log_date, set()).add(r.pet_id)
    for r in logs.approx_active_pets(d).collect():
        n = len(exact[r.log_date])
        if n <= 10:
            assert r.active_pets == n
        else:
            assert abs(r.active_pets - n) <= 0.05 * n


def _minus_months(d):
    y, m = d.year - 1, d.month
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def test_urgency_classifier_beats_majority(spark, sf01):
    sessions = read_table(spark, sf01, "triage_sessions")
    pred = {r.session_id: r.predicted_urgency for r in triage.urgency_classifier(sessions).collect()}
    rows = sessions.collect()
    assert set(pred) == {r.session_id for r in rows}
    held = [r for r in rows if r.urgency_level is not None and r.session_id[-1] in "08"]
    labels = [r.urgency_level.strip().lower() for r in held]
    acc = np.mean([pred[r.session_id] == lab for r, lab in zip(held, labels)])
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    assert acc >= 0.6 and acc >= majority + 0.15, (acc, majority)
