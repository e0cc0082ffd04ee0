"""Each exact job against its reference SQL on the sf0.01 and odd tables."""

import pytest

from helpers import assert_same_rows, duck_for
from vetlake.operators import activity, extract, history, logs, pii

CASES = [
    ("diagnosis_frequency", activity.run_diagnosis_frequency, activity.DIAGNOSIS_FREQUENCY_SQL),
    ("provider_activity", activity.run_provider_activity, activity.PROVIDER_ACTIVITY_SQL),
    ("event_volume_monthly", activity.run_event_volume_monthly, activity.EVENT_VOLUME_MONTHLY_SQL),
    ("upload_volume_daily", activity.run_upload_volume_daily, activity.UPLOAD_VOLUME_DAILY_SQL),
    ("vaccine_history", activity.run_vaccine_history, activity.VACCINE_HISTORY_SQL),
    ("lab_result_values", activity.run_lab_result_values, activity.LAB_RESULT_VALUES_SQL),
    ("daily_log_rollup", logs.run_daily_log_rollup, logs.DAILY_LOG_ROLLUP_SQL),
    ("late_arrivals", logs.run_late_arrivals, logs.LATE_ARRIVALS_SQL),
    ("weight_trend", logs.run_weight_trend, logs.WEIGHT_TREND_SQL),
    ("refresh_pet_weights", lambda s, r: logs.refresh_pet_weights(
        *[__import__("vetlake.sources.tables", fromlist=["x"]).read_table(s, r, n)
          for n in ("pets", "daily_logs")]), logs.REFRESH_PET_WEIGHTS_SQL),
    ("extract_events", extract.run_extract_events, extract.EXTRACT_EVENTS_SQL),
    ("pii_findings", pii.run_pii_findings, pii.PII_FINDINGS_SQL),
    ("pii_exposure_summary", pii.run_pii_exposure_summary, pii.PII_EXPOSURE_SUMMARY_SQL),
    ("full_timeline", history.run_full_timeline, history.FULL_TIMELINE_SQL),
    ("event_sources", history.run_event_sources, history.EVENT_SOURCES_SQL),
    ("medications_at_event", history.run_medications_at_event, history.MEDICATIONS_AT_EVENT_SQL),
    ("medication_courses", history.run_medication_courses, history.MEDICATION_COURSES_SQL),
    ("dedupe_health_events", history.run_dedupe_health_events, history.DEDUPE_HEALTH_EVENTS_SQL),
    ("triage_outcomes", history.run_triage_outcomes, history.TRIAGE_OUTCOMES_SQL),
    ("frequent_symptom_terms", logs.run_frequent_symptom_terms, logs.FREQUENT_SYMPTOM_TERMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, run, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(run(spark, root), duck_for(root), sql)
