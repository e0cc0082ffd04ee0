"""Small hand-made tables for rules that generated data rarely touches."""

import datetime as dt
import os

from vetlake.operators import activity, history, triage


def test_lab_panels(spark):
    panels = ['{"x": 1} z', '{"a": 1, "a": "q"}', '{"x":', "[1]", "null", None, "", "{}", ' {"k": {"m": [1, 2]}} ', '{"x": 1}, {"y": 2}', "5"]
    events = spark.createDataFrame([(str(i), "p", None, x) for i, x in enumerate(panels)],
                                   "event_id string, pet_id string, event_date date, lab_results string")
    got = {(r.event_id, r.test, r.value_numeric, r.value_text) for r in activity.lab_result_values(events).collect()}
    assert got == {("1", "a", 1.0, None), ("1", "a", None, "q"), ("8", "k", None, '{"m":[1,2]}')}


def test_a_course_can_end_on_the_last_date(spark):
    day = dt.date
    rows = [("p", "A ", "1", day(2024, 1, 1), day(9999, 12, 31)), ("p", "a", "2", day(2024, 5, 1), day(2024, 5, 2)),
            ("p", "b", "3", day(2024, 1, 1), day(2024, 1, 5)), ("p", "b", "4", day(2024, 1, 6), None), ("p", "b", "5", day(2030, 1, 1), day(2030, 1, 2)),
            ("p", "c", "6", day(2024, 2, 2), day(2024, 2, 1))]
    meds = spark.createDataFrame(rows, "pet_id string, name string, medication_id string, start_date date, end_date date")
    got = {(r.drug, r.course_start, r.course_end, r.prescriptions) for r in history.medication_courses(meds).collect()}
    assert got == {("a", day(2024, 1, 1), day(9999, 12, 31), 2), ("b", day(2024, 1, 1), None, 3)}


def test_answers_between_line_breaks(spark):
    # Model answers made up for the test.
    rows = [("fenced", '\n```json\n{"urgency_level": "Urgent"}\n```\n'), ("blank", "\n"), ("plain", '\t{"urgency_level": "routine"}\n')]
    got = {r.session_id: (r.urgency_level, r.reject_reason)
           for r in triage.triage_responses(spark.createDataFrame(rows, "session_id string, gemini_response string")).collect()}
    assert got == {"fenced": ("urgent", None), "blank": (None, "no_response"), "plain": ("routine", None)}
