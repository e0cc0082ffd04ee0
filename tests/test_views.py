"""The two record views on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from vetlake.operators import views


def test_health_timeline_order_and_bounds(spark):
    pets = spark.createDataFrame([("p1", "Rex")], "pet_id string, name string")
    events = spark.createDataFrame(
        [("p1", dt.date(2023, 2, 27), "vet_visit", "a", None, None, None),
         ("p1", dt.date(2023, 2, 28), "vet_visit", "b", None, None, None),
         ("p1", dt.date(2030, 1, 1), "lab", "c", None, None, None),
         ("p9", dt.date(2024, 1, 1), "lab", "orphan", None, None, None)],
        "pet_id string, event_date date, event_type string, title string, "
        "provider_name string, diagnoses array<string>, procedures array<string>")
    out = views.health_timeline(events, pets, F.to_date(F.lit("2024-02-29"))).collect()
    assert [r.title for r in out] == ["c", "b"]


def test_active_medications_flag_only(spark):
    pets = spark.createDataFrame([("p1", "Rex", "dog")], "pet_id string, name string, species string")
    meds = spark.createDataFrame(
        [("p1", "A", True, dt.date(2020, 1, 1), dt.date(2020, 2, 1)),
         ("p1", "B", False, dt.date(2020, 1, 1), None),
         ("p2", "C", True, dt.date(2020, 1, 1), None)],
        "pet_id string, name string, is_active boolean, start_date date, end_date date"
    ).withColumn("dosage", F.lit(None).cast("string")).withColumn(
        "frequency", F.lit(None).cast("string")).withColumn("indication", F.lit(None).cast("string"))
    out = views.active_medications(meds, pets).collect()
    assert [r.medication for r in out] == ["A"]
