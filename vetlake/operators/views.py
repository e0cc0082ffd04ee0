"""The two record views: active medications and the recent health timeline.

Both are inner equi-joins on ``pet_id``.  Neither forces a broadcast of
``pets`` (it grows with the data); adaptive execution picks broadcast or
sort-merge at run time from the measured size.  Filters are applied before
the join so they reach the Parquet scan (``is_active`` and the timeline's
``event_date`` bound become pushed filters / partition filters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.dates import as_of_date, twelve_months_before
from vetlake.sources.tables import read_table


def active_medications(medications: DataFrame, pets: DataFrame) -> DataFrame:
    """Every medication flagged active, with its pet's name and species.

    Only the flag decides: a flagged row with a past end date stays, an
    unflagged open one does not.  Medications of unknown pets drop.
    """
    meds = medications.where(F.col("is_active")).select(
        "pet_id", F.col("name").alias("medication"), "dosage", "frequency",
        "start_date", "indication")
    owners = pets.select("pet_id", F.col("name").alias("pet_name"), "species")
    return meds.join(owners, "pet_id", "inner").select(
        "pet_name", "species", "medication", "dosage", "frequency",
        "start_date", "indication")


def health_timeline(events: DataFrame, pets: DataFrame, as_of: Column,
                    pet_id: str | None = None) -> DataFrame:
    """Events from twelve calendar months before ``as_of`` onwards (no upper
    bound, so future-dated events appear), with the pet's name, newest first."""
    recent = events.where(F.col("event_date") >= twelve_months_before(as_of))
    owners = pets
    if pet_id is not None:
        recent = recent.where(F.col("pet_id") == pet_id)
        owners = owners.where(F.col("pet_id") == pet_id)
    joined = recent.select(
        "pet_id", "event_date", "event_type", "title", "provider_name",
        "diagnoses", "procedures").join(
        owners.select("pet_id", F.col("name").alias("pet_name")), "pet_id", "inner")
    return joined.orderBy(F.col("event_date").desc()).select(
        "pet_name", "event_date", "event_type", "title", "provider_name",
        "diagnoses", "procedures")


def run_active_medications(spark: SparkSession, root: str) -> DataFrame:
    return active_medications(read_table(spark, root, "medications"),
                              read_table(spark, root, "pets"))


def run_health_timeline(spark: SparkSession, root: str, as_of=None,
                        pet_id: str | None = None) -> DataFrame:
    return health_timeline(read_table(spark, root, "health_events"),
                           read_table(spark, root, "pets"),
                           as_of_date(spark, as_of), pet_id)
