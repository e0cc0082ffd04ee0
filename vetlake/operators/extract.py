"""Structured events and medications from stored vet-record text.

The default extractor reads labelled fields ("Visit date:", "Diagnosis:",
"Treatment:") with regular expressions; every step is a column expression on
the asset's own row, so extraction is a narrow map over ``media_assets`` with
no shuffle.  Ids of written rows are hashes of the asset id, so a rerun over
the same input produces the same ids and keyed sinks write nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions import patterns as P
from vetlake.functions.dates import as_of_date
from vetlake.schemas import HEALTH_EVENTS, MEDICATIONS
from vetlake.session import scratch_dir, shared_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

# Confidence recorded for rule-extracted events.
DEFAULT_CONFIDENCE = 0.95


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _first_group(text: Column, pattern: str, group: int) -> Column:
    """Group of the first match, NULL when there is no match or the group
    did not take part."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _code_map(codes: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])


def title_of(diagnosis: Column, has_medication: Column) -> Column:
    """Diagnosis without a leading severity word, first letter upper-cased,
    plus ' treatment' when a medication was found; 'Vet visit' otherwise."""
    core = F.regexp_replace(diagnosis, P.SEVERITY_PREFIX, "")
    cap = F.concat(F.upper(F.substring(core, 1, 1)), F.substring(core, 2, 1 << 30))
    return F.when(diagnosis.isNull(), F.lit("Vet visit")).otherwise(
        F.concat(cap, F.when(has_medication, F.lit(" treatment")).otherwise(F.lit(""))))


def labelled_fields(text: Column) -> dict[str, Column]:
    """The labelled fields of a record text; NULL where absent or no real date."""
    diag_matches = F.regexp_extract_all(text, F.lit(P.DIAGNOSIS), 1)
    route_code = _first_group(text, P.MEDICATION, P.MED_ROUTE_GROUP)
    freq_code = _first_group(text, P.MEDICATION, P.MED_FREQ_GROUP)
    return {
        "event_date": F.try_to_date(F.regexp_extract(text, P.VISIT_DATE, 1), "yyyy-MM-dd"),
        "diagnosis": F.when(F.size(diag_matches) > 0, strip_ws(diag_matches[0])),
        "med_name": _first_group(text, P.MEDICATION, P.MED_NAME_GROUP),
        "dosage": _first_group(text, P.MEDICATION, P.MED_DOSE_GROUP),
        "frequency": F.try_element_at(_code_map(P.FREQUENCY_CODES), freq_code),
        "route": F.try_element_at(_code_map(P.ROUTE_CODES), route_code),
        "duration_days": _first_group(text, P.MEDICATION, P.MED_DAYS_GROUP).try_cast("int"),
    }


def extract_events(assets: DataFrame, keep_text: bool = False) -> DataFrame:
    """One vet-visit event per PDF record whose first visit date is real.

    ``keep_text`` carries the record text along for writing event rows."""
    docs = assets.where((F.col("asset_type") == "pdf") & F.col("ocr_text").isNotNull()
                        & (F.col("ocr_text") != "")).select("asset_id", "pet_id", "ocr_text")
    fields = [c.alias(name) for name, c in labelled_fields(F.col("ocr_text")).items()]
    out = docs.select("*", F.lit("vet_visit").alias("event_type"), *fields).where(F.col("event_date").isNotNull())
    return out.select(
        "asset_id", "pet_id", "event_date", "event_type",
        title_of(F.col("diagnosis"), F.col("med_name").isNotNull()).alias("title"),
        F.when(F.col("diagnosis").isNotNull(), F.array("diagnosis"))
         .otherwise(F.array().cast("array<string>")).alias("diagnoses"),
        "med_name", "dosage", "frequency", "route", "duration_days",
        *(["ocr_text"] if keep_text else []))


def medications_from_events(extracted: DataFrame, as_of: Column) -> DataFrame:
    """The first medication of each extracted event as a prescription row."""
    m = extracted.where(F.col("med_name").isNotNull())
    end = F.when(F.col("duration_days").isNotNull(),
                 F.date_add(F.col("event_date"), F.col("duration_days") - 1))
    m = m.select("asset_id", "pet_id", *[c for c in m.columns if c == "number"], F.col("med_name").alias("name"), "dosage",
                 "frequency", "route", F.col("event_date").alias("start_date"),
                 end.alias("end_date"))
    active = (F.col("start_date") <= as_of) & (F.col("end_date").isNull()
                                               | (F.col("end_date") >= as_of))
    return m.withColumn("is_active", active)


def event_id_for(asset_id: Column) -> Column:
    return F.concat(F.lit("evt_"), F.substring(F.sha2(F.concat(asset_id, F.lit("|event")), 256), 1, 32))


def medication_id_for(asset_id: Column, number: Column) -> Column:
    """Id of a record's medication by its place in the record, from 0."""
    return F.concat(F.lit("med_"), F.substring(F.sha2(F.concat(asset_id, F.lit("|med|"), number.cast("string")), 256), 1, 32))


def event_rows(extracted: DataFrame, now: Column | None = None) -> DataFrame:
    """Extracted events (with their ``ocr_text``) as ``health_events`` rows
    with lineage to the asset; the record text becomes the description.
    Provider, procedures, vaccines and notes are taken over where given."""
    now = now if now is not None else F.current_timestamp()
    e = extracted
    empty = F.array().cast("array<string>")

    def given(name: str, default: Column) -> Column:
        return (F.coalesce(name, default) if name in e.columns else default).alias(name)

    return e.select(
        event_id_for(F.col("asset_id")).alias("event_id"), "pet_id", "event_date",
        "event_type", "title", F.col("ocr_text").alias("description"),
        given("provider_name", F.lit(None).cast("string")),
        F.coalesce("diagnoses", empty).alias("diagnoses"),
        given("procedures", empty), given("vaccines", empty),
        F.lit(None).cast("string").alias("lab_results"), given("notes", F.lit("")),
        F.col("asset_id").alias("source_doc_id"),
        F.lit(DEFAULT_CONFIDENCE).alias("extraction_confidence"),
        now.alias("created_at")).select(*HEALTH_EVENTS.columns)


def medication_rows(meds: DataFrame, now: Column | None = None) -> DataFrame:
    """Extracted prescriptions as ``medications`` rows."""
    now = now if now is not None else F.current_timestamp()
    return meds.select(
        medication_id_for(F.col("asset_id"), F.col("number") if "number" in meds.columns else F.lit(0))
        .alias("medication_id"), "pet_id", "name",
        "dosage", "frequency", "route", "start_date", "end_date",
        F.lit(None).cast("string").alias("prescribing_vet"),
        F.lit(None).cast("string").alias("indication"),
        F.lit(None).cast("string").alias("notes"), "is_active",
        now.alias("created_at"), now.alias("updated_at")).select(*MEDICATIONS.columns)


def missing_event_candidates(extracted: DataFrame, events: DataFrame) -> DataFrame:
    """Extracted events whose asset no stored event points at."""
    linked = events.select(F.col("source_doc_id").alias("asset_id")).where(
        F.col("asset_id").isNotNull() & (F.col("asset_id") != ""))
    return extracted.join(linked, "asset_id", "left_anti")


def backfill_missing_events(spark: SparkSession, assets: DataFrame, events: DataFrame,
                            events_path: str, medications_path: str,
                            as_of: Column | None = None) -> DataFrame:
    """Append events (and their medications) for PDF records that never
    produced one.  ``events`` is the current events table; new rows go to
    ``events_path``, which a later run must include in ``events``.
    Returns the appended candidates (asset_id, pet_id, event_date, title,
    event_id), materialised before the write."""
    as_of = as_of if as_of is not None else F.current_date()
    extracted = extract_events(assets, keep_text=True)
    shared_dir(spark)
    todo = missing_event_candidates(extracted, events).checkpoint(eager=True)
    sinks.append_new(spark, event_rows(todo), events_path, "event_id",
                     HEALTH_EVENTS.partition_column, HEALTH_EVENTS.cluster)
    sinks.append_new(spark, medication_rows(medications_from_events(todo, as_of)),
                     medications_path, "medication_id", MEDICATIONS.partition_column,
                     MEDICATIONS.cluster)
    return todo.select("asset_id", "pet_id", "event_date", "title",
                       event_id_for(F.col("asset_id")).alias("event_id"))


def run_extract_events(spark: SparkSession, root: str) -> DataFrame:
    return extract_events(read_table(spark, root, "media_assets"))


def run_extract_medications(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Extracted prescriptions, also appended to a medications table in a
    fresh run folder by a stable id."""
    meds = medications_from_events(extract_events(read_table(spark, root, "media_assets")),
                                   as_of_date(spark, as_of))
    out = scratch_dir(spark, "extract_medications")
    sinks.append_new(spark, medication_rows(meds), out + "/medications", "medication_id",
                     MEDICATIONS.partition_column, MEDICATIONS.cluster)
    return meds.select("asset_id", "pet_id", "name", "dosage", "frequency", "route",
                       "start_date", "end_date", "is_active")


def run_backfill_missing_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Backfill against the given events table; appended rows go to a fresh
    run folder, which a second run reads together with the given table."""
    out = scratch_dir(spark, "backfill")
    return backfill_missing_events(
        spark, read_table(spark, root, "media_assets"), read_table(spark, root, "health_events"),
        out + "/health_events", out + "/medications", as_of_date(spark, as_of))


EXTRACT_EVENTS_SQL = r"""
WITH d AS (
  SELECT asset_id, pet_id, ocr_text AS t,
         try_strptime(regexp_extract(ocr_text, 'Visit(?: date)?:\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS vd,
         regexp_extract_all(ocr_text, 'Diagnosis:\s*([^.\n]+)', 1) AS dx,
         regexp_extract(ocr_text, '(Treatment|Medication):\s*([A-Za-z-]+) ([0-9.]+ ?(mg|mcg|ml|g))( (PO|TOP|SC|IM|IV))?( (SID|BID|TID|QID))?( x ([0-9]+) days?)?',
                        ['l', 'name', 'dose', 'u', 'r0', 'route', 'f0', 'freq', 'd0', 'days']) AS m
  FROM media_assets WHERE asset_type = 'pdf' AND ocr_text IS NOT NULL AND ocr_text <> ''
), e AS (
  SELECT asset_id, pet_id, CAST(vd AS DATE) AS event_date,
         CASE WHEN len(dx) > 0 THEN trim(dx[1]) END AS diagnosis,
         nullif(m.name, '') AS med_name, nullif(m.dose, '') AS dosage,
         CASE m.freq WHEN 'SID' THEN 'once daily' WHEN 'BID' THEN 'twice daily'
                     WHEN 'TID' THEN 'three times daily' WHEN 'QID' THEN 'four times daily' END AS frequency,
         CASE m.route WHEN 'PO' THEN 'oral' WHEN 'TOP' THEN 'topical'
                      WHEN 'SC' THEN 'injection' WHEN 'IM' THEN 'injection' WHEN 'IV' THEN 'injection' END AS route,
         TRY_CAST(nullif(m.days, '') AS INTEGER) AS duration_days
  FROM d WHERE vd IS NOT NULL
)
SELECT asset_id, pet_id, event_date, 'vet_visit' AS event_type,
       CASE WHEN diagnosis IS NULL THEN 'Vet visit'
            ELSE upper(substr(regexp_replace(diagnosis, '^(?i:mild|moderate|severe) ', ''), 1, 1))
                 || substr(regexp_replace(diagnosis, '^(?i:mild|moderate|severe) ', ''), 2)
                 || CASE WHEN med_name IS NOT NULL THEN ' treatment' ELSE '' END END AS title,
       CASE WHEN diagnosis IS NULL THEN []::VARCHAR[] ELSE [diagnosis] END AS diagnoses,
       med_name, dosage, frequency, route, duration_days
FROM e
"""
