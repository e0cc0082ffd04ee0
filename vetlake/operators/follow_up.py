"""Jobs that follow records across tables: symptoms to diagnoses, uploads to
vectors, and records to the patient that they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions import patterns as P
from vetlake.functions.text import norm_key
from vetlake.operators.extract import DEFAULT_CONFIDENCE, strip_ws
from vetlake.operators.logs import symptom_terms
from vetlake.operators.vectors import current_vectors
from vetlake.plans.ingest import decode_messages
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table


def symptom_diagnoses(logs: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """How many pets with a symptom term got a diagnosis within ``days``.

    Entries and events meet by pet and period of ``days + 1`` days, each event
    in its own and the previous period, so the busiest pet's history is
    spread over many keys.
    """
    entries = symptom_terms(logs).select("pet_id", "log_date", "term").distinct()
    found = events.select("pet_id", "event_date", F.explode("diagnoses").alias("raw")).select(
        "pet_id", "event_date", norm_key("raw").alias("diagnosis")).where("diagnosis != ''").distinct()
    day = F.unix_date("event_date")
    period = F.floor(day / (days + 1))
    found = found.withColumn("period", F.explode(F.array(period, period - 1)))
    pairs = entries.withColumn("period", F.floor(F.unix_date("log_date") / (days + 1))).join(found, ["pet_id", "period"])
    pairs = pairs.where(F.datediff("event_date", "log_date").between(0, days)).select("pet_id", "term", "diagnosis").distinct()
    term_pets = entries.select("pet_id", "term").distinct().groupBy("term").agg(F.count("*").alias("term_pets"))
    return pairs.groupBy("term", "diagnosis").agg(F.count("*").alias("pets")).join(term_pets, "term").select(
        "term", "diagnosis", "pets", "term_pets", (F.col("pets") / F.col("term_pets")).alias("share"))


def reconcile_uploads(messages: DataFrame, assets: DataFrame, events: DataFrame, index: DataFrame) -> DataFrame:
    """Every announced or stored asset with the first stage that it is missing from."""
    announced = decode_messages(messages).where("reject_reason is null").groupBy("asset_id").agg(
        F.count("*").alias("deliveries"))
    stored = assets.select("asset_id", "asset_type", (F.coalesce("ocr_text", F.lit("")) != "").alias("has_text"),
                           F.lit(True).alias("stored"))
    # Rows without a source are left out before the shuffle; they would all meet in one task.
    produced = events.where("source_doc_id != ''").groupBy(F.col("source_doc_id").alias("asset_id")).agg(
        F.count("*").alias("events"))
    vectors = current_vectors(index.select("embedding_id", "updated_at", "model_version", "source_type", "source_id",
                                           F.lit(None).alias("vector")))
    vectors = vectors.where(F.col("source_type").isin("record", "photo")).select(
        F.col("source_id").alias("asset_id"), F.lit(True).alias("has_vector")).distinct()
    joined = announced.join(stored, "asset_id", "full").join(produced, "asset_id", "left").join(vectors, "asset_id", "left")
    joined = joined.fillna({"deliveries": 0, "stored": False, "events": 0, "has_vector": False})
    pdf = F.col("asset_type") == "pdf"
    gap = (F.when(~F.col("stored"), "not_stored").when(pdf & ~F.col("has_text"), "no_text")
           .when(pdf & (F.col("events") == 0), "no_event")
           .when(F.col("asset_type").isin("pdf", "photo") & ~F.col("has_vector"), "no_vector"))
    return joined.select("asset_id", "deliveries", "stored", "events", "has_vector", gap.alias("gap"))


def record_entities(assets: DataFrame) -> DataFrame:
    """Patient, visit date, diagnosis and medication named by each PDF record,
    with the confidence of the labelled-field extractor."""
    patterns = {"patient_name": (P.PATIENT, 1), "visit_date": (P.VISIT_DATE, 1), "diagnosis": (P.DIAGNOSIS, 1),
                "medication": (P.MEDICATION, P.MED_NAME_GROUP)}
    found = F.array(*[F.struct(F.lit(name).alias("entity"), strip_ws(F.regexp_extract("ocr_text", pattern, group)).alias("value"))
                      for name, (pattern, group) in patterns.items()])
    return assets.where("asset_type = 'pdf'").select("asset_id", "pet_id", F.inline(found)).where("value != ''").withColumn(
        "confidence", F.lit(DEFAULT_CONFIDENCE))


def misfiled_records(entities: DataFrame, pets: DataFrame) -> DataFrame:
    """Records whose patient is not the pet they are filed under, with the
    owner's pet of that name, if there is one."""
    records = entities.where("entity = 'patient_name'").select(
        "asset_id", "pet_id", F.col("value").alias("patient_name"), norm_key("value").alias("name_key"))
    filed = pets.select("pet_id", "owner_id", F.col("name").alias("filed_name"))
    wrong = records.join(filed, "pet_id", "left").where(
        F.col("filed_name").isNull() | (norm_key("filed_name") != F.col("name_key")))
    named = pets.groupBy("owner_id", norm_key("name").alias("name_key")).agg(F.min("pet_id").alias("suggested_pet_id"))
    return wrong.join(named, ["owner_id", "name_key"], "left").select(
        "asset_id", "pet_id", "patient_name", "filed_name", "suggested_pet_id")


def run_symptom_diagnoses(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return symptom_diagnoses(read_table(spark, root, "daily_logs"), read_table(spark, root, "health_events"), days)


def run_reconcile_uploads(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_uploads(*[read_table(spark, root, name) for name in (
        "trigger_messages", "media_assets", "health_events", "vector_index")])


def run_misfiled_records(spark: SparkSession, root: str) -> DataFrame:
    """Misfiled records; the entities of all records are saved in a fresh run folder."""
    path = scratch_dir(spark, "record-entities")
    sinks.write_table(record_entities(read_table(spark, root, "media_assets")), path)
    return misfiled_records(spark.read.parquet(path), read_table(spark, root, "pets"))


SYMPTOM_DIAGNOSES_SQL = r"""
WITH t AS (
  SELECT DISTINCT pet_id, log_date, lower(term) AS term
  FROM (SELECT pet_id, log_date, unnest(regexp_extract_all(value_text, '\p{L}+')) AS term
        FROM daily_logs WHERE lower(trim(log_type)) = 'symptom')
  WHERE length(term) >= 4
), d AS (
  SELECT DISTINCT pet_id, event_date, lower(trim(regexp_replace(raw, '\s+', ' ', 'g'))) AS diagnosis
  FROM (SELECT pet_id, event_date, unnest(diagnoses) AS raw FROM health_events) WHERE trim(raw) <> ''
), n AS (SELECT term, count(DISTINCT pet_id) AS term_pets FROM t GROUP BY term)
SELECT term, diagnosis, count(DISTINCT pet_id) AS pets, any_value(term_pets) AS term_pets,
       count(DISTINCT pet_id) / any_value(term_pets) AS share
FROM t JOIN d USING (pet_id) JOIN n USING (term)
WHERE event_date BETWEEN log_date AND log_date + INTERVAL 30 DAY
GROUP BY term, diagnosis
"""

MISFILED_RECORDS_SQL = r"""
WITH p AS (SELECT *, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS k FROM pets), r AS (
  SELECT asset_id, pet_id, trim(regexp_extract(ocr_text, 'Patient:[ \t]*([^.,(\r\n]+)', 1)) AS patient_name
  FROM media_assets WHERE asset_type = 'pdf'
), w AS (
  SELECT r.*, p.name AS filed_name, p.owner_id, lower(regexp_replace(patient_name, '\s+', ' ', 'g')) AS k
  FROM r LEFT JOIN p USING (pet_id) WHERE patient_name <> ''
)
SELECT asset_id, pet_id, patient_name, filed_name,
       (SELECT min(p.pet_id) FROM p WHERE p.owner_id = w.owner_id AND p.k = w.k) AS suggested_pet_id
FROM w WHERE filed_name IS NULL OR k <> lower(trim(regexp_replace(filed_name, '\s+', ' ', 'g')))
"""
