"""Data-quality jobs: rule violations across the record tables, text
recognition quality, knowledge-base copies and the per-pet profile.

Each table's rules are counted in one aggregation over that table (with
left joins for membership rules), then unpivoted, so every table is scanned
once per report.  Long texts are never shuffled: copies are grouped by a
digest of their normalised text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.dates import as_of_date
from vetlake.functions.json import is_json_object
from vetlake.functions.text import collapse_spaces, norm_lower
from vetlake.operators.logs import usable_weights
from vetlake.schemas import ENUMS, RECORD_TABLES
from vetlake.sources.tables import read_table

CHILD_TABLES = ("health_events", "medications", "media_assets", "daily_logs", "triage_sessions")


def _member_flag(df: DataFrame, col: str, ref: DataFrame, ref_col: str, flag: str) -> DataFrame:
    """``df`` plus a boolean ``flag``: whether ``col`` appears in ``ref``."""
    keys = ref.select(F.col(ref_col).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(keys, df[col] == keys["_k"], "left").drop("_k").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def _unpivot(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return counts.selectExpr(f"'{table}' AS table_name",
                             f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def quality_report(tables: dict[str, DataFrame], as_of: Column) -> DataFrame:
    pets = tables["pets"]
    parts = []
    for name, spec in RECORD_TABLES.items():
        df = tables[name]
        aggs = [(F.count("*") - F.count_distinct(spec.key)).alias("duplicate_key")]
        rules = ["duplicate_key"]
        if name in CHILD_TABLES:
            df = _member_flag(df, "pet_id", pets, "pet_id", "_known_pet")
            aggs.append(F.count_if(~F.col("_known_pet")).alias("orphan_pet"))
            rules.append("orphan_pet")
        for (t, c), allowed in ENUMS.items():
            if t == name:
                aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)).alias("bad_enum"))
                rules.append("bad_enum")
        if name == "medications":
            aggs.append(F.count_if((F.col("is_active") & (F.col("end_date") < as_of))
                                   | (~F.col("is_active") & F.col("end_date").isNull())).alias("flag_conflict"))
            aggs.append(F.count_if(F.col("end_date") < F.col("start_date")).alias("end_before_start"))
            rules += ["flag_conflict", "end_before_start"]
        if name == "health_events":
            df = _member_flag(df, "source_doc_id", tables["media_assets"], "asset_id", "_has_src")
            aggs.append(F.count_if(F.col("source_doc_id").isNotNull() & (F.col("source_doc_id") != "")
                                   & ~F.col("_has_src")).alias("broken_source"))
            aggs.append(F.count_if(F.col("lab_results").isNotNull()
                                   & ~is_json_object(F.col("lab_results"))).alias("bad_lab_json"))
            rules += ["broken_source", "bad_lab_json"]
        if name == "media_assets":
            df = _member_flag(df, "embedding_id", tables["vector_index"], "embedding_id", "_has_vec")
            aggs.append(F.count_if(F.col("embedding_id").isNotNull() & ~F.col("_has_vec"))
                        .alias("missing_vector"))
            rules.append("missing_vector")
        parts.append(_unpivot(name, df.agg(*aggs), rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ocr_quality(pages: DataFrame) -> DataFrame:
    """Per recognised document: current pages (latest row per page number),
    empty pages, confidence and superseded rows."""
    latest = F.max(F.struct("processed_at", "text", "confidence"))
    per_page = pages.groupBy("gcs_uri", "page_no").agg(latest.alias("p"), F.count("*").alias("rows"))
    empty = ~F.col("p.text").rlike(r"[\p{L}\p{N}]")
    return per_page.groupBy("gcs_uri").agg(
        F.count("*").alias("pages"),
        F.count_if(empty).alias("empty_pages"),
        F.avg("p.confidence").alias("avg_confidence"),
        F.min("p.confidence").alias("min_confidence"),
        (F.sum("rows") - F.count("*")).alias("superseded"))


def dedupe_kb_articles(articles: DataFrame) -> DataFrame:
    """Articles whose normalised body repeats another's; the smallest id of
    each group is kept.  Groups are formed on a digest of the body."""
    key = collapse_spaces(F.col("body"))
    a = articles.select("article_id", F.when(key != "", F.sha2(key, 256)).alias("h")).where(
        F.col("h").isNotNull())
    groups = a.groupBy("h").agg(F.min("article_id").alias("kept_article_id"),
                                F.count("*").alias("n")).where(F.col("n") >= 2)
    return a.join(groups, "h").where(F.col("article_id") != F.col("kept_article_id")).select(
        "article_id", "kept_article_id")


def pet_summary(pets: DataFrame, events: DataFrame, medications: DataFrame, logs: DataFrame,
                as_of: Column) -> DataFrame:
    """One profile row per registered pet as of a date."""
    ev = events.where(F.col("event_date") <= as_of).groupBy("pet_id").agg(
        F.count("*").alias("events"),
        F.max(F.when(norm_lower("event_type") == "vet_visit", F.col("event_date"))).alias("last_visit_date"))
    meds = medications.where(F.col("is_active")).groupBy("pet_id").agg(
        F.count("*").alias("active_medications"))
    w = usable_weights(logs.where(F.col("log_date") <= as_of).select(
        "log_id", "pet_id", "log_date", "log_type", "unit", "value_numeric", "created_at"))
    wt = w.groupBy("pet_id").agg(F.max(F.struct("log_date", "created_at", "log_id", "kg")).alias("l"))
    out = (pets.select("pet_id", "name", norm_lower("species").alias("species"), "weight_kg")
           .join(ev, "pet_id", "left").join(meds, "pet_id", "left").join(wt, "pet_id", "left"))
    return out.select("pet_id", "name", "species",
                      F.coalesce("events", F.lit(0)).cast("long").alias("events"), "last_visit_date",
                      F.coalesce("active_medications", F.lit(0)).cast("long").alias("active_medications"),
                      F.coalesce(F.col("l.kg"), F.col("weight_kg")).alias("latest_weight_kg"))


def run_quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    names = list(RECORD_TABLES) + ["vector_index"]
    return quality_report({n: read_table(spark, root, n) for n in names}, as_of_date(spark, as_of))


def run_ocr_quality(spark: SparkSession, root: str) -> DataFrame:
    return ocr_quality(read_table(spark, root, "ocr_pages"))


def run_dedupe_kb_articles(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_kb_articles(read_table(spark, root, "kb_articles"))


def run_pet_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return pet_summary(*[read_table(spark, root, n) for n in
                         ("pets", "health_events", "medications", "daily_logs")],
                       as_of_date(spark, as_of))


OCR_QUALITY_SQL = r"""
WITH cur AS (
  SELECT gcs_uri, page_no, count(*) AS rows,
         arg_max(text, (processed_at, text, confidence)) AS text,
         arg_max_null(confidence, (processed_at, text, confidence)) AS confidence
  FROM ocr_pages GROUP BY gcs_uri, page_no
)
SELECT gcs_uri, count(*) AS pages,
       count(*) FILTER (WHERE NOT regexp_matches(text, '[\p{L}\p{N}]')) AS empty_pages,
       avg(confidence) AS avg_confidence, min(confidence) AS min_confidence,
       sum(rows) - count(*) AS superseded
FROM cur GROUP BY gcs_uri
"""

PET_SUMMARY_SQL = """
WITH ev AS (
  SELECT pet_id, count(*) AS events,
         max(event_date) FILTER (WHERE lower(trim(event_type)) = 'vet_visit') AS last_visit_date
  FROM health_events WHERE event_date <= CURRENT_DATE GROUP BY pet_id
), m AS (
  SELECT pet_id, count(*) AS active_medications FROM medications WHERE is_active GROUP BY pet_id
), w AS (
  SELECT pet_id, arg_max(kg, (log_date, created_at, log_id)) AS kg FROM (
    SELECT pet_id, log_date, created_at, log_id,
           CASE lower(trim(unit)) WHEN 'kg' THEN value_numeric
                                  WHEN 'g' THEN value_numeric / 1000.0 END AS kg
    FROM daily_logs
    WHERE lower(trim(log_type)) = 'weight' AND value_numeric > 0 AND log_date <= CURRENT_DATE)
  WHERE kg IS NOT NULL GROUP BY pet_id
)
SELECT p.pet_id, p.name, lower(trim(p.species)) AS species, coalesce(ev.events, 0) AS events,
       ev.last_visit_date, coalesce(m.active_medications, 0) AS active_medications,
       coalesce(w.kg, p.weight_kg) AS latest_weight_kg
FROM pets p LEFT JOIN ev USING (pet_id) LEFT JOIN m USING (pet_id) LEFT JOIN w USING (pet_id)
"""

DEDUPE_KB_ARTICLES_SQL = r"""
WITH k AS (
  SELECT article_id, trim(regexp_replace(body, '\s+', ' ', 'g')) AS key FROM kb_articles
), g AS (
  SELECT key, min(article_id) AS kept_article_id FROM k WHERE key <> ''
  GROUP BY key HAVING count(*) >= 2
)
SELECT k.article_id, g.kept_article_id FROM k JOIN g USING (key)
WHERE k.article_id <> g.kept_article_id
"""

QUALITY_REPORT_SQL = """
WITH known AS (SELECT DISTINCT pet_id FROM pets)
SELECT 'pets' AS table_name, 'duplicate_key' AS rule, count(*) - count(DISTINCT pet_id) AS violations FROM pets
UNION ALL SELECT 'pets', 'bad_enum', count(*) FILTER (WHERE sex NOT IN ('male', 'female', 'unknown')) FROM pets
UNION ALL SELECT 'health_events', 'duplicate_key', count(*) - count(DISTINCT event_id) FROM health_events
UNION ALL SELECT 'health_events', 'orphan_pet', count(*) FILTER (WHERE pet_id NOT IN (SELECT pet_id FROM known)) FROM health_events
UNION ALL SELECT 'health_events', 'bad_enum', count(*) FILTER (WHERE event_type NOT IN ('vet_visit', 'vaccine', 'lab', 'procedure', 'diagnosis')) FROM health_events
UNION ALL SELECT 'health_events', 'broken_source', count(*) FILTER (WHERE source_doc_id <> '' AND source_doc_id NOT IN (SELECT asset_id FROM media_assets)) FROM health_events
UNION ALL SELECT 'health_events', 'bad_lab_json', count(*) FILTER (WHERE lab_results IS NOT NULL AND coalesce(CASE WHEN json_valid(lab_results) THEN json_type(lab_results) END, '') <> 'OBJECT') FROM health_events
UNION ALL SELECT 'medications', 'duplicate_key', count(*) - count(DISTINCT medication_id) FROM medications
UNION ALL SELECT 'medications', 'orphan_pet', count(*) FILTER (WHERE pet_id NOT IN (SELECT pet_id FROM known)) FROM medications
UNION ALL SELECT 'medications', 'bad_enum', count(*) FILTER (WHERE route NOT IN ('oral', 'topical', 'injection', 'other')) FROM medications
UNION ALL SELECT 'medications', 'flag_conflict', count(*) FILTER (WHERE (is_active AND end_date < CURRENT_DATE) OR (NOT is_active AND end_date IS NULL)) FROM medications
UNION ALL SELECT 'medications', 'end_before_start', count(*) FILTER (WHERE end_date < start_date) FROM medications
UNION ALL SELECT 'media_assets', 'duplicate_key', count(*) - count(DISTINCT asset_id) FROM media_assets
UNION ALL SELECT 'media_assets', 'orphan_pet', count(*) FILTER (WHERE pet_id NOT IN (SELECT pet_id FROM known)) FROM media_assets
UNION ALL SELECT 'media_assets', 'bad_enum', count(*) FILTER (WHERE asset_type NOT IN ('photo', 'pdf', 'video', 'audio', 'other')) FROM media_assets
UNION ALL SELECT 'media_assets', 'missing_vector', count(*) FILTER (WHERE embedding_id NOT IN (SELECT embedding_id FROM vector_index)) FROM media_assets
UNION ALL SELECT 'daily_logs', 'duplicate_key', count(*) - count(DISTINCT log_id) FROM daily_logs
UNION ALL SELECT 'daily_logs', 'orphan_pet', count(*) FILTER (WHERE pet_id NOT IN (SELECT pet_id FROM known)) FROM daily_logs
UNION ALL SELECT 'daily_logs', 'bad_enum', count(*) FILTER (WHERE log_type NOT IN ('feeding', 'weight', 'behaviour', 'note', 'symptom')) FROM daily_logs
UNION ALL SELECT 'triage_sessions', 'duplicate_key', count(*) - count(DISTINCT session_id) FROM triage_sessions
UNION ALL SELECT 'triage_sessions', 'orphan_pet', count(*) FILTER (WHERE pet_id NOT IN (SELECT pet_id FROM known)) FROM triage_sessions
UNION ALL SELECT 'triage_sessions', 'bad_enum', count(*) FILTER (WHERE urgency_level NOT IN ('emergency', 'urgent', 'monitor', 'routine')) FROM triage_sessions
"""
