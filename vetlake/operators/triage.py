"""Symptom-check (triage) jobs: parsing model answers, assembling context,
auditing retrieval, statistics, agreement with reviewers, and a learned
urgency classifier.

Per-session lookups never pair a session with every record of its pet: the
prescriptions and the latest events of a pet are looked up once for each day
that has sessions, and each session joins its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetlake.functions.dates import utc_date
from vetlake.functions.json import strip_code_fence, trim_space
from vetlake.functions.text import norm_lower
from vetlake.functions.vectors import cosine, is_usable
from vetlake.operators.history import nearest_entry, prescriptions_on
from vetlake.operators.vectors import current_vectors
from vetlake.schemas import URGENCY_LEVELS
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

# Events of a pet's history shown in a triage context.
RECENT_EVENTS = 3


def parse_answer(raw: Column) -> Column:
    """struct<urgency_level, parsed_causes, recommended_action, reject_reason>
    of a raw model answer (JSON, optionally in a code fence)."""
    v = F.try_parse_json(strip_code_fence(raw))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    urg = F.try_variant_get(v, "$.urgency_level", "variant")
    urg_text = F.when(F.schema_of_variant(urg) == "STRING", urg.cast("string"))
    level = F.lower(F.trim(urg_text))
    causes_v = F.try_variant_get(v, "$.likely_causes", "array<variant>")
    causes = F.transform(F.filter(F.coalesce(causes_v, F.array().cast("array<variant>")),
                                  lambda e: F.schema_of_variant(e) == "STRING"),
                         lambda e: e.cast("string"))
    action_v = F.try_variant_get(v, "$.recommended_action", "variant")
    action = F.when(F.schema_of_variant(action_v) == "STRING", action_v.cast("string"))
    reason = (F.when(raw.isNull() | (trim_space(raw) == ""), "no_response")
              .when(v.isNull() | ~is_obj, "not_json")
              .when(urg_text.isNull(), "missing_field")
              .when(~level.isin(*URGENCY_LEVELS), "bad_urgency"))
    ok = reason.isNull()
    return F.struct(F.when(ok, level).alias("urgency_level"),
                    F.when(ok, causes).alias("parsed_causes"),
                    F.when(ok, action).alias("recommended_action"),
                    reason.alias("reject_reason"))


def triage_responses(sessions: DataFrame) -> DataFrame:
    p = parse_answer(F.col("gemini_response"))
    return sessions.select("session_id", p.alias("p")).select(
        "session_id", "p.urgency_level", "p.parsed_causes", "p.recommended_action",
        "p.reject_reason")


def urgency_agreement(sessions: DataFrame) -> DataFrame:
    reviewed = sessions.where(F.col("urgency_level").isNotNull())
    p = parse_answer(F.col("gemini_response"))
    r = reviewed.select("model_version", F.col("urgency_level").alias("reviewed"),
                        p["urgency_level"].alias("answered"))
    out = r.groupBy("model_version", "reviewed", "answered").agg(F.count("*").alias("sessions"))
    return out.select("model_version", "reviewed", "answered",
                      F.coalesce(F.col("answered") == F.col("reviewed"), F.lit(False)).alias("agree"),
                      "sessions")


def triage_audit_stats(sessions: DataFrame) -> DataFrame:
    """Volume, mean and nearest-rank latency percentiles, and mean retrieval
    score per (model_version, urgency_level)."""
    pct = "percentile_disc({q}) WITHIN GROUP (ORDER BY latency_ms)"
    return sessions.groupBy("model_version", "urgency_level").agg(
        F.count("*").alias("sessions"),
        F.avg("latency_ms").alias("latency_avg"),
        F.expr(pct.format(q=0.5)).cast("long").alias("latency_p50"),
        F.expr(pct.format(q=0.95)).cast("long").alias("latency_p95"),
        F.avg("retrieval_score_avg").alias("score_avg"))


def triage_latency_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = sessions.where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("model_version").agg(F.count("*").alias("sessions"), q.alias("q"))
    return out.select("model_version", "sessions", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def _query_vectors(current: DataFrame) -> DataFrame:
    """Per session id, the current usable query vector (greatest updated_at,
    then smallest embedding_id)."""
    q = current.where((F.col("source_type") == "query") & is_usable(F.col("vector")))
    pick = F.min(F.struct((-F.unix_micros("updated_at")).alias("t"), "embedding_id", "vector"))
    return q.groupBy(F.col("source_id").alias("session_id")).agg(pick.alias("p")).select(
        "session_id", F.col("p.vector").alias("qvec"))


def retrieval_summary(sessions: DataFrame, index: DataFrame) -> DataFrame:
    """Rescore each session's retrieved documents against its query vector."""
    current = current_vectors(index)
    docs = current.where(is_usable(F.col("vector"))).select(
        F.col("embedding_id").alias("doc_id"), F.col("vector").alias("dvec"))
    hits = sessions.select("session_id", F.posexplode("retrieved_doc_ids").alias("pos", "doc_id"))
    scored = hits.join(docs, "doc_id").join(_query_vectors(current), "session_id").select(
        "session_id", cosine(F.col("qvec"), F.col("dvec")).alias("score"))
    agg = scored.groupBy("session_id").agg(F.count("*").alias("scored"),
                                           F.avg("score").alias("retrieval_score_avg"))
    base = sessions.select("session_id", F.coalesce(F.size("retrieved_doc_ids"), F.lit(0))
                           .cast("int").alias("retrieved"))
    out = base.join(agg, "session_id", "left")
    return out.select("session_id", "retrieved",
                      F.coalesce(F.col("scored"), F.lit(0)).cast("int").alias("scored"),
                      "retrieval_score_avg")


def recent_events(days: DataFrame, events: DataFrame, n: int = RECENT_EVENTS) -> DataFrame:
    """For each distinct (pet_id, day) of ``days``, up to ``n`` of the pet's
    events up to that day, newest first (ties by event_id), as 'yyyy-MM-dd title'.

    A day with events keeps its first ``n``, and with those of the ``n`` - 1
    event days before it, these hold the latest events of the pet."""
    of_day = Window.partitionBy("pet_id", "event_date").orderBy("event_id")
    text = F.concat(F.date_format("event_date", "yyyy-MM-dd"), F.lit(" "), F.col("title"))
    first = events.select("pet_id", "event_date", "event_id", text.alias("t"), F.row_number().over(of_day).alias("i")).where(F.col("i") <= n)
    first = first.groupBy("pet_id", F.col("event_date").alias("day")).agg(F.sort_array(F.collect_list(F.struct("i", "t"))).alias("own"))
    back = Window.partitionBy("pet_id").orderBy("day").rowsBetween(1 - n, 0)
    latest = F.slice(F.flatten(F.reverse(F.collect_list("own").over(back))), 1, n)
    found = nearest_entry(days, first.select("pet_id", "day", latest.alias("value")))
    return found.select("pet_id", "day", F.transform("value", lambda e: e["t"]).alias("recent_events"))


def kb_sources(sessions: DataFrame, current: DataFrame) -> DataFrame:
    kb = current.where(F.col("source_type") == "kb").select(
        F.col("embedding_id").alias("doc_id"), "source_id")
    hits = sessions.select("session_id", F.posexplode("retrieved_doc_ids").alias("pos", "doc_id"))
    # Merged, since the estimated size leaves out how many ids a session has.
    found = hits.hint("merge").join(kb, "doc_id").groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "source_id"))).alias("s"))
    return found.select("session_id", F.transform("s", lambda e: e["source_id"]).alias("kb_sources"))


def triage_context(sessions: DataFrame, pets: DataFrame, medications: DataFrame,
                   events: DataFrame, index: DataFrame | None,
                   sources: DataFrame | None = None) -> DataFrame:
    """Pet facts, prescriptions, history and knowledge for each session, and
    the prompt made of them.  ``sources`` (session_id, kb_sources) names the
    knowledge retrieved; by default it is what the sessions store, by ``index``."""
    if sources is None:
        sources = kb_sources(sessions, current_vectors(index))
    empty = F.array().cast("array<string>")
    s = sessions.select("session_id", "pet_id", "user_query", utc_date("created_at").alias("day"))
    pet = pets.select("pet_id", F.col("name").alias("pet_name"),
                      norm_lower("species").alias("species"), "allergies")
    meds = prescriptions_on(s, medications).select("pet_id", "day", F.col("medication_names").alias("medications"))
    # All of these grow with the sessions, so none is broadcast.
    out = (s.join(pet.hint("merge"), "pet_id", "left")
           .join(meds.hint("merge"), ["pet_id", "day"], "left")
           .join(recent_events(s, events).hint("merge"), ["pet_id", "day"], "left")
           .join(sources.hint("merge"), "session_id", "left"))
    out = out.select("session_id", "pet_name", "species", "allergies",
                     F.coalesce("medications", empty).alias("medications"),
                     F.coalesce("recent_events", empty).alias("recent_events"),
                     F.coalesce("kb_sources", empty).alias("kb_sources"), "user_query")
    prompt = F.concat_ws(
        "\n",
        F.concat(F.lit("Owner question: "), F.col("user_query")),
        F.concat(F.lit("Pet: "), F.coalesce("pet_name", F.lit("unknown")), F.lit(" ("),
                 F.coalesce("species", F.lit("unknown species")), F.lit(")")),
        F.concat(F.lit("Allergies: "), F.array_join(F.coalesce("allergies", empty), ", ")),
        F.concat(F.lit("Current medications: "), F.array_join("medications", ", ")),
        F.concat(F.lit("Recent history: "), F.array_join("recent_events", "; ")),
        F.concat(F.lit("Knowledge sources: "), F.array_join("kb_sources", ", ")))
    return out.select("session_id", "pet_name", "species", "allergies", "medications",
                      "recent_events", "kb_sources", prompt.alias("augmented_prompt"))


# Held-out rule for measuring the urgency classifier: session ids ending in 0 or 8.
def held_out(session_id: Column) -> Column:
    return F.substring(session_id, -1, 1).isin("0", "8")


def train_urgency_model(sessions: DataFrame, num_features: int = 1 << 16):
    """Logistic regression over hashed word counts (with IDF) of the symptom
    text, trained on reviewed sessions outside the held-out set."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
    label = norm_lower("urgency_level")
    train = sessions.where(label.isin(*URGENCY_LEVELS) & ~held_out(F.col("session_id"))).select(
        "user_query", label.alias("label_text"))
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="user_query", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           family="multinomial"),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_urgency(model, sessions: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(sessions.select("session_id", F.coalesce("user_query", F.lit(""))
                                             .alias("user_query")))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("session_id", F.element_at(names, F.col("prediction").cast("int") + 1)
                         .alias("predicted_urgency"))


def urgency_classifier(sessions: DataFrame, model_path: str | None = None) -> DataFrame:
    model = train_urgency_model(sessions)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict_urgency(model, sessions)


def run_triage_responses(spark: SparkSession, root: str) -> DataFrame:
    """Parsed answers; sessions updated with them and the rejects (with their
    reason) are written to a fresh run folder."""
    sessions = read_table(spark, root, "triage_sessions")
    parsed = triage_responses(sessions)
    out = scratch_dir(spark, "triage_responses")
    # A rejected answer leaves the session, and the urgency that a reviewer gave it, as stored.
    accepted = parsed.where(F.col("reject_reason").isNull()).select(
        "session_id", F.struct("urgency_level", "parsed_causes", "recommended_action").alias("answer"))
    updated = sessions.join(accepted, "session_id", "left").withColumns({
        c: F.when(F.col("answer").isNull(), F.col(c)).otherwise(F.col("answer")[c])
        for c in ("urgency_level", "parsed_causes", "recommended_action")}).drop("answer")
    sinks.write_table(updated.withColumn("created_date", utc_date("created_at")),
                      out + "/triage_sessions", "created_date", ("pet_id",))
    sinks.write_table(parsed.where(F.col("reject_reason").isNotNull()).join(
        sessions.select("session_id", "gemini_response"), "session_id"), out + "/rejects")
    return parsed


def run_urgency_agreement(spark: SparkSession, root: str) -> DataFrame:
    return urgency_agreement(read_table(spark, root, "triage_sessions"))


def run_triage_audit_stats(spark: SparkSession, root: str) -> DataFrame:
    return triage_audit_stats(read_table(spark, root, "triage_sessions"))


def run_triage_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return triage_latency_quantiles(read_table(spark, root, "triage_sessions"))


def run_retrieval_summary(spark: SparkSession, root: str) -> DataFrame:
    return retrieval_summary(read_table(spark, root, "triage_sessions"),
                             read_table(spark, root, "vector_index"))


def run_triage_context(spark: SparkSession, root: str) -> DataFrame:
    return triage_context(*[read_table(spark, root, n) for n in (
        "triage_sessions", "pets", "medications", "health_events", "vector_index")])


def run_urgency_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for every session; the fitted model is stored for reuse."""
    out = scratch_dir(spark, "urgency_classifier") + "/model"
    return urgency_classifier(read_table(spark, root, "triage_sessions"), out)


TRIAGE_AUDIT_STATS_SQL = """
WITH r AS (
  SELECT model_version, urgency_level, latency_ms,
         row_number() OVER (PARTITION BY model_version, urgency_level ORDER BY latency_ms) AS rn,
         count(latency_ms) OVER (PARTITION BY model_version, urgency_level) AS n
  FROM triage_sessions WHERE latency_ms IS NOT NULL
), p AS (
  SELECT model_version, urgency_level,
         min(latency_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS latency_p50,
         min(latency_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS latency_p95
  FROM r GROUP BY model_version, urgency_level
), a AS (
  SELECT model_version, urgency_level, count(*) AS sessions, avg(latency_ms) AS latency_avg,
         avg(retrieval_score_avg) AS score_avg
  FROM triage_sessions GROUP BY model_version, urgency_level
)
SELECT a.model_version, a.urgency_level, a.sessions, a.latency_avg, p.latency_p50,
       p.latency_p95, a.score_avg
FROM a LEFT JOIN p ON a.model_version IS NOT DISTINCT FROM p.model_version
                  AND a.urgency_level IS NOT DISTINCT FROM p.urgency_level
"""
