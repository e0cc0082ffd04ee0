"""Answer a batch of symptom queries and append audit sessions.

For each query session: retrieve the most similar knowledge-base chunks,
assemble the pet's context into a prompt, ask a model, parse the answer and
append the session (query, retrieved ids, prompt, answer, parsed fields,
model and latency) to a sessions table keyed by ``session_id``.

The model is a caller's function from a pandas Series of prompts to a Series
of raw answers, run as an Arrow-batched pandas UDF (one client per batch).
Without one, an urgency classifier answers: the caller's stored one, or one
trained on the batch's reviewed sessions.  Its answer takes the JSON form that
the parser expects.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.dates import utc_date
from vetlake.operators import retrieval, triage
from vetlake.schemas import TRIAGE_SESSIONS
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

DEFAULT_MODEL_VERSION = "urgency-logreg-v1"
# Advice attached to each urgency level by the default model.
DEFAULT_ACTIONS = {
    "emergency": "Go to an emergency veterinary clinic now.",
    "urgent": "See a veterinarian within 24 hours.",
    "monitor": "Monitor at home and call your veterinarian if signs persist or worsen.",
    "routine": "Mention this at the next routine visit.",
}


def model_answers(prompts: DataFrame, model: Callable | None, sessions: DataFrame, classifier=None) -> DataFrame:
    """(session_id, gemini_response, latency_ms, model_version) per prompt."""
    if model is None:
        predicted = triage.predict_urgency(classifier or triage.train_urgency_model(sessions), sessions)
        actions = F.create_map(*[F.lit(x) for kv in DEFAULT_ACTIONS.items() for x in kv])
        answer = F.to_json(F.struct(F.col("predicted_urgency").alias("urgency_level"),
                                    F.array().cast("array<string>").alias("likely_causes"),
                                    F.try_element_at(actions, F.col("predicted_urgency"))
                                    .alias("recommended_action")))
        return predicted.select("session_id", answer.alias("gemini_response"),
                                F.lit(None).cast("long").alias("latency_ms"),
                                F.lit(DEFAULT_MODEL_VERSION).alias("model_version"))

    from pyspark.sql.functions import pandas_udf

    @pandas_udf("struct<answer:string,latency_ms:long>")
    def ask(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for prompts_batch in batches:
            start = time.monotonic()
            answers = model(prompts_batch)
            per = int((time.monotonic() - start) * 1000 / max(len(prompts_batch), 1))
            yield pd.DataFrame({"answer": answers.astype("string"), "latency_ms": per})

    out = prompts.select("session_id", ask(F.col("augmented_prompt")).alias("a"))
    return out.select("session_id", F.col("a.answer").alias("gemini_response"),
                      F.col("a.latency_ms").alias("latency_ms"),
                      F.lit(getattr(model, "version", "caller-model")).alias("model_version"))


def triage_batch(spark: SparkSession, sessions: DataFrame, articles: DataFrame,
                 pets: DataFrame, events: DataFrame, medications: DataFrame, store: str,
                 model: Callable | None = None, k: int = 5, classifier=None) -> DataFrame:
    hits = sinks.materialize(retrieval.knowledge_search(sessions, articles, k), "triage-hits")
    ids = hits.select("session_id", "rank", "score", retrieval.stable_id(
        "kb_", F.col("article_id"), F.col("chunk_no").cast("string")).alias("doc_id"))
    retrieved = ids.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id"))).alias("r"),
        F.avg("score").alias("retrieval_score_avg"))
    retrieved = retrieved.select("session_id", F.transform("r", lambda x: x["doc_id"])
                                 .alias("retrieved_doc_ids"), "retrieval_score_avg")
    # Merged, as are the joins below: the tables grow with the batch, and the sizes
    # of compressed files would suggest broadcasts of all passages and prompts.
    found = hits.join(retrieval.chunk_articles(articles).hint("merge"), ["article_id", "chunk_no"]).groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "article_id", "text"))).alias("found"))
    found = found.select("session_id", F.col("found.article_id").alias("kb_sources"), F.col("found.text").alias("passages"))
    context = triage.triage_context(sessions, pets, medications, events, None, found.select("session_id", "kb_sources"))
    prompt = F.concat_ws("\n", "augmented_prompt", F.array_join("passages", "\n"))
    prompts = sinks.materialize(context.join(found.select("session_id", "passages").hint("merge"), "session_id", "left").select(
        "session_id", prompt.alias("augmented_prompt")), "triage-prompts")
    answers = model_answers(prompts, model, sessions, classifier)
    parsed = triage.parse_answer(F.col("gemini_response"))
    out = (sessions.select("session_id", "pet_id", "created_at", "user_query")
           .join(retrieved.hint("merge"), "session_id", "left").join(prompts.hint("merge"), "session_id", "left")
           .join(answers.hint("merge"), "session_id", "left")
           .withColumn("p", parsed))
    out = out.select("session_id", "pet_id", "created_at", "user_query",
                     F.coalesce("retrieved_doc_ids", F.array().cast("array<string>"))
                     .alias("retrieved_doc_ids"), "augmented_prompt", "gemini_response",
                     F.col("p.urgency_level").alias("urgency_level"),
                     F.col("p.parsed_causes").alias("parsed_causes"),
                     F.col("p.recommended_action").alias("recommended_action"),
                     "model_version", "latency_ms", "retrieval_score_avg",
                     F.col("p.reject_reason").alias("reject_reason"))
    out = sinks.materialize(out, "triage-answers")
    sinks.append_new(spark, out.select(*TRIAGE_SESSIONS.columns).withColumn(
        "created_date", utc_date("created_at")), store + "/triage_sessions", "session_id",
        "created_date", ("pet_id",))
    return out.select("session_id", "retrieved_doc_ids", "retrieval_score_avg", "augmented_prompt",
                      "gemini_response", "urgency_level", "parsed_causes", "recommended_action",
                      "reject_reason", "model_version", "latency_ms")


def run_triage_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every stored session's query again with the default model."""
    store = scratch_dir(spark, "triage_batch")
    return triage_batch(spark, *[read_table(spark, root, n) for n in (
        "triage_sessions", "kb_articles", "pets", "health_events", "medications")],
        store)
