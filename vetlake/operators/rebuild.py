"""Move the vector store to the current embedding model."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.embedding import text_vector
from vetlake.functions.vectors import is_usable
from vetlake.operators.retrieval import chunk_articles, photo_text
from vetlake.operators.vectors import current_vectors, stale_embeddings
from vetlake.schemas import CURRENT_EMBEDDING_MODEL
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table


def source_texts(articles: DataFrame, assets: DataFrame, sessions: DataFrame) -> DataFrame:
    """(origin, source_id, text): what each kind of vector is made from."""
    chunks = chunk_articles(articles).select(
        F.lit("kb").alias("origin"), F.concat_ws(":", "article_id", F.col("chunk_no").cast("string")).alias("source_id"), "text")
    asset_text = F.when(F.col("asset_type") == "photo", photo_text(F.col("caption"), F.col("auto_tags"))).otherwise(F.col("ocr_text"))
    return chunks.union(assets.select(F.lit("asset"), "asset_id", asset_text)).union(
        sessions.select(F.lit("query"), "session_id", "user_query"))


def rebuild_embeddings(current: DataFrame, texts: DataFrame, current_model: str = CURRENT_EMBEDDING_MODEL,
                       embedder: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Every current vector, with outdated and unusable ones made anew.

    ``embedder`` takes a Series of texts and returns one of vectors, for each
    Arrow batch; by default texts are embedded by signed feature hashing.
    """
    stale = stale_embeddings(current, current_model).select("embedding_id", "source_type", "source_id")
    origin = (F.when(F.col("source_type").isin("record", "photo"), "asset")
              .when(F.col("source_type").isin("kb", "query"), F.col("source_type")))
    found = stale.withColumn("origin", origin).join(texts, ["origin", "source_id"]).where("text is not null")

    made = found.select("embedding_id", text_vector(F.col("text"), embedder).alias("new"))
    # Written once, so that the filter below does not embed every text again.
    made = sinks.materialize(made, "rebuilt-vectors").where(is_usable("new"))
    joined = current.join(stale.select("embedding_id", F.lit(True).alias("stale")), "embedding_id", "left").join(
        made, "embedding_id", "left")
    status = F.when(F.col("stale").isNull(), "kept").when(F.col("new").isNotNull(), "rebuilt").otherwise("no_text")
    return joined.select("embedding_id", "source_type", "source_id", status.alias("status"),
                         F.coalesce("new", "vector").alias("vector"),
                         F.when(F.col("new").isNotNull(), current_model).otherwise(F.col("model_version")).alias("model_version"),
                         F.when(F.col("new").isNotNull(), F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"))


def run_rebuild_embeddings(spark: SparkSession, root: str, current_model: str = CURRENT_EMBEDDING_MODEL,
                           embedder: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Rebuild the store; the index, with old ids, goes to a fresh run folder."""
    index, articles, assets, sessions = (read_table(spark, root, name) for name in (
        "vector_index", "kb_articles", "media_assets", "triage_sessions"))
    path = scratch_dir(spark, "rebuild-embeddings")
    sinks.write_table(rebuild_embeddings(current_vectors(index), source_texts(articles, assets, sessions), current_model, embedder),
                      path, cluster_by=("embedding_id",))
    return spark.read.parquet(path).drop("updated_at")
