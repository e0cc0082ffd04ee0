"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those
that go on, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm import decontamination, near_duplicates, packing, repeats, toxicity
from vetlake.llm.encoding import tokenizer_file
from vetlake.llm.spark_tools import small_text_batches
from vetlake.session import scratch_dir
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

TOXIC = 0.7
NEAR = 0.8      # share of common shingles from which documents are near copies


@small_text_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones scores as toxic."""
    labels = read_table(spark, root, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    toxic = materialize(toxicity.tag(docs, model).where(F.col("score") >= TOXIC).select("doc_id"), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


@small_text_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = materialize(near_duplicates.near_duplicates(docs, NEAR).where("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@small_text_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in an earlier document, too."""
    return repeats.cut_texts(docs)


@small_text_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, root, "benchmark"))


@small_text_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
