"""Near-duplicate vet records: pairs of stored PDF texts with nearly equal
5-word shingle sets.

Candidates come from banded MinHash (Broder, "On the resemblance and
containment of documents", 1997): documents meet only if all hashes of a band
agree.  With 10 bands of 3 hashes, a pair of similarity 0.8 becomes a candidate
with a probability above 0.999, and one of similarity 0.2 with one of 0.08.
Only ids and band keys are joined; the shingles of the pairs found are fetched
afterwards and give the exact similarity, so none that is reported is an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.text import SPACE_RUN_PATTERN
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 10
BAND_HASHES = 3


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(text) -> Column:
    """Distinct 5-word shingles of the lower-cased text (one shingle for a
    shorter text)."""
    words = F.filter(F.split(F.lower(text), SPACE_RUN_PATTERN), lambda w: w != "")

    def grams(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))
        return F.array_distinct(F.transform(
            F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(w, i, SHINGLE_WORDS), " ")))

    return _bind(words, grams)


def band_keys(sh: Column) -> Column:
    """One key per band: a hash of the band's smallest shingle hashes."""
    def smallest(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BANDS * BAND_HASHES - 1)),
                           lambda i: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, i))))

    def keys(signature: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                           lambda b: F.xxhash64(b, F.slice(signature, b * BAND_HASHES + 1, BAND_HASHES)))

    return _bind(_bind(F.transform(sh, lambda s: F.xxhash64(s)), smallest), keys)


def near_duplicate_records(assets: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs (asset_a < asset_b) of PDF records with at least ``min_similarity``."""
    docs = assets.where((F.col("asset_type") == "pdf") & F.col("ocr_text").isNotNull()
                        & (F.col("ocr_text") != "")).select(
        "asset_id", "pet_id", shingles(F.col("ocr_text")).alias("sh"))
    docs = materialize(docs.where(F.size("sh") > 0), "record-shingles")
    keys = materialize(docs.select("asset_id", F.explode(band_keys(F.col("sh"))).alias("key")), "record-bands")
    pairs = (keys.withColumnRenamed("asset_id", "asset_a").join(keys.withColumnRenamed("asset_id", "asset_b"), "key")
             .where(F.col("asset_a") < F.col("asset_b")).select("asset_a", "asset_b").distinct())

    def side(name: str) -> DataFrame:
        return docs.select(F.col("asset_id").alias(f"asset_{name}"), F.col("pet_id").alias(f"pet_{name}"),
                           F.col("sh").alias(f"sh_{name}"))

    both = pairs.join(side("a"), "asset_a").join(side("b"), "asset_b")
    common = F.size(F.array_intersect("sh_a", "sh_b"))
    scored = both.select("asset_a", "asset_b", (common / (F.size("sh_a") + F.size("sh_b") - common)).alias("similarity"),
                         F.col("pet_a").eqNullSafe(F.col("pet_b")).alias("same_pet"))
    return scored.where(F.col("similarity") >= min_similarity)


def run_near_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_records(read_table(spark, root, "media_assets"))
