"""Personal-data scanning of stored record text.

Each asset's findings come from its own text, so the scan is a narrow map:
one ``regexp_extract_all`` per information type gives every non-overlapping
match left to right, and the per-asset findings array is assembled on the
row itself (ordered by type, then ordinal).  No shuffle is needed to list
findings or to summarise them per asset; only the exposure summary
aggregates across assets.  Text is never changed or redacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.patterns import PII_RULES, PII_TYPES
from vetlake.schemas import MEDIA_ASSETS
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

FINDING_TYPE = "struct<info_type:string,ordinal:int,quote:string,likelihood:string>"


def findings_array(text: Column) -> Column:
    """array<struct<info_type, ordinal, quote, likelihood>> of a text, by type
    name then ordinal; empty for NULL or ''."""
    def as_findings(info_type: str, likelihood: str):
        return lambda q, i: F.struct(
            F.lit(info_type).alias("info_type"), (i + 1).alias("ordinal"), q.alias("quote"),
            F.lit(likelihood).alias("likelihood"))

    per_type = []
    for info_type, pattern, group, likelihood in sorted(PII_RULES):
        quotes = F.regexp_extract_all(text, F.lit(pattern), group)
        per_type.append(F.transform(quotes, as_findings(info_type, likelihood)))
    has_text = text.isNotNull() & (text != "")
    return F.when(has_text, F.concat(*per_type)).otherwise(F.array().cast(f"array<{FINDING_TYPE}>"))


def pii_findings(assets: DataFrame) -> DataFrame:
    """One row per match: asset_id, info_type, ordinal, quote, likelihood."""
    a = assets.select("asset_id", findings_array(F.col("ocr_text")).alias("f"))
    return a.select("asset_id", F.inline("f")).select(
        "asset_id", "info_type", F.col("ordinal").cast("int"), "quote", "likelihood")


def pii_exposure_summary(assets: DataFrame) -> DataFrame:
    """Findings, assets, pets and distinct quotes per information type,
    with a row (of zeros) for every type."""
    a = assets.select("asset_id", "pet_id", findings_array(F.col("ocr_text")).alias("f"))
    f = a.select("asset_id", "pet_id", F.inline("f"))
    counts = f.groupBy("info_type").agg(
        F.count("*").alias("findings"),
        F.count_distinct("asset_id").alias("assets"),
        F.count_distinct("pet_id").alias("pets"),
        F.count_distinct("quote").alias("distinct_quotes"))
    spark = assets.sparkSession
    types = spark.createDataFrame([(t,) for t in PII_TYPES], "info_type string")
    out = types.join(counts, "info_type", "left")
    return out.select("info_type", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("findings", "assets", "pets", "distinct_quotes")])


def rescanned_assets(assets: DataFrame) -> DataFrame:
    """Assets with ``dlp_scanned`` true exactly when there is text, and
    ``dlp_findings`` the JSON list of findings (NULL when none), plus
    ``finding_count``."""
    f = findings_array(F.col("ocr_text"))
    scanned = F.col("ocr_text").isNotNull() & (F.col("ocr_text") != "")
    return assets.withColumn("_f", f).withColumn(
        "dlp_scanned", scanned).withColumn(
        "finding_count", F.size("_f").cast("int")).withColumn(
        "dlp_findings", F.when(F.size("_f") > 0, F.to_json("_f"))).drop("_f")


def rescan_assets_pii(assets: DataFrame) -> DataFrame:
    return rescanned_assets(assets).select("asset_id", "dlp_scanned", "finding_count",
                                           "dlp_findings")


def save_findings(spark: SparkSession, assets: DataFrame, path: str) -> None:
    """Replace the stored findings of every scanned asset."""
    scanned = assets.select("asset_id", "pet_id", "ocr_text")
    found = pii_findings(scanned)
    sinks.upsert(spark, found, path, ["asset_id", "info_type", "ordinal"], scope=assets.select("asset_id"))


def run_pii_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every stored asset, also saved to a findings table."""
    assets = read_table(spark, root, "media_assets")
    out = scratch_dir(spark, "pii")
    save_findings(spark, assets, out + "/pii_findings")
    return spark.read.parquet(out + "/pii_findings")


def run_pii_exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    return pii_exposure_summary(read_table(spark, root, "media_assets"))


def run_rescan_assets_pii(spark: SparkSession, root: str) -> DataFrame:
    """Rescan every asset; the rewritten asset table and refreshed findings
    go to a fresh run folder."""
    assets = read_table(spark, root, "media_assets")
    out = scratch_dir(spark, "rescan")
    rewritten = rescanned_assets(assets)
    sinks.write_table(rewritten.select(*MEDIA_ASSETS.columns), out + "/media_assets",
                      MEDIA_ASSETS.partition_column, MEDIA_ASSETS.cluster)
    save_findings(spark, assets, out + "/pii_findings")
    return rewritten.select("asset_id", "dlp_scanned", "finding_count", "dlp_findings")


_PII_FINDINGS_CTE = r"""
f AS (
  SELECT asset_id, pet_id, info_type, likelihood,
         CAST(generate_subscripts(q, 1) AS INTEGER) AS ordinal, unnest(q) AS quote
  FROM (
    SELECT asset_id, pet_id, 'DATE_OF_BIRTH' AS info_type, 'LIKELY' AS likelihood,
           regexp_extract_all(ocr_text, '(?i:DOB|date of birth):\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS q
    FROM media_assets WHERE ocr_text <> ''
    UNION ALL
    SELECT asset_id, pet_id, 'EMAIL_ADDRESS', 'VERY_LIKELY',
           regexp_extract_all(ocr_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', 0)
    FROM media_assets WHERE ocr_text <> ''
    UNION ALL
    SELECT asset_id, pet_id, 'MEDICAL_RECORD_NUMBER', 'LIKELY',
           regexp_extract_all(ocr_text, 'MRN:\s*([A-Z0-9-]+)', 1)
    FROM media_assets WHERE ocr_text <> ''
    UNION ALL
    SELECT asset_id, pet_id, 'PERSON_NAME', 'LIKELY',
           regexp_extract_all(ocr_text, '(?:Owner:|Dr\.)\s*([A-Z][a-z]+(?: [A-Z][a-z]+)?)', 1)
    FROM media_assets WHERE ocr_text <> ''
    UNION ALL
    SELECT asset_id, pet_id, 'PHONE_NUMBER', 'VERY_LIKELY',
           regexp_extract_all(ocr_text, '(?:\+1 )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}', 0)
    FROM media_assets WHERE ocr_text <> ''
  )
)"""

PII_FINDINGS_SQL = "WITH" + _PII_FINDINGS_CTE + """
SELECT asset_id, info_type, ordinal, quote, likelihood FROM f
"""

PII_EXPOSURE_SUMMARY_SQL = "WITH" + _PII_FINDINGS_CTE + """,
types AS (SELECT unnest(['PERSON_NAME', 'DATE_OF_BIRTH', 'MEDICAL_RECORD_NUMBER',
                         'EMAIL_ADDRESS', 'PHONE_NUMBER']) AS info_type)
SELECT t.info_type, count(f.quote) AS findings, count(DISTINCT f.asset_id) AS assets,
       count(DISTINCT f.pet_id) AS pets, count(DISTINCT f.quote) AS distinct_quotes
FROM types t LEFT JOIN f USING (info_type) GROUP BY t.info_type
"""
