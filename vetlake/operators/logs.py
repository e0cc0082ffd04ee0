"""Owner diary statistics over ``daily_logs``, the largest record table.

Diary rows may arrive twice as exact copies (equal ``log_id`` means an equal
row), so every job here counts distinct rows: the needed columns are
projected first and de-duplicated on ``log_id``, which keeps the shuffle
narrow.  Per-pet "latest" lookups use a max-by aggregate rather than a
window, so one very active pet never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetlake.functions.dates import month_start, utc_date
from vetlake.functions.text import LETTER_RUN_PATTERN, norm_lower
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

# Relative error target of the approximate quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 10000
# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error;
# small sets are kept as exact coupon lists.
HLL_LG_CONFIG_K = 14


def distinct_logs(logs: DataFrame, *columns: str) -> DataFrame:
    """Diary rows with copies removed, keeping only ``columns``."""
    cols = list(dict.fromkeys(["log_id", *columns]))
    return logs.select(*cols).dropDuplicates(["log_id"])


def weight_kg(unit: Column, value: Column) -> Column:
    """Kilograms for a kg or g entry, NULL for any other unit."""
    u = norm_lower(unit)
    return F.when(u == "kg", value).when(u == "g", value / 1000.0)


def usable_weights(logs: DataFrame) -> DataFrame:
    """Weight entries with a positive value in kg or g, as kilograms."""
    w = logs.where((norm_lower("log_type") == "weight")
                   & F.col("value_numeric").isNotNull()
                   & (F.col("value_numeric") > 0))
    return w.withColumn("kg", weight_kg(F.col("unit"), F.col("value_numeric"))).where(
        F.col("kg").isNotNull())


def daily_log_rollup(logs: DataFrame) -> DataFrame:
    d = distinct_logs(logs, "pet_id", "log_date", "log_type", "unit", "value_numeric")
    d = d.select("pet_id", "log_date", norm_lower("log_type").alias("log_type"),
                 norm_lower("unit").alias("unit"), "value_numeric")
    return d.groupBy("pet_id", "log_date", "log_type", "unit").agg(
        F.count("*").alias("entries"),
        F.count("value_numeric").alias("value_count"),
        F.sum("value_numeric").alias("value_sum"),
        F.min("value_numeric").alias("value_min"),
        F.max("value_numeric").alias("value_max"))


def late_arrivals(logs: DataFrame) -> DataFrame:
    d = distinct_logs(logs, "log_date", "created_at")
    d = d.select(month_start("log_date").alias("month"),
                 F.datediff(utc_date("created_at"), F.col("log_date")).alias("delay_days"))
    out = d.groupBy("month").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("delay_days") > 1).alias("late_entries"),
        F.max("delay_days").cast("int").alias("max_delay_days"))
    return out.withColumn("late_share", F.col("late_entries") / F.col("entries"))


def weight_trend(logs: DataFrame) -> DataFrame:
    # Copies are equal, so filtering first keeps the same entries and shuffles fewer.
    d = distinct_logs(usable_weights(logs), "pet_id", "log_date", "kg")
    return d.groupBy("pet_id", month_start("log_date").alias("month")).agg(
        F.count("*").alias("entries"),
        F.avg("kg").alias("avg_kg"),
        F.min("kg").alias("min_kg"),
        F.max("kg").alias("max_kg"))


def latest_weights(logs: DataFrame) -> DataFrame:
    """Per pet, kilograms of the latest usable entry by (log_date, created_at,
    log_id).  Copies are identical, so they cannot change the maximum."""
    w = usable_weights(logs.select("log_id", "pet_id", "log_date", "log_type", "unit",
                                   "value_numeric", "created_at"))
    latest = F.max(F.struct("log_date", "created_at", "log_id", "kg"))
    return w.groupBy("pet_id").agg(latest.alias("latest")).select(
        "pet_id", F.col("latest.kg").alias("log_kg"))


def refreshed_pets(pets: DataFrame, logs: DataFrame) -> DataFrame:
    """The pet registry with ``weight_kg`` refreshed from the diary, plus
    ``from_log``; pets without a usable entry keep their stored weight."""
    latest = latest_weights(logs)
    joined = pets.join(latest, "pet_id", "left")
    return joined.withColumn("from_log", F.col("log_kg").isNotNull()).withColumn(
        "weight_kg", F.coalesce(F.col("log_kg"), F.col("weight_kg"))).drop("log_kg")


def refresh_pet_weights(pets: DataFrame, logs: DataFrame) -> DataFrame:
    return refreshed_pets(pets, logs).select("pet_id", "weight_kg", "from_log")


def approx_active_pets(logs: DataFrame) -> DataFrame:
    """Distinct pets per diary day from mergeable HLL sketches (exact for
    small days, about 1% error for large ones), in constant memory per day."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("pet_id", HLL_LG_CONFIG_K))
    return logs.groupBy("log_date").agg(est.cast("long").alias("active_pets"))


def log_value_quantiles(logs: DataFrame) -> DataFrame:
    d = distinct_logs(logs.where("value_numeric is not null"), "log_type", "unit", "value_numeric")
    d = d.select(norm_lower("log_type").alias("log_type"), norm_lower("unit").alias("unit"),
                 "value_numeric")
    q = F.percentile_approx("value_numeric", [0.5, 0.9], QUANTILE_ACCURACY)
    out = d.groupBy("log_type", "unit").agg(F.count("*").alias("values"), q.alias("q"))
    return out.select("log_type", "unit", "values", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def symptom_terms(logs: DataFrame) -> DataFrame:
    """(log_id, pet_id, log_date, term): the letter terms (4+ letters) of each
    symptom entry, once each."""
    entries = logs.where((norm_lower("log_type") == "symptom") & F.col("value_text").isNotNull())
    runs = F.filter(F.regexp_extract_all("value_text", F.lit(LETTER_RUN_PATTERN), 0), lambda t: F.length(t) >= 4)
    return distinct_logs(entries, "pet_id", "log_date", "value_text").select(
        "log_id", "pet_id", "log_date", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("term"))


def frequent_symptom_terms(logs: DataFrame, k: int = 20) -> DataFrame:
    """Top-k letter terms (4+ letters) of symptom entries by entry count.

    Each entry contributes a term once; the per-term counts are a partial
    aggregate, and the top-k is taken per partition before one small merge.
    """
    counts = symptom_terms(logs).groupBy("term").agg(F.count("*").alias("entries"))
    top = counts.orderBy(F.col("entries").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("entries").desc(), F.col("term").asc())
    return top.select("term", "entries", F.row_number().over(w).cast("int").alias("rank"))


def run_daily_log_rollup(spark: SparkSession, root: str) -> DataFrame:
    return daily_log_rollup(read_table(spark, root, "daily_logs"))


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_table(spark, root, "daily_logs"))


def run_weight_trend(spark: SparkSession, root: str) -> DataFrame:
    return weight_trend(read_table(spark, root, "daily_logs"))


def run_approx_active_pets(spark: SparkSession, root: str) -> DataFrame:
    return approx_active_pets(read_table(spark, root, "daily_logs"))


def run_log_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return log_value_quantiles(read_table(spark, root, "daily_logs"))


def run_frequent_symptom_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return frequent_symptom_terms(read_table(spark, root, "daily_logs"), k)


DAILY_LOG_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_logs)
SELECT pet_id, log_date, lower(trim(log_type)) AS log_type, lower(trim(unit)) AS unit,
       count(*) AS entries, count(value_numeric) AS value_count,
       sum(value_numeric) AS value_sum, min(value_numeric) AS value_min,
       max(value_numeric) AS value_max
FROM d GROUP BY 1, 2, 3, 4
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', log_date) AS DATE) AS month,
         CAST(created_at AS DATE) - log_date AS delay_days
  FROM (SELECT DISTINCT * FROM daily_logs)
)
SELECT month, count(*) AS entries, count(*) FILTER (WHERE delay_days > 1) AS late_entries,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       (count(*) FILTER (WHERE delay_days > 1)) / count(*) AS late_share
FROM d GROUP BY month
"""

WEIGHT_TREND_SQL = """
WITH w AS (
  SELECT pet_id, CAST(date_trunc('month', log_date) AS DATE) AS month,
         CASE lower(trim(unit)) WHEN 'kg' THEN value_numeric
                                WHEN 'g' THEN value_numeric / 1000.0 END AS kg
  FROM (SELECT DISTINCT * FROM daily_logs)
  WHERE lower(trim(log_type)) = 'weight' AND value_numeric > 0
)
SELECT pet_id, month, count(*) AS entries, avg(kg) AS avg_kg, min(kg) AS min_kg,
       max(kg) AS max_kg
FROM w WHERE kg IS NOT NULL GROUP BY pet_id, month
"""

REFRESH_PET_WEIGHTS_SQL = """
WITH w AS (
  SELECT pet_id, log_date, created_at, log_id,
         CASE lower(trim(unit)) WHEN 'kg' THEN value_numeric
                                WHEN 'g' THEN value_numeric / 1000.0 END AS kg
  FROM daily_logs
  WHERE lower(trim(log_type)) = 'weight' AND value_numeric > 0
), latest AS (
  SELECT pet_id, arg_max(kg, (log_date, created_at, log_id)) AS kg
  FROM w WHERE kg IS NOT NULL GROUP BY pet_id
)
SELECT p.pet_id, coalesce(l.kg, p.weight_kg) AS weight_kg, l.kg IS NOT NULL AS from_log
FROM pets p LEFT JOIN latest l USING (pet_id)
"""

FREQUENT_SYMPTOM_TERMS_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM daily_logs
  WHERE lower(trim(log_type)) = 'symptom' AND value_text IS NOT NULL
), t AS (
  SELECT log_id, lower(term) AS term
  FROM (SELECT log_id, unnest(regexp_extract_all(value_text, '\\p{L}+')) AS term FROM e)
  WHERE length(term) >= 4
), c AS (
  SELECT term, count(DISTINCT log_id) AS entries FROM t GROUP BY term
)
SELECT term, entries, CAST(rank AS INTEGER) AS rank FROM (
  SELECT term, entries, row_number() OVER (ORDER BY entries DESC, term ASC) AS rank FROM c)
WHERE rank <= 20
"""


def run_refresh_pet_weights(spark: SparkSession, root: str) -> DataFrame:
    """Refreshed weights; the rewritten pet registry goes to a fresh run folder."""
    refreshed = refreshed_pets(read_table(spark, root, "pets"),
                               read_table(spark, root, "daily_logs"))
    out = scratch_dir(spark, "refresh_pet_weights")
    sinks.write_table(refreshed.drop("from_log"), out + "/pets", cluster_by=("pet_id",))
    return refreshed.select("pet_id", "weight_kg", "from_log")
