"""Activity statistics over health events and stored assets.

Each job is one hash aggregation with a map-side partial aggregate, so the
shuffle carries at most one row per group per input partition.  Distinct
counts are planned by Spark as an expand over (group, distinct value), which
spreads even a very hot group over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.dates import month_start, utc_date
from vetlake.functions.text import norm_key, norm_lower
from vetlake.sources.tables import read_table


def diagnosis_frequency(events: DataFrame) -> DataFrame:
    """Per normalised diagnosis: distinct events and pets, first and last date."""
    d = events.select("event_id", "pet_id", "event_date",
                      F.explode("diagnoses").alias("raw"))
    d = d.select("event_id", "pet_id", "event_date",
                 norm_key("raw").alias("diagnosis")).where(
        F.col("diagnosis").isNotNull() & (F.col("diagnosis") != ""))
    return d.groupBy("diagnosis").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("pet_id").alias("pets"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"))


def provider_activity(events: DataFrame) -> DataFrame:
    """Per provider, with case and spacing variants merged."""
    e = events.select(norm_key("provider_name").alias("provider_key"),
                      "pet_id", "event_date").where(
        F.col("provider_key").isNotNull() & (F.col("provider_key") != ""))
    return e.groupBy("provider_key").agg(
        F.count("*").alias("events"),
        F.count_distinct("pet_id").alias("pets"),
        F.max("event_date").alias("last_event_date"))


def event_volume_monthly(events: DataFrame) -> DataFrame:
    """Per month of recording and event type: volume, pets and recording lag."""
    e = events.select(
        month_start(utc_date("created_at")).alias("month"),
        norm_lower("event_type").alias("event_type"),
        "pet_id",
        F.datediff(utc_date("created_at"), F.col("event_date")).alias("lag_days"))
    return e.groupBy("month", "event_type").agg(
        F.count("*").alias("events"),
        F.count_distinct("pet_id").alias("pets"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > 30).alias("late_events"))


def upload_volume_daily(assets: DataFrame) -> DataFrame:
    """Per upload day and asset type: assets, bytes, unknown sizes and pets."""
    return assets.groupBy("upload_date", "asset_type").agg(
        F.count("*").alias("assets"),
        F.coalesce(F.sum("file_size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_if(F.col("file_size_bytes").isNull()).alias("unknown_size"),
        F.count_distinct("pet_id").alias("pets"))


def vaccine_history(events: DataFrame) -> DataFrame:
    """Per pet and normalised vaccine: first and last date and distinct days."""
    v = events.select("pet_id", "event_date", F.explode("vaccines").alias("raw"))
    v = v.select("pet_id", "event_date", norm_lower("raw").alias("vaccine")).where(
        F.col("vaccine").isNotNull() & (F.col("vaccine") != ""))
    return v.groupBy("pet_id", "vaccine").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_distinct("event_date").alias("doses"))


_NUMERIC_VARIANTS = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def lab_result_values(events: DataFrame) -> DataFrame:
    """One row per top-level member of each event's lab panel JSON object.

    Members are read as variants, so a JSON number becomes ``value_numeric``
    and any other value keeps its JSON text (strings without quotes).
    Malformed or non-object panels give no rows.  A panel is read as the only
    item of a list, since text behind a lone object would be ignored.
    """
    panels = F.from_json(F.concat(F.lit("["), "lab_results", F.lit("]")), "array<map<string,variant>>")
    members = events.select("event_id", "pet_id", "event_date", panels.alias("panels")).where(F.size("panels") == 1).select(
        "event_id", "pet_id", "event_date", F.explode(F.col("panels")[0]).alias("test", "value"))
    kind = F.schema_of_variant("value")
    numeric = kind.rlike(_NUMERIC_VARIANTS)
    return members.select(
        "event_id", "pet_id", "event_date", "test",
        F.when(numeric, F.col("value").cast("double")).alias("value_numeric"),
        F.when(numeric, F.lit(None).cast("string"))
         .when(kind == "STRING", F.col("value").cast("string"))
         .otherwise(F.to_json("value")).alias("value_text"))


def run_diagnosis_frequency(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis_frequency(read_table(spark, root, "health_events"))


def run_provider_activity(spark: SparkSession, root: str) -> DataFrame:
    return provider_activity(read_table(spark, root, "health_events"))


def run_event_volume_monthly(spark: SparkSession, root: str) -> DataFrame:
    return event_volume_monthly(read_table(spark, root, "health_events"))


def run_upload_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return upload_volume_daily(read_table(spark, root, "media_assets"))


def run_vaccine_history(spark: SparkSession, root: str) -> DataFrame:
    return vaccine_history(read_table(spark, root, "health_events"))


def run_lab_result_values(spark: SparkSession, root: str) -> DataFrame:
    return lab_result_values(read_table(spark, root, "health_events"))


DIAGNOSIS_FREQUENCY_SQL = r"""
WITH d AS (
  SELECT event_id, pet_id, event_date,
         lower(trim(regexp_replace(x, '\s+', ' ', 'g'))) AS diagnosis
  FROM (SELECT event_id, pet_id, event_date, unnest(diagnoses) AS x FROM health_events)
)
SELECT diagnosis, count(DISTINCT event_id) AS events, count(DISTINCT pet_id) AS pets,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM d WHERE diagnosis IS NOT NULL AND diagnosis <> ''
GROUP BY diagnosis
"""

PROVIDER_ACTIVITY_SQL = r"""
WITH e AS (
  SELECT lower(trim(regexp_replace(provider_name, '\s+', ' ', 'g'))) AS provider_key,
         pet_id, event_date
  FROM health_events
)
SELECT provider_key, count(*) AS events, count(DISTINCT pet_id) AS pets,
       max(event_date) AS last_event_date
FROM e WHERE provider_key IS NOT NULL AND provider_key <> ''
GROUP BY provider_key
"""

EVENT_VOLUME_MONTHLY_SQL = """
WITH e AS (
  SELECT date_trunc('month', CAST(created_at AS DATE)) AS month,
         lower(trim(event_type)) AS event_type, pet_id,
         CAST(created_at AS DATE) - event_date AS lag_days
  FROM health_events
)
SELECT CAST(month AS DATE) AS month, event_type, count(*) AS events,
       count(DISTINCT pet_id) AS pets, CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 30) AS late_events
FROM e GROUP BY month, event_type
"""

UPLOAD_VOLUME_DAILY_SQL = """
SELECT upload_date, asset_type, count(*) AS assets,
       CAST(coalesce(sum(file_size_bytes), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE file_size_bytes IS NULL) AS unknown_size,
       count(DISTINCT pet_id) AS pets
FROM media_assets GROUP BY upload_date, asset_type
"""

VACCINE_HISTORY_SQL = """
WITH v AS (
  SELECT pet_id, event_date, lower(trim(x)) AS vaccine
  FROM (SELECT pet_id, event_date, unnest(vaccines) AS x FROM health_events)
)
SELECT pet_id, vaccine, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date) AS doses
FROM v WHERE vaccine IS NOT NULL AND vaccine <> ''
GROUP BY pet_id, vaccine
"""

LAB_RESULT_VALUES_SQL = """
WITH panels AS (
  SELECT event_id, pet_id, event_date, CAST(lab_results AS JSON) AS j
  FROM health_events
  WHERE lab_results IS NOT NULL AND json_valid(lab_results)
    AND json_type(CAST(lab_results AS JSON)) = 'OBJECT'
)
SELECT event_id, pet_id, event_date, m.key AS test,
       CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(m.atom AS DOUBLE) END AS value_numeric,
       CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN NULL
            WHEN m.type = 'VARCHAR' THEN json_extract_string(m.value, '$')
            ELSE CAST(m.value AS VARCHAR) END AS value_text
FROM panels, json_each(panels.j) AS m
"""
