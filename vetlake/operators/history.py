"""Per-pet history: unified timeline, document lineage, prescriptions in
force, treatment courses, retry-copy removal and triage follow-ups.

Lookups by date work on days, not on rows: each distinct (pet_id, day) is
looked up once, in one summary per pet and day, and the rows then join their
day.  So a pet that owns a large share of the rows brings no more work than it
has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetlake.functions.dates import utc_date
from vetlake.functions.text import norm_lower
from vetlake.schemas import HEALTH_EVENTS
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

# Far-future date standing for an open prescription end.
OPEN_END = "9999-12-31"


def full_timeline(events: DataFrame, medications: DataFrame, logs: DataFrame,
                  pet_id: str | None = None) -> DataFrame:
    """One history across events, prescriptions and (de-duplicated) diary rows."""
    if pet_id is not None:
        events = events.where(F.col("pet_id") == pet_id)
        medications = medications.where(F.col("pet_id") == pet_id)
        logs = logs.where(F.col("pet_id") == pet_id)
    e = events.select("pet_id", F.col("event_date").alias("entry_date"),
                      F.lit("event").alias("kind"), F.col("event_id").alias("entry_id"),
                      F.col("title").alias("summary"))
    m = medications.select("pet_id", F.col("start_date").alias("entry_date"),
                           F.lit("medication").alias("kind"),
                           F.col("medication_id").alias("entry_id"),
                           F.col("name").alias("summary"))
    lg = logs.select("log_id", "pet_id", "log_date", "log_type").dropDuplicates(["log_id"])
    lg = lg.select("pet_id", F.col("log_date").alias("entry_date"), F.lit("log").alias("kind"),
                   F.col("log_id").alias("entry_id"), norm_lower("log_type").alias("summary"))
    return e.unionByName(m).unionByName(lg)


def event_sources(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Every event with the asset its ``source_doc_id`` names, when it exists.

    Events without a usable source id (most of them: '' or NULL) skip the
    join entirely, so that hot key never reaches a shuffle."""
    e = events.select("event_id", "source_doc_id")
    linkable = F.col("source_doc_id").isNotNull() & (F.col("source_doc_id") != "")
    a = assets.select(F.col("asset_id").alias("source_doc_id"), "asset_type", "filename",
                      "upload_date", "gcs_uri", F.lit(True).alias("source_found"))
    linked = e.where(linkable).join(a, "source_doc_id", "left")
    unlinked = e.where(~linkable).select(
        "event_id", "source_doc_id", F.lit(None).cast("string").alias("asset_type"),
        F.lit(None).cast("string").alias("filename"), F.lit(None).cast("date").alias("upload_date"),
        F.lit(None).cast("string").alias("gcs_uri"), F.lit(None).cast("boolean").alias("source_found"))
    out = linked.unionByName(unlinked)
    return out.select("event_id", "source_doc_id",
                      F.coalesce("source_found", F.lit(False)).alias("source_found"),
                      "asset_type", "filename", "upload_date", "gcs_uri")


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def nearest_entry(days: DataFrame, entries: DataFrame, following: bool = False) -> DataFrame:
    """For each distinct (pet_id, day) of ``days``, the ``value`` of the pet's
    last entry up to that day, or of the first one from it on if ``following``.
    ``entries`` (pet_id, day, value) has one row per pet and day."""
    asked = days.select("pet_id", "day").distinct()
    marks = entries.select("pet_id", "day", "value", F.lit(False).alias("asked")).union(
        asked.select("pet_id", "day", F.lit(None), F.lit(True)))
    order = F.col("day").desc() if following else F.col("day").asc()
    so_far = Window.partitionBy("pet_id").orderBy(order, "asked").rowsBetween(Window.unboundedPreceding, 0)
    return marks.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).where("asked").drop("asked")


def prescriptions_on(days: DataFrame, medications: DataFrame) -> DataFrame:
    """For each distinct (pet_id, day) of ``days``, the prescriptions of that
    pet covering the day: ``active_count`` and the sorted distinct normalised
    ``medication_names``."""
    asked = days.select("pet_id", "day").where("day is not null").distinct()
    first, last = asked.agg(F.min("day"), F.max("day")).first()
    m = medications.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    # The count on a day is the sum of all starts and ends up to it.
    one = F.when(F.col("medication_id").isNotNull(), 1).otherwise(0)
    changes = m.select("pet_id", F.col("start_date").alias("day"), one.alias("change"), F.lit(False).alias("asked")).union(
        m.where("end_date is not null").select("pet_id", F.date_add("end_date", 1), -one, F.lit(False))).union(
        asked.select("pet_id", "day", F.lit(0), F.lit(True)))
    changes = changes.groupBy("pet_id", "day").agg(F.sum("change").alias("change"), F.bool_or("asked").alias("asked"))
    so_far = Window.partitionBy("pet_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.withColumn("active_count", F.sum("change").over(so_far)).where("asked").select(
        "pet_id", "day", "active_count", _month_index(F.col("day")).alias("month"))
    # A name covers the days of its courses, each met in the months that it spans.
    start = F.greatest(F.col("course_start"), F.lit(first).cast("date"))
    end = F.least(F.col("course_end"), F.lit(last).cast("date"))
    spans = medication_courses(medications).where(start <= end).select(
        F.col("pet_id").alias("owner"), "drug", start.alias("from"), end.alias("to"),
        F.explode(F.sequence(_month_index(start), _month_index(end))).alias("in_month"))
    met = (F.col("pet_id") == F.col("owner")) & (F.col("month") == F.col("in_month")) & F.col("day").between(F.col("from"), F.col("to"))
    return counted.join(spans.hint("merge"), met, "left").groupBy("pet_id", "day").agg(
        F.max("active_count").alias("active_count"), F.sort_array(F.collect_set("drug")).alias("medication_names"))


def medications_at_event(events: DataFrame, medications: DataFrame) -> DataFrame:
    """For each event, the prescriptions covering its date: count and sorted
    distinct normalised names."""
    e = events.select("event_id", "pet_id", "event_date")
    found = prescriptions_on(e.withColumnRenamed("event_date", "day"), medications).withColumnRenamed("day", "event_date")
    return e.join(found.hint("merge"), ["pet_id", "event_date"], "left").select(
        "event_id", "pet_id", "event_date", F.coalesce("active_count", F.lit(0)).alias("active_count"),
        F.coalesce("medication_names", F.array().cast("array<string>")).alias("medication_names"))


def medication_courses(medications: DataFrame) -> DataFrame:
    """Successive prescriptions of one drug merged while each starts on or
    before the day after the course's current end; an open one keeps the
    course open.

    The running "course reaches until" date and the running course number
    are two-level: computed within each (pet, drug, start month) and
    combined with the totals of earlier months, so no window partition holds
    more than one month of one pet's prescriptions of a drug."""
    m = medications.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    m = m.select("pet_id", norm_lower("name").alias("drug"), "medication_id", "start_date",
                 "end_date", F.coalesce("end_date", F.lit(OPEN_END).cast("date")).alias("end_k"),
                 _month_index(F.col("start_date")).alias("m"))
    key = ["pet_id", "drug"]
    before = Window.unboundedPreceding
    in_month = Window.partitionBy(*key, "m").orderBy("start_date", "end_k", "medication_id")
    by_month = Window.partitionBy(*key).orderBy("m")
    # Furthest end among earlier months, then among earlier rows of the month.
    month_max = m.groupBy(*key, "m").agg(F.max("end_k").alias("mx")).withColumn(
        "prior", F.max("mx").over(by_month.rowsBetween(before, -1)))
    m = m.join(month_max.select(*key, "m", "prior").hint("merge"), [*key, "m"])
    reach = F.greatest(F.col("prior"), F.max("end_k").over(in_month.rowsBetween(before, -1)))
    starts = F.when(reach.isNull() | (F.col("start_date") > F.date_add(reach, 1)), 1).otherwise(0)
    m = m.withColumn("new_course", starts)
    # Course number: starts in earlier months plus starts so far in this month.
    month_starts = m.groupBy(*key, "m").agg(F.sum("new_course").alias("s")).withColumn(
        "offset", F.coalesce(F.sum("s").over(by_month.rowsBetween(before, -1)), F.lit(0)))
    m = m.join(month_starts.select(*key, "m", "offset").hint("merge"), [*key, "m"]).withColumn(
        "course", F.col("offset") + F.sum("new_course").over(in_month.rowsBetween(before, 0)))
    out = m.groupBy("pet_id", "drug", "course").agg(
        F.min("start_date").alias("course_start"),
        F.max("end_date").alias("end_date"),
        F.bool_or(F.col("end_date").isNull()).alias("is_open"),
        F.count("*").alias("prescriptions"))
    return out.select("pet_id", "drug", "course_start",
                      F.when(~F.col("is_open"), F.col("end_date")).alias("course_end"), "prescriptions")


_COPY_FIELDS = [c for c in HEALTH_EVENTS.columns if c not in ("event_id", "created_at")]


def content_key(df: DataFrame):
    """A 256-bit digest of every event field except id and creation time.
    JSON of the struct is unambiguous: nulls are written, arrays keep order."""
    return F.sha2(F.to_json(F.struct(*_COPY_FIELDS), {"ignoreNullFields": "false"}), 256)


def dedupe_health_events(events: DataFrame) -> DataFrame:
    """One row per group of retry copies: the earliest-created event kept,
    and how many copies it replaces.  Only a digest of the content is
    shuffled, never the (possibly long) text itself."""
    keyed = events.select("event_id", "pet_id", "event_date", "created_at",
                          content_key(events).alias("content"))
    first = F.min(F.struct("created_at", "event_id"))
    out = keyed.groupBy("content", "pet_id", "event_date").agg(
        first.alias("kept"), (F.count("*") - 1).alias("copies"))
    return out.select(F.col("kept.event_id").alias("kept_event_id"), "pet_id", "event_date",
                      "copies")


def triage_outcomes(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Each session's first health event of the pet within 30 days."""
    s = sessions.select("session_id", "pet_id", utc_date("created_at").alias("day"))
    first = events.groupBy("pet_id", F.col("event_date").alias("day")).agg(
        F.min(F.struct("event_id", "event_type")).alias("e"))
    entries = first.select("pet_id", "day", F.struct("day", "e.event_id", "e.event_type").alias("value"))
    # Merged, since the sizes of compressed files would suggest a broadcast.
    out = s.join(nearest_entry(s, entries, following=True).hint("merge"), ["pet_id", "day"], "left")
    wait = F.datediff(F.col("value.day"), F.col("day"))
    out = out.select("session_id", F.when(wait <= 30, F.col("value")).alias("n"), wait.alias("wait"))
    return out.select("session_id", F.col("n.event_id").alias("next_event_id"),
                      F.col("n.event_type").alias("next_event_type"),
                      F.when(F.col("wait") <= 30, F.col("wait")).alias("days_to_event"))


def run_full_timeline(spark: SparkSession, root: str, pet_id: str | None = None) -> DataFrame:
    return full_timeline(read_table(spark, root, "health_events"),
                         read_table(spark, root, "medications"),
                         read_table(spark, root, "daily_logs"), pet_id)


def run_event_sources(spark: SparkSession, root: str) -> DataFrame:
    return event_sources(read_table(spark, root, "health_events"),
                         read_table(spark, root, "media_assets"))


def run_medications_at_event(spark: SparkSession, root: str) -> DataFrame:
    return medications_at_event(read_table(spark, root, "health_events"),
                                read_table(spark, root, "medications"))


def run_medication_courses(spark: SparkSession, root: str) -> DataFrame:
    return medication_courses(read_table(spark, root, "medications"))


def run_dedupe_health_events(spark: SparkSession, root: str) -> DataFrame:
    """Kept events; the events table without removed copies is written to a
    fresh run folder."""
    events = read_table(spark, root, "health_events")
    kept = dedupe_health_events(events)
    out = scratch_dir(spark, "dedupe_health_events")
    survivors = events.join(kept.select(F.col("kept_event_id").alias("event_id")),
                            "event_id", "left_semi")
    sinks.write_table(survivors, out + "/health_events", HEALTH_EVENTS.partition_column,
                      HEALTH_EVENTS.cluster)
    return kept


def run_triage_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return triage_outcomes(read_table(spark, root, "triage_sessions"),
                           read_table(spark, root, "health_events"))


FULL_TIMELINE_SQL = """
SELECT pet_id, event_date AS entry_date, 'event' AS kind, event_id AS entry_id, title AS summary
FROM health_events
UNION ALL
SELECT pet_id, start_date, 'medication', medication_id, name FROM medications
UNION ALL
SELECT pet_id, log_date, 'log', log_id, lower(trim(log_type))
FROM (SELECT DISTINCT * FROM daily_logs)
"""

EVENT_SOURCES_SQL = """
SELECT e.event_id, e.source_doc_id, a.asset_id IS NOT NULL AS source_found,
       a.asset_type, a.filename, a.upload_date, a.gcs_uri
FROM health_events e
LEFT JOIN media_assets a ON a.asset_id = e.source_doc_id AND e.source_doc_id <> ''
"""

MEDICATIONS_AT_EVENT_SQL = """
SELECT e.event_id, e.pet_id, e.event_date, count(m.medication_id) AS active_count,
       coalesce(list_sort(list_distinct(list(lower(trim(m.name))))), []) AS medication_names
FROM health_events e
LEFT JOIN medications m
  ON m.pet_id = e.pet_id AND m.start_date <= e.event_date
 AND (m.end_date IS NULL OR m.end_date >= e.event_date)
 AND (m.end_date IS NULL OR m.end_date >= m.start_date)
GROUP BY e.event_id, e.pet_id, e.event_date
"""

MEDICATION_COURSES_SQL = """
WITH m AS (
  SELECT pet_id, lower(trim(name)) AS drug, medication_id, start_date, end_date,
         coalesce(end_date, DATE '9999-12-31') AS end_k
  FROM medications WHERE end_date IS NULL OR end_date >= start_date
), r AS (
  SELECT *, max(end_k) OVER (PARTITION BY pet_id, drug ORDER BY start_date, end_k, medication_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM m
), c AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + INTERVAL 1 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY pet_id, drug ORDER BY start_date, end_k, medication_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS course
  FROM r
)
SELECT pet_id, drug, min(start_date) AS course_start,
       CASE WHEN max(end_k) = DATE '9999-12-31' THEN NULL ELSE max(end_k) END AS course_end,
       count(*) AS prescriptions
FROM c GROUP BY pet_id, drug, course
"""

DEDUPE_HEALTH_EVENTS_SQL = """
SELECT arg_min(event_id, (created_at, event_id)) AS kept_event_id, pet_id, event_date,
       count(*) - 1 AS copies
FROM health_events
GROUP BY pet_id, event_date, event_type, title, description, provider_name, diagnoses,
         procedures, vaccines, lab_results, notes, source_doc_id, extraction_confidence
"""

TRIAGE_OUTCOMES_SQL = """
WITH s AS (SELECT session_id, pet_id, CAST(created_at AS DATE) AS day FROM triage_sessions),
h AS (
  SELECT s.session_id, arg_min(e.event_id, (e.event_date, e.event_id)) AS next_event_id,
         arg_min(e.event_type, (e.event_date, e.event_id)) AS next_event_type,
         CAST(min(e.event_date) - min(s.day) AS INTEGER) AS days_to_event
  FROM s JOIN health_events e
    ON e.pet_id = s.pet_id AND e.event_date BETWEEN s.day AND s.day + INTERVAL 30 DAY
  GROUP BY s.session_id
)
SELECT s.session_id, h.next_event_id, h.next_event_type, h.days_to_event
FROM s LEFT JOIN h USING (session_id)
"""
