"""Shareable copies without personal data, and erasure of an owner on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.patterns import PII_RULES
from vetlake.functions.vectors import bind
from vetlake.plans.ingest import decode_messages
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table, table_path

MASK = "[REDACTED]"
SPANS = "array<struct<start:int,end:int>>"
PER_PET_TABLES = ("pets", "health_events", "medications", "media_assets", "daily_logs", "triage_sessions",
                  "upload_requests")


def quote_spans(text: Column) -> Column:
    """Where the quotes of all findings stand, as character positions.

    The text between matches (``split``) and the matches themselves add up to
    each match's end, and every rule's quote ends where its match ends.
    """
    per_rule = []
    for _, pattern, group, _ in PII_RULES:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("match"),
                             F.regexp_extract_all(text, F.lit(pattern), group).alias("quote"))

        def step(acc: Column, part: Column) -> Column:
            end = acc["end"] + F.length(part["0"]) + F.length(part["1"])
            span = F.struct((end - F.length(part["2"])).alias("start"), end.alias("end"))
            return F.struct(end.alias("end"), F.array_append(acc["spans"], span).cast(SPANS).alias("spans"))

        named = F.transform(parts, lambda p: p).cast("array<struct<`0`:string,`1`:string,`2`:string>>")
        start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
        per_rule.append(F.aggregate(named, start, step, lambda acc: acc["spans"]))
    return F.concat(*per_rule)


def merged_spans(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch joined."""
    def step(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.array_append(F.slice(acc, 1, F.size(acc) - 1), longer).cast(SPANS)) \
                .otherwise(F.array_append(acc, span).cast(SPANS))
    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), step)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK)).alias("out"),
        s["end"].alias("at")), lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def redact_records(assets: DataFrame) -> DataFrame:
    """Record texts with every personal character masked; a narrow map."""
    masked = bind(merged_spans(quote_spans(F.col("ocr_text"))), lambda spans: F.struct(
        redacted(F.col("ocr_text"), spans).alias("text"), F.size(spans).alias("masks")))
    return assets.where("ocr_text is not null").select("asset_id", "pet_id", masked.alias("m")).select(
        "asset_id", "pet_id", F.col("m.text").alias("redacted_text"), F.col("m.masks").cast("int").alias("masks"))


def run_redact_records(spark: SparkSession, root: str) -> DataFrame:
    """The shareable copy, written apart from the stored records."""
    return sinks.materialize(redact_records(read_table(spark, root, "media_assets")), "redacted-records")


def without_owner(tables: dict[str, DataFrame], owner_id: str | None) -> dict[str, DataFrame]:
    """Every table without the rows about the owner's pets.

    Messages and recognised pages go by the pet or the object they name, and
    vectors by the asset, event or session they were made from.
    """
    pets = tables["pets"].where(F.col("owner_id") == F.lit(owner_id)).select("pet_id").distinct()
    kept = {name: tables[name].join(pets, "pet_id", "left_anti").select(tables[name].columns) for name in PER_PET_TABLES}

    messages = decode_messages(tables["trigger_messages"])
    kept["trigger_messages"] = messages.join(pets, "pet_id", "left_anti").select(tables["trigger_messages"].columns)

    gone = {name: tables[name].join(pets, "pet_id", "left_semi") for name in ("media_assets", "health_events", "triage_sessions")}
    objects = gone["media_assets"].select("gcs_uri").union(messages.join(pets, "pet_id", "left_semi").select("gcs_uri"))
    kept["ocr_pages"] = tables["ocr_pages"].join(objects.distinct(), "gcs_uri", "left_anti").select(tables["ocr_pages"].columns)

    sources = gone["media_assets"].select(F.col("asset_id").alias("source_id")).union(
        gone["health_events"].select("event_id")).union(gone["triage_sessions"].select("session_id")).distinct()
    of_owner = F.col("gone") & (F.col("source_type") != "kb")
    kept["vector_index"] = tables["vector_index"].join(sources.withColumn("gone", F.lit(True)), "source_id", "left").where(
        ~F.coalesce(of_owner, F.lit(False))).select(tables["vector_index"].columns)
    return kept


def busiest_owner(pets: DataFrame) -> str | None:
    row = pets.groupBy("owner_id").count().orderBy(F.col("count").desc(), "owner_id").first()
    return row["owner_id"] if row else None


def erase_owner(spark: SparkSession, root: str, target: str, owner_id: str | None) -> DataFrame:
    """Rewrite all tables under ``root`` to ``target`` without the owner's
    data; returns the rows removed and kept for each table."""
    names = (*PER_PET_TABLES, "trigger_messages", "ocr_pages", "vector_index")
    tables = {name: read_table(spark, root, name) for name in names}
    report = []
    for name, rows in without_owner(tables, owner_id).items():
        rows.write.parquet(table_path(target, name))
        kept = read_table(spark, target, name).count()
        report.append((name, tables[name].count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")


def run_erase_owner(spark: SparkSession, root: str, owner_id: str | None = None) -> DataFrame:
    """Erase an owner, by default the one with most pets, in a fresh copy of the tables."""
    owner_id = owner_id or busiest_owner(read_table(spark, root, "pets"))
    return erase_owner(spark, root, scratch_dir(spark, "erase-owner"), owner_id)
