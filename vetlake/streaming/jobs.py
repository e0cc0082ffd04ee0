"""Structured Streaming jobs over files arriving in a folder.

Every job reads its source with ``readStream`` (Parquet files with a fixed
schema), writes through ``foreachBatch`` into keyed tables, and records its
progress in a checkpoint folder, so a stop and restart resumes where it left
off.  Nothing is dropped for lateness: de-duplication is done against what is
already written (an anti-join on the key), never with a watermark, and a
replayed micro-batch overwrites only its own partial results.

* ``daily_logs_stream``: diary entries appended once per ``log_id`` into the
  date-partitioned log table.
* ``trigger_counts_stream``: hourly message counts; per micro-batch the
  additive counts and the distinct keys of each hour are stored under the
  batch id, and the final counts merge them.
* ``triage_stats_stream``: sessions kept once per ``session_id``; the audit
  statistics are computed from that table.
* ``ingest_stream``: the batch ingestion applied to each micro-batch.  Keyed
  state holds the earliest announcement of each asset; only assets with a new
  earliest one are stored (again), so all tables equal those of one batch run
  over all messages, and no batch reads earlier messages.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructType, _parse_datatype_string

from vetlake.functions.json import plain_or_base64_json
from vetlake.operators import triage
from vetlake.plans import ingest
from vetlake.schemas import DAILY_LOGS, INTAKE_DDL, MEDIA_ASSETS, TRIAGE_SESSIONS
from vetlake.sources import sinks


# An announcement, in the order by which the earliest one is chosen.
ANNOUNCED = StructType().add("published", LongType()).add("message_id", LongType())
for _name in ingest.MESSAGE_FIELDS:
    ANNOUNCED = ANNOUNCED.add(_name, StringType())
ANNOUNCED = ANNOUNCED.add("again", BooleanType())


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None = None,
         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _source(spark: SparkSession, schema, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def daily_logs_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                      max_files: int | None = None, **trigger) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows with the same log_id are copies, so they share their date.
        sinks.append_new(spark, batch, table, "log_id", DAILY_LOGS.partition_column,
                         DAILY_LOGS.cluster, dated_keys=True)
    return _run(_source(spark, DAILY_LOGS.schema, source_dir, max_files), write, checkpoint,
                **trigger)


def _hour(c):
    return F.date_trunc("hour", c)


def trigger_counts_stream(spark: SparkSession, source_dir: str, state: str, checkpoint: str,
                          max_files: int | None = None, **trigger) -> StreamingQuery:
    schema = _parse_datatype_string(INTAKE_DDL["trigger_messages"])

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(_hour(F.col("publish_time")).alias("window_start"), "message_id",
                         "delivery_attempt",
                         F.try_variant_get(F.try_parse_json(plain_or_base64_json(F.col("data"))),
                                           "$.asset_id", "string").alias("asset_id"))
        b = sinks.materialize(b, "trigger-batch")
        counts = b.groupBy("window_start").agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("delivery_attempt") > 1).alias("redeliveries"))
        keys = b.select("window_start", F.lit("message").alias("kind"),
                        F.col("message_id").cast("string").alias("key")).unionByName(
            b.where(F.col("asset_id").isNotNull()).select(
                "window_start", F.lit("asset").alias("kind"), F.col("asset_id").alias("key"))
        ).distinct()
        for name, df in (("counts", counts), ("keys", keys)):
            df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state}/{name}")
    return _run(_source(spark, schema, source_dir, max_files), write, checkpoint, **trigger)


def trigger_counts(spark: SparkSession, state: str) -> DataFrame:
    """Hourly counts merged from every micro-batch's partial results."""
    counts = spark.read.parquet(f"{state}/counts").groupBy("window_start").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("redeliveries").cast("long").alias("redeliveries"))
    keys = spark.read.parquet(f"{state}/keys").select("window_start", "kind", "key").distinct()
    distinct = keys.groupBy("window_start").agg(
        F.count_if(F.col("kind") == "message").alias("messages"),
        F.count_if(F.col("kind") == "asset").alias("assets"))
    return counts.join(distinct, "window_start", "left").select(
        "window_start", F.coalesce("messages", F.lit(0)).alias("messages"), "deliveries",
        "redeliveries", F.coalesce("assets", F.lit(0)).alias("assets"))


def triage_stats_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                        max_files: int | None = None, **trigger) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_new(spark, batch.select("session_id", "model_version", "urgency_level",
                                             "latency_ms", "retrieval_score_avg"),
                         table, "session_id")
    return _run(_source(spark, TRIAGE_SESSIONS.schema, source_dir, max_files), write, checkpoint,
                **trigger)


def triage_stats(spark: SparkSession, table: str) -> DataFrame:
    return triage.triage_audit_stats(spark.read.parquet(table))


class EarliestDelivery(StatefulProcessor):
    """Remembers the earliest announcement of each asset, and passes on those
    that are earlier than what it knew; ``again`` if it had passed on another."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("earliest", StructType([f for f in ANNOUNCED if f.name != "again"]))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        def order(values):
            return [(x is not None, x) if x is not None else (False,) for x in values]     # null comes first

        first = min((tuple(row) for row in rows), key=order)
        known = self.known.get()
        if known is None or order(first) < order(known):
            self.known.update(first)
            yield Row(**dict(zip(ANNOUNCED.names, (*first, known is not None))))

    def close(self) -> None:
        pass


def ingest_stream(spark: SparkSession, source_dir: str, pages: DataFrame, store: str, checkpoint: str,
                  max_files: int | None = None, stored: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Ingest announcements as they arrive.  ``stored`` are assets from before;
    those that are announced again keep their caption, tags and the like."""
    schema = _parse_datatype_string(INTAKE_DDL["trigger_messages"])
    decoded = ingest.decode_messages(_source(spark, schema, source_dir, max_files))
    valid = F.col("reject_reason").isNull()
    announced = decoded.where(valid).select(F.unix_micros("publish_time").alias("published"), "message_id", *ingest.MESSAGE_FIELDS)
    earliest = announced.groupBy("asset_id").transformWithState(
        EarliestDelivery(), ANNOUNCED, outputMode="Append", timeMode="None")
    rejected = decoded.where(~valid).select("publish_time", "message_id", "asset_id", "reject_reason", "data")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sinks.materialize(batch, "announced")
        firsts = rows.where("reject_reason is null").withColumn("publish_time", F.timestamp_micros("published"))
        known = sinks.read_existing(spark, store + "/media_assets", MEDIA_ASSETS.schema)
        if stored is not None:
            before = stored.select(*MEDIA_ASSETS.columns)
            known = before if known is None else known.select(*MEDIA_ASSETS.columns).union(before.join(known, "asset_id", "left_anti").select(*MEDIA_ASSETS.columns))
        ingest.store_assets(spark, ingest.with_texts(firsts, pages), rows.where("reject_reason is not null"), store, stored=known,
                            renewed=firsts.where("again").select("asset_id"))

    # The state store must be one that can hold more than fits in memory.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _run(earliest.unionByName(rejected, allowMissingColumns=True), write, checkpoint, **trigger)
    finally:
        spark.conf.set(provider, before)


def ingested(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store + "/ingested_assets").select(*ingest.ASSET_COLUMNS)
