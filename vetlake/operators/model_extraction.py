"""Structured events from record text by a caller's language model.

The model is a function from a pandas Series of prompts to a Series of
answers, called once for each Arrow batch.  Answers are written before they
are read, so a model that answers differently each time still gives one
consistent result.  Without a model, the labelled-field extractor answers in
the same JSON form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.dates import as_of_date
from vetlake.functions.json import strip_code_fence
from vetlake.operators import extract
from vetlake.schemas import ENUMS, HEALTH_EVENTS, MEDICATIONS
from vetlake.session import scratch_dir
from vetlake.sources import sinks
from vetlake.sources.tables import read_table

MEDICATION_LIST = "array<struct<name:string,dosage:string,frequency:string,route:string,duration_days:int>>"
EVENT_FIELDS = {
    "event_type": "string", "event_date": "date", "title": "string", "provider_name": "string",
    "diagnoses": "array<string>", "procedures": "array<string>", "vaccines": "array<string>",
    "medications": MEDICATION_LIST, "notes": "string",
}
EVENT_TYPES = ENUMS[("health_events", "event_type")]
INSTRUCTIONS = f"""Read the veterinary record below and answer with one JSON object.
Members: event_type (one of {', '.join(EVENT_TYPES)}), event_date (yyyy-MM-dd), title, provider_name,
diagnoses, procedures and vaccines (lists of text), medications (list of objects with name, dosage,
frequency, route, duration_days) and notes. Leave out what the record does not say.

Record:
"""


def labelled_answer(text: Column) -> Column:
    """What the labelled-field extractor reads, as a model would answer it."""
    f = extract.labelled_fields(text)
    medication = F.struct(f["med_name"].alias("name"), f["dosage"].alias("dosage"), f["frequency"].alias("frequency"),
                          f["route"].alias("route"), f["duration_days"].alias("duration_days"))
    return F.to_json(F.struct(
        F.lit("vet_visit").alias("event_type"), f["event_date"].cast("string").alias("event_date"),
        extract.title_of(f["diagnosis"], f["med_name"].isNotNull()).alias("title"),
        F.array_compact(F.array(f["diagnosis"])).alias("diagnoses"),
        F.when(f["med_name"].isNotNull(), F.array(medication)).alias("medications")))


def asked(records: DataFrame, model: Callable[[pd.Series], pd.Series] | None) -> DataFrame:
    if model is None:
        return records.withColumn("answer", labelled_answer(F.col("ocr_text")))

    @F.pandas_udf("string")
    def ask(prompts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in prompts:
            yield model(batch)

    return records.withColumn("answer", ask("prompt"))


def read_answers(answers: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the event fields of each ``answer``."""
    reply = extract.strip_ws(F.col("answer"))
    parsed = answers.withColumn("_v", F.try_parse_json(strip_code_fence(reply)))
    v = F.col("_v")

    def text(name: str) -> Column:
        """A member that is a string; null for any other kind."""
        member = F.try_variant_get(v, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))

    def missing(name: str) -> Column:
        return F.coalesce(extract.strip_ws(text(name)), F.lit("")) == ""

    kind = F.lower(extract.strip_ws(text("event_type")))
    date = F.when(text("event_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text("event_date"), "yyyy-MM-dd"))
    reason = (F.when(F.coalesce(reply, F.lit("")) == "", "no_answer")
              .when(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), "not_json")
              .when(missing("event_type") | missing("event_date") | missing("title"), "missing_field")
              .when(~kind.isin(*EVENT_TYPES), "bad_type").when(date.isNull(), "bad_date"))
    values = {"event_type": kind, "event_date": date}
    for name, kind_of in EVENT_FIELDS.items():
        if name not in values:
            value = F.try_variant_get(v, f"$.{name}", kind_of)
            values[name] = F.coalesce(value, F.array().cast(kind_of)) if kind_of.startswith("array") else value
    out = parsed.withColumn("reject_reason", reason)
    return out.select(*answers.columns, "reject_reason",
                      *[F.when(F.col("reject_reason").isNull(), value).alias(name) for name, value in
                        ((name, values[name]) for name in EVENT_FIELDS)])


def extract_with_model(assets: DataFrame, model: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Prompt, answer, reject reason and event fields of every PDF record with text."""
    records = assets.where("asset_type = 'pdf' and ocr_text != ''").select(
        "asset_id", "pet_id", "ocr_text", F.concat(F.lit(INSTRUCTIONS), "ocr_text").alias("prompt"))
    answers = sinks.materialize(asked(records, model), "model-answers")
    return read_answers(answers)


def save_events(spark: SparkSession, read: DataFrame, store: str, as_of: Column) -> None:
    """Append accepted events and their medications, and keep rejected
    answers, under ``store``.  Ids come from the asset: a rerun adds nothing."""
    good = read.where("reject_reason is null")
    sinks.append_new(spark, extract.event_rows(good), store + "/health_events", "event_id",
                     HEALTH_EVENTS.partition_column, HEALTH_EVENTS.cluster)
    given = good.select("asset_id", "pet_id", "event_date", F.posexplode("medications").alias("number", "m")).select(
        "asset_id", "pet_id", "event_date", "number", F.col("m.name").alias("med_name"), "m.dosage", "m.frequency", "m.route",
        "m.duration_days")
    sinks.append_new(spark, extract.medication_rows(extract.medications_from_events(given, as_of)),
                     store + "/medications", "medication_id", MEDICATIONS.partition_column, MEDICATIONS.cluster)
    sinks.append_new(spark, read.where("reject_reason is not null").select("asset_id", "answer", "reject_reason"),
                     store + "/rejected_answers", "asset_id")


def run_extract_with_model(spark: SparkSession, root: str, model: Callable[[pd.Series], pd.Series] | None = None,
                           as_of=None) -> DataFrame:
    """Extract all stored PDF records into a fresh store."""
    read = sinks.materialize(extract_with_model(read_table(spark, root, "media_assets"), model), "model-events")
    save_events(spark, read, scratch_dir(spark, "extract-with-model"), as_of_date(spark, as_of))
    return read.drop("ocr_text")
