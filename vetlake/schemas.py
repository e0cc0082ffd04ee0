"""One registry for the record tables: columns, required columns, keys, date
layout, clustering and value domains.

Table creation, contract enforcement, the quality report and the readers all
take their facts from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: str
    required: tuple[str, ...]
    partition_column: str | None = None     # date column the table is laid out by
    partition_source: str | None = None     # column it is derived from, if any
    cluster: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        """Column names in order, read from the DDL without a Spark session."""
        names, depth, start = [], 0, 0
        for i, ch in enumerate(self.ddl + ","):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                names.append(self.ddl[start:i].split()[0])
                start = i + 1
        return names


PETS = TableSpec(
    "pets",
    "pet_id string, owner_id string, name string, species string, breed string, "
    "sex string, neutered boolean, date_of_birth date, weight_kg double, "
    "colour string, microchip_id string, allergies array<string>, "
    "chronic_conditions array<string>, primary_vet string, "
    "created_at timestamp, updated_at timestamp",
    key="pet_id",
    required=("pet_id", "owner_id", "name", "species", "created_at", "updated_at"),
)

HEALTH_EVENTS = TableSpec(
    "health_events",
    "event_id string, pet_id string, event_date date, event_type string, "
    "title string, description string, provider_name string, "
    "diagnoses array<string>, procedures array<string>, vaccines array<string>, "
    "lab_results string, notes string, source_doc_id string, "
    "extraction_confidence double, created_at timestamp",
    key="event_id",
    required=("event_id", "pet_id", "event_date", "event_type", "title", "created_at"),
    partition_column="event_date",
    cluster=("pet_id", "event_type"),
)

MEDICATIONS = TableSpec(
    "medications",
    "medication_id string, pet_id string, name string, dosage string, "
    "frequency string, route string, start_date date, end_date date, "
    "prescribing_vet string, indication string, notes string, "
    "is_active boolean, created_at timestamp, updated_at timestamp",
    key="medication_id",
    required=("medication_id", "pet_id", "name", "start_date", "is_active",
              "created_at", "updated_at"),
    partition_column="start_date",
    cluster=("pet_id",),
)

MEDIA_ASSETS = TableSpec(
    "media_assets",
    "asset_id string, pet_id string, asset_type string, upload_date date, "
    "gcs_uri string, filename string, file_size_bytes bigint, mime_type string, "
    "caption string, auto_tags array<string>, embedding_id string, "
    "ocr_text string, taken_at timestamp, location string, "
    "dlp_scanned boolean, dlp_findings string, created_at timestamp",
    key="asset_id",
    required=("asset_id", "pet_id", "asset_type", "upload_date", "gcs_uri",
              "filename", "created_at"),
    partition_column="upload_date",
    cluster=("pet_id", "asset_type"),
    defaults={"dlp_scanned": False},
)

DAILY_LOGS = TableSpec(
    "daily_logs",
    "log_id string, pet_id string, log_date date, log_type string, "
    "value_numeric double, value_text string, unit string, source string, "
    "created_at timestamp",
    key="log_id",
    required=("log_id", "pet_id", "log_date", "log_type", "created_at"),
    partition_column="log_date",
    cluster=("pet_id", "log_type"),
)

TRIAGE_SESSIONS = TableSpec(
    "triage_sessions",
    "session_id string, pet_id string, created_at timestamp, user_query string, "
    "retrieved_doc_ids array<string>, augmented_prompt string, "
    "gemini_response string, urgency_level string, parsed_causes array<string>, "
    "recommended_action string, model_version string, latency_ms bigint, "
    "retrieval_score_avg double",
    key="session_id",
    required=("session_id", "pet_id", "created_at", "user_query"),
    partition_column="created_date",
    partition_source="created_at",
    cluster=("pet_id",),
)

RECORD_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (PETS, HEALTH_EVENTS, MEDICATIONS, MEDIA_ASSETS,
                        DAILY_LOGS, TRIAGE_SESSIONS)
}

# Intake and index tables: schemas the jobs rely on.
INTAKE_DDL = {
    "upload_requests": "request_id bigint, pet_id string, local_path string, "
                       "requested_at timestamp",
    "file_listing": "path string, modification_time timestamp, length bigint",
    "trigger_messages": "message_id bigint, publish_time timestamp, "
                        "received_at timestamp, delivery_attempt int, data string",
    "ocr_pages": "gcs_uri string, page_no int, text string, confidence double, "
                 "processed_at timestamp",
    "kb_articles": "article_id string, title string, body string, lang string, "
                   "source_name string, fetched_at timestamp",
    "vector_index": "embedding_id string, source_type string, source_id string, "
                    "vector array<float>, model_version string, updated_at timestamp",
}

# Value domains of enum-like columns, as the record schema documents them.
# The asset list includes 'other' (what the upload tool assigns) and the
# route list 'other' (what the extraction schema allows).
ENUMS = {
    ("pets", "sex"): ("male", "female", "unknown"),
    ("health_events", "event_type"): ("vet_visit", "vaccine", "lab", "procedure", "diagnosis"),
    ("medications", "route"): ("oral", "topical", "injection", "other"),
    ("media_assets", "asset_type"): ("photo", "pdf", "video", "audio", "other"),
    ("daily_logs", "log_type"): ("feeding", "weight", "behaviour", "note", "symptom"),
    ("triage_sessions", "urgency_level"): ("emergency", "urgent", "monitor", "routine"),
}

URGENCY_LEVELS = ENUMS[("triage_sessions", "urgency_level")]

# Vector store layout.
VECTOR_DIM = 64
CURRENT_EMBEDDING_MODEL = "hash64-v2"
