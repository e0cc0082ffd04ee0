"""vetlake: pet health record ingestion and analytics on Apache Spark.

Every job is a DataFrame plan over the record tables (pets, health_events,
medications, media_assets, daily_logs, triage_sessions) and their intake
tables (upload requests, file listings, trigger messages, recognised pages,
knowledge-base articles and the vector upsert log). Jobs never collect data to
the driver; side outputs are written as partitioned Parquet tables.
"""

__all__ = ["session", "schemas"]
