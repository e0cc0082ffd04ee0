"""Table creation is idempotent; near-duplicate pairs match a full scan."""

import tempfile

from vetlake.operators import similarity
from vetlake.plans import tables
from vetlake.sources.tables import read_table


def test_create_tables_idempotent(spark, sf001):
    loc = tempfile.mkdtemp(prefix="ns-")
    first = sorted(tables.run_create_tables(spark, sf001, "vetlake_test_ns", loc).collect())
    again = sorted(tables.run_create_tables(spark, sf001, "vetlake_test_ns", loc).collect())
    assert first == again
    names = {r.table_name for r in first}
    assert names == {"pets", "health_events", "medications", "media_assets", "daily_logs",
                     "triage_sessions"}
    pets = read_table(spark, sf001, "pets")
    got = [(r.column_name, r.data_type) for r in sorted(
        (r for r in first if r.table_name == "pets"), key=lambda r: r.ordinal)]
    assert got == [(f.name, f.dataType.simpleString()) for f in pets.schema.fields]
    req = {r.column_name for r in first if r.table_name == "health_events" and not r.nullable}
    assert req == {"event_id", "pet_id", "event_date", "event_type", "title", "created_at"}
    assert spark.sql("SHOW TABLES IN vetlake_test_ns").count() == 6
    spark.sql("INSERT INTO vetlake_test_ns.media_assets (asset_id, pet_id, asset_type, upload_date, "
              "gcs_uri, filename, created_at) VALUES ('a', 'p', 'pdf', DATE'2025-01-01', 'u', 'f', "
              "TIMESTAMP'2025-01-01 00:00:00')")
    assert spark.sql("SELECT dlp_scanned FROM vetlake_test_ns.media_assets").first()[0] is False


def py_shingles(text):
    words = text.lower().split()
    if len(words) < 5:
        return {" ".join(words)}
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_match_full_scan(spark, sf01):
    assets = read_table(spark, sf01, "media_assets")
    docs = [(r.asset_id, r.pet_id, py_shingles(r.ocr_text)) for r in assets.collect()
            if r.asset_type == "pdf" and r.ocr_text]
    want = {}
    for i, (a, pa, sa) in enumerate(docs):
        for b, pb, sb in docs[i + 1:]:
            s = len(sa & sb) / len(sa | sb)
            if s >= 0.8:
                want[tuple(sorted((a, b)))] = s
    got = {(r.asset_a, r.asset_b): r.similarity
           for r in similarity.near_duplicate_records(assets).collect()}
    assert want, "expected some near duplicates in the test data"
    assert len(set(want) & set(got)) >= 0.95 * len(want)
    for k, s in got.items():
        assert s >= 0.6
        if k in want:
            assert abs(want[k] - s) < 1e-9
