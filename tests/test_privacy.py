"""Masking of personal data and erasure of an owner."""

import tempfile

from vetlake.functions.patterns import PII_RULES
from vetlake.operators import pii, privacy
from vetlake.sources.tables import read_table

# Names, addresses and numbers made up for the test.
TEXTS = {
    "Owner: Ann Lee, mail ann.lee@example.com.": "Owner: [REDACTED], mail [REDACTED].",
    "Ann Lee came. Owner: Ann Lee": "Ann Lee came. Owner: [REDACTED]",
    "DOB: 2020-01-02\nMRN:\tA-1 é (555) 123-4567(555) 123-4567": "DOB: [REDACTED]\nMRN:\t[REDACTED] é [REDACTED]",
    "Owner: Bo@example.com": "Owner: [REDACTED]",
    "nothing here": "nothing here",
    "": "",
}


def test_only_quotes_at_their_place_are_masked(spark):
    rows = [(str(i), "p", text) for i, text in enumerate(TEXTS)] + [("none", "p", None)]
    got = privacy.redact_records(spark.createDataFrame(rows, "asset_id string, pet_id string, ocr_text string")).collect()
    assert {r.asset_id: r.redacted_text for r in got} == {str(i): text for i, text in enumerate(TEXTS.values())}
    assert all(r.masks == r.redacted_text.count(privacy.MASK) for r in got)


def test_no_cued_value_is_left(spark, sf01):
    assets = read_table(spark, sf01, "media_assets")
    redacted = privacy.redact_records(assets).withColumnRenamed("redacted_text", "ocr_text")
    assert pii.pii_findings(assets).count() > 0 and len(PII_RULES) == 5
    assert pii.pii_findings(redacted).count() == 0


def test_second_erasure_removes_nothing(spark, sf01):
    owner = privacy.busiest_owner(read_table(spark, sf01, "pets"))
    first, second = tempfile.mkdtemp(), tempfile.mkdtemp()
    report = {r.table_name: r for r in privacy.erase_owner(spark, sf01, first, owner).collect()}
    again = {r.table_name: r for r in privacy.erase_owner(spark, first, second, owner).collect()}
    assert len(report) == 10 and report["pets"].removed > 0
    assert all(again[name].removed == 0 and again[name].kept == row.kept for name, row in report.items())
    assert all(report[name].removed + report[name].kept == read_table(spark, sf01, name).count() for name in report)
