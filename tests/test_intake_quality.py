"""Intake rules against a plain-Python model; quality jobs against SQL."""

import datetime as dt

import pytest

from helpers import assert_same_rows, duck_for
from vetlake.operators import quality


@pytest.mark.parametrize("name,run,sql", [
    ("ocr_quality", quality.run_ocr_quality, quality.OCR_QUALITY_SQL),
    ("pet_summary", quality.run_pet_summary, quality.PET_SUMMARY_SQL),
    ("dedupe_kb_articles", quality.run_dedupe_kb_articles, quality.DEDUPE_KB_ARTICLES_SQL),
    ("quality_report", quality.run_quality_report, quality.QUALITY_REPORT_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, name, run, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(run(spark, root), duck_for(root), sql)


ALLOWED = {".pdf": "application/pdf", ".jpg": "image/jpeg", ".jpeg": "image/jpeg",
           ".png": "image/png", ".txt": "text/plain", ".mp4": "video/mp4"}


def py_intake(path, size):
    name = path.rsplit("/", 1)[-1]
    i = name.rfind(".")
    ext = name[i:].lower() if i > 0 else None
    if size is None:
        status = "not_found"
    elif ext not in ALLOWED:
        status = "unsupported"
    elif size > 52428800:
        status = "too_large"
    else:
        status = "accepted"
    kind = ("pdf" if ext == ".pdf" else "photo" if ext in (".jpg", ".jpeg", ".png")
            else "video" if ext in (".mp4", ".mov") else "other")
    return name, status, ALLOWED.get(ext), kind
