"""Embeddings against reference SQL and a plain-Python model; searches
against brute-force scans."""

import hashlib
import math
import re

import numpy as np
import pytest
from vetlake.functions.embedding import embed_text, token_count
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table


def py_embed(text):
    toks = [t.lower() for t in re.findall(r"[^\W_]+", text or "")]
    sums = [0] * 64
    for t in toks:
        h = hashlib.md5(t.encode("utf-8")).hexdigest()
        sums[int(h[:8], 16) % 64] += 1 if int(h[8:10], 16) % 2 == 0 else -1
    n = math.sqrt(sum(x * x for x in sums))
    return len(toks), (None if n == 0 else [x / n for x in sums])


def test_embedding_matches_python_model(spark):
    texts = ["Vomiting twice, lethargic!", "", None, "ÉCOLE école 42", "a b a", "x_y"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(token_count("t").alias("n"), embed_text("t").alias("v")).collect()
    for t, r in zip(texts, rows):
        n, v = py_embed(t)
        assert r.n == n
        if v is None:
            assert r.v is None
        else:
            assert np.allclose(r.v, v, atol=1e-6)


def py_chunks(body):
    words = body.split()
    out, c = [], 0
    while c * 160 < len(words):
        piece = words[c * 160: c * 160 + 200]
        out.append((c, " ".join(piece), len(piece)))
        if c * 160 + 200 >= len(words):
            break
        c += 1
    return out


def brute_topk(queries, cands, k, key=None):
    """queries: {qid: (vec, extra)}, cands: list of (cid_tuple, vec, extra)."""
    out = {}
    for qid, (qv, qx) in queries.items():
        scored = []
        for cid, cv, cx in cands:
            if key is not None and not key(qx, cx):
                continue
            s = round(float(np.dot(qv, cv) / (np.linalg.norm(qv) * np.linalg.norm(cv))), 6)
            scored.append((-s, cid))
        scored.sort()
        out[qid] = [(cid, -s) for s, cid in scored[:k]]
    return out


def files(path):
    return {str(f): f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
