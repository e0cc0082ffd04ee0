"""The manifest against trees built leaf by leaf."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vetlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root, and for every leaf its siblings on the way up."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = range(i // 3 * 3, min(i // 3 * 3 + 3, len(nodes)))
            proofs[leaf] += [nodes[j] for j in run if j != i]
            at[leaf] = i // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    leaves = {}
    for row in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        values = [row[0], row[1], row[2], row[3], row[4]]
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        leaves.setdefault(row[1], []).append((row[0], leaf))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[1] for x in leaves[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return {(s, doc_id): (leaf, trees[s][0], root, sha(*own, *above[i]))
            for i, s in enumerate(order) for (doc_id, leaf), own in zip(leaves[s], trees[s][1])}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_and_tampering(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 10, "": 1, "b": 4, "é": 31, "a": 27, "z": 2, "Z": 3, "long": 100}
    rows, i = [], -5
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i, source, None if i % 5 else "en", i % 3 or None, [None, "", f"line {i}\nend", "ü" * i][i % 4], "x"))
    rows += [(None, "a", None, None, None, "x"), *rows[:9]]          # no id, and rows that stand there twice
    docs = spark.createDataFrame(rows, SCHEMA)
    made = manifest.build_manifest(docs)
    broken = docs.withColumn("text", F.translate("text", "\n", "")).where("doc_id is null or doc_id <> 3")
    got = manifest.verify(broken, made).collect()
    want = expected(rows)
    assert {(r.source, r.doc_id): (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want and len(got) == len(want)
    texts = {r[0]: r[4] or "" for r in rows}
    assert all(r.verified == (r.doc_id != 3 and "\n" not in texts[r.doc_id]) == (r.folded_root == r.root) for r in got)


def test_empty_and_single(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, "a", None, 1, "t", "x")], SCHEMA)
    r = manifest.verify(one, manifest.build_manifest(one)).first()
    assert r.leaf == r.subroot == r.root == r.folded_root and r.verified and r.proof_sha256 == sha()
