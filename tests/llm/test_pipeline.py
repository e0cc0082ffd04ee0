"""All stages of the corpus pipeline over small tables."""

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, root, docs, labels, benchmark):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_whole_pipeline(spark, tmp_path):
    # Made-up words; "grobble" stands for an insult.
    rng = np.random.default_rng(4)
    some = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    texts = {i: some(80) for i in range(240)}
    for i in range(0, 240, 6):
        for at in rng.integers(0, 80, 6):
            texts[i][at] = "grobble"
    item, passage = some(25), some(40)
    texts[301] = some(30) + item + some(30)
    texts[302], texts[303] = some(60) + passage, some(60) + passage
    texts[304] = texts[1][:40] + ["new"] + texts[1][41:]
    rows = [(i, " ".join(w), "en", "s", 1) for i, w in texts.items()] + [(400, None, None, None, None), (401, "", "en", "s", 0)]
    rows += [r for r in rows if r[0] in (1, 303)]                         # rows that stand there twice
    write(spark, tmp_path, rows, [(i, 1, int(i % 6 == 0)) for i in range(240)] + [(None, None, None)], [(1, " ".join(item)), (2, None)])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert {1, 302, 303} <= kept and not kept & {301, 304}
    clean = {i for i in range(240) if i % 6}
    assert len(clean - kept) <= 4 and len({i for i in range(240) if not i % 6} & kept) <= 4
    length = {i: sum(r.length for r in pieces if r.doc_id == i) for i in (302, 303)}
    assert length[303] < 2 * 0.8 * length[302]                            # the shared passage went, in both of its rows


@pytest.mark.parametrize("labelled", [False, True])
def test_empty_documents(spark, tmp_path, labelled):
    write(spark, tmp_path, [], [(1, 1, 0)] if labelled else [], [(1, "a b c d e f g h i")] if labelled else [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
