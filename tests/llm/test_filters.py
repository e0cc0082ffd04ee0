"""Scoring and filtering operators on small invented rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from vetlake.llm import decontamination, language_model, toxicity, url_filter


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, first, edges = rng.normal(size=17), np.array([0, 5, 5, 6, 17]), rng.normal(size=(2, 2))
    want = np.zeros(17)
    for a, b in zip(first[:-1], first[1:]):
        paths = np.array(list(itertools.product((0, 1), repeat=b - a)))
        weight = np.exp(paths @ scores[a:b] + sum((edges[paths[:, i], paths[:, i + 1]] for i in range(b - a - 1)), np.zeros(len(paths))))
        want[a:b] = weight @ paths / weight.sum()
    assert np.allclose(toxicity.marginals(scores, first, edges)[0], want)


def test_toxicity(spark):
    # Invented texts; "grobble" and its forms stand for an insult.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        words = [f"w{x}" for x in rng.integers(0, 300, 30)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.integers(30)] = "Grobble" + rng.choice(["", "s", "ish."])
            words[rng.integers(30)] = "grobbler"
        rows.append((i, " ".join(words), int(toxic)))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.tag(docs, toxicity.train(docs, labels)).collect()}
    assert all((got[i].score >= 0.7) == bool(t) for i, _, t in rows if i >= 300)
    assert got[900].score < 0.5 and got[901].spans == []
    text = rows[300][1].encode()
    assert any(text[s.start:s.end].lower().startswith(b"grobble") for s in got[300].spans)
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.tag(docs, empty).where("score >= 0.7").count() == 0


@pytest.mark.parametrize("rows_at_once", [4_000_000, 40])
def test_language_model(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(language_model, "VOCABULARY_ROWS", rows_at_once)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{a} next{a}" for a in rng.integers(0, 60, 40)) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts)] + [(900, None), (901, "unseen")], "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    total = 60 * 81 + 0.1 * (model.distinct + 1)
    assert model.tokens == 60 * 81 and got[900].n_tokens == 1 and (got[901].n_tokens, got[901].n_known) == (2, 1)
    assert got[900].base_score == pytest.approx(np.log10(60.1 / total)) and got[901].base_score == pytest.approx(np.log10(60.1 / total) + np.log10(0.1 / total))
    assert all(got[i].score > got[i].base_score for i in range(60, 80))     # pairs predict the held-out texts


def test_contamination(spark):
    rng = np.random.default_rng(6)
    some = lambda n: [f"w{x}" for x in rng.integers(0, 400, n)]
    item, other = some(30), some(30)
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    docs = [(1, some(80) + item + some(5)), (2, some(10) + edited + some(90)), (3, some(200)), (4, other[:9] + some(60)), (5, [])]
    docs = spark.createDataFrame([(i, " ".join(w).upper(), "x") for i, w in docs] + [(6, None, "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "w1 w2"), (None, "x")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contamination(docs, benchmark).collect()}
    assert set(got) == {(1, 10), (2, 10)} and got[1, 10].score == 1 and (got[1, 10].start_word, got[1, 10].end_word) == (80, 110)
    assert {r.doc_id for r in decontamination.clean_documents(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.contamination(docs, benchmark.limit(0)).count() == 0


def test_language_model_in_blocks_of_filters(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_ENTRIES", 160)
    rng = np.random.default_rng(5)
    docs = spark.createDataFrame([(i, " ".join(f"w{a}" for a in rng.integers(0, 60, i))) for i in range(80)] + [(900, None)], "doc_id long, text string")
    model = language_model.train(docs)
    whole = {r.doc_id: tuple(r)[1:] for r in language_model.score(docs, model).collect()}
    monkeypatch.setattr(language_model, "FILTERS_AT_ONCE", model.n_filters // 3)
    parts = {r.doc_id: tuple(r)[1:] for r in language_model.score(docs, model).collect()}
    assert model.n_filters > 9 and parts.keys() == whole.keys() and all(parts[i] == pytest.approx(whole[i]) for i in whole)


def test_language_model_knows_rare_pairs_of_a_large_corpus(spark):
    # Made-up texts: 101 million words, and a pair that occurs twice among them.
    large = spark.range(101).select(F.expr("repeat('a ', 1000000)").alias("text"))
    model = language_model.train(large.union(spark.createDataFrame([("seldom seen",)] * 2, "text string")))
    docs = spark.createDataFrame([(1, "seldom seen"), (2, "never met")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    assert got[1] > got[2] + 1


@pytest.mark.parametrize("exact_copies", [0, 1])
def test_contamination_by_heavily_edited_copies(spark, exact_copies):
    # Made-up words; each copy has every fifth word changed, from another one on.
    rng = np.random.default_rng(7)
    some = lambda n: [f"w{x}" for x in rng.integers(0, 4000, n)]
    items = [some(n) for n in (15, 20, 38, 60)]
    docs = [(i, some(30) + ["changed" if j % 5 == i else w for j, w in enumerate(item)] + some(30)) for i, item in enumerate(items)]
    docs += [(10 + i, item) for i, item in enumerate(items) if exact_copies]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contamination(docs, benchmark).collect()}
    assert got == {(i + 10 * k, i) for i in range(4) for k in range(1 + exact_copies)}


def test_contamination_by_short_items(spark):
    docs = spark.createDataFrame([(1, "so Who wrote  Hamlet? he asked"), (2, "who wrote Macbeth?"), (3, "a b c d e f g x"), (4, "who"), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "a b c d e f g"), (3, "a b c d e f h"), (4, " "), (5, "asked")], "item_id int, text string")
    got = {tuple(r) for r in decontamination.contamination(docs, benchmark).collect()}
    assert got == {(1, 1, 1.0, 1, 4), (3, 2, 1.0, 0, 7), (1, 5, 1.0, 5, 6)}


def test_filter_urls(spark):
    pages = [(1, "http://a.com/x", '<a href="http://b.org/y">'), (2, "http://B.org", "<a HREF=//c.org>"), (3, "http://c.org/?q", ""),
             (4, "https://d.org/z?", "<a href='https://e.net/fr/'>"), (5, "https://e.net/fr/1#x", None), (6, None, None), (7, "c.org", ""),
             (8, "http://www.example.com/en/1", ""), (9, "http://example.com/en/", ""), (10, "http://com", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: ("a.com", "/x", "com/", "allow"), 2: ("b.org", "", None, "allow"), 3: ("c.org", "/", None, "allow"), 4: ("d.org", "/z", None, "block"),
                   5: ("e.net", "/fr/1", "net/fr/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 9: ("example.com", "/en/", "example.com/en/", "block"), 10: ("com", "", None, "allow")}
