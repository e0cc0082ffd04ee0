"""The language model against exact n-gram counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vetlake.llm import language_model


def exact_model(texts):
    """Smoothed log10 probability of a text by exact counts, rounded as the filter stores them."""
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    words = Counter(w for t in tokens for w in t)
    grams = Counter(tuple(t[i:i + n]) for t in tokens for n in range(1, 6) for i in range(len(t) - n + 1))
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    levels = language_model.LEVELS
    low = lambda n: int(levels[levels <= n][-1]) if n >= 2 else 0
    high = lambda n: int(levels[levels > n][0]) - 1 if n >= 2 else 0

    def probability(word, before):
        """``before``: up to four words that precede the word."""
        p = (low(words[word]) + 0.1) / total
        for n in range(1, len(before) + 1):
            context = high(grams[before[-n:]])
            p = (min(low(grams[*before[-n:], word]), context) + 20 * p) / (context + 20) if context else p
        return p

    def score(text):
        own = (*(text or "").lower().split(), None)
        return sum(np.log10(probability(w, own[max(0, i - 4):i])) for i, w in enumerate(own))
    return words, grams, probability, score


def test_scores_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 1000)       # so that no false hit disturbs the comparison
    rng = np.random.default_rng(8)
    texts = [" ".join(f"W{int(a)}" for a in rng.exponential(6, 50)) for _ in range(60)] + ["", None, " \n"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    words, grams, probability, score = exact_model(texts)
    got = language_model.score(docs.union(docs), language_model.train(docs)).collect()
    assert {r.doc_id: r.score for r in got} == {i: pytest.approx(score(t)) for i, t in enumerate(texts)} and len(got) == len(texts)
    assert all(sum(probability(w, before) for w in words) <= 1 + 1e-9 for before in grams if len(before) < 5 and None not in before and (len(before) < 3 or grams[before] > 1))
    assert any(times > 1 for gram, times in grams.items() if len(gram) == 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert language_model.score(none, language_model.train(some)).count() == 0
    assert [r.n_known for r in language_model.score(some, language_model.train(none)).collect()] == [0]


def test_counts_travel_in_blocks():
    words, counts, part = np.arange(9000, dtype=np.uint64) << np.uint64(50), np.arange(9000), np.repeat([0, 3, 4], 3000)
    packed = language_model._packed(words, counts, part)
    assert packed["part"].to_pylist() == [0, 3, 4]
    for got, sent in zip(language_model._unpacked(pa.Table.from_batches([packed])), (words, counts)):
        assert (got == sent).all()
    assert language_model._packed(words[:0], counts[:0], part[:0]).num_rows == 0
