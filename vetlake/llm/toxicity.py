"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so token labels are derived first: in toxic
training documents, a word counts as toxic if it, or one of its beginnings,
is tied to toxic documents beyond chance.  Beginnings let the model find
inflected and compound forms that it has never seen.  A two-state conditional
random field learns from these tokens, and tags every word with a marginal
probability by the forward-backward algorithm.  A document's score is a
calibrated function of its expected number of toxic words.

Fitting uses a bounded sample of labelled documents on the driver; scoring
reads every text in whole and runs in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.words import LOWER, Texts, prefix_hashes, slices, span_hashes, texts_of, words_of
from vetlake.sources.tables import read_table

PREFIXES = (4, 5, 6, 7, 8)     # bytes of a word's beginnings that serve as features
SAMPLE = {1: 1500, 0: 3500}    # labelled documents of each class used for fitting at most
SAMPLE_CHARS = 50_000          # longer documents are not used for fitting
MOST_FEATURES = 200_000
STEPS = 30
CLEAN_PART = 4                 # one in so many clean documents of the sample trains the field itself
FIT_WORDS = 100_000            # words of the sample that one round of array operations handles


def features_of(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of each word and its beginnings, one column each."""
    sums = prefix_hashes(LOWER[texts.data])
    return np.stack([span_hashes(sums, start, np.minimum(start + n, end)) for n in PREFIXES] + [span_hashes(sums, start, end)], axis=1)


@dataclass
class Tagger:
    """Weights of the field: ``features`` is sorted, ``weights`` belong to it."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray       # log potentials [from, to]
    calibration: tuple[float, float] = (0.0, 1.0)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of features in the model; absent ones get the place after the last."""
        if not len(self.features):
            return np.zeros(hashes.shape, np.int64)
        at = np.searchsorted(self.features, hashes)
        return np.where(self.features[np.minimum(at, len(self.features) - 1)] == hashes, at, len(self.features))

    def emissions(self, places: np.ndarray) -> np.ndarray:
        out, known = np.full(len(places), self.bias), np.flatnonzero((places < len(self.features)).any(1))
        out[known] += np.append(self.weights, 0.0)[places[known]].sum(1)
        return out

    def score(self, expected: np.ndarray) -> np.ndarray:
        a, b = self.calibration
        return 1 / (1 + np.exp(-np.clip(a + b * np.log(expected + 0.01), -30, 30)))


def _chain(a, b, c, d) -> np.ndarray:
    """All values of x = (a x + b) / (c x + d), one step for each position.

    The positions are laid out in lanes that advance together.  A lane starts
    from the last value of the lane before it, so the sweep is repeated until
    these no longer change; where a chain begins, a and c are 0, and nothing
    from before matters.
    """
    n = len(a)
    depth = max(1, int(n ** 0.5))
    lanes = -(-n // depth)
    rest = lanes * depth - n
    a, b, c, d = (np.ascontiguousarray(np.append(x, np.full(rest, fill)).reshape(lanes, depth).T) for x, fill in ((a, 0), (b, 1), (c, 0), (d, 1)))
    out, start = np.empty((depth, lanes)), np.ones(lanes)
    while True:
        x = start
        for i in range(depth):
            x = out[i] = (a[i] * x + b[i]) / (c[i] * x + d[i])
        new = np.append(1.0, x[:-1])
        if np.allclose(new, start, rtol=1e-12, atol=0):
            return out.T.ravel()[:n]
        start = new


def marginals(emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once; chain ``i`` is
    ``first[i]:first[i + 1]``.  Returns each position's probability of state 1
    and the expected number of transitions [from, to]."""
    n = len(emissions)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    node, edge = np.exp(np.clip(emissions, -30, 30)), np.exp(transitions)
    starts = first[:-1][first[1:] > first[:-1]]
    begins = np.zeros(n, bool)
    begins[starts] = True
    # Messages as ratios of state 1 to state 0.
    forward = _chain(np.where(begins, 0, edge[1, 1] * node), np.where(begins, node, edge[0, 1] * node),
                     np.where(begins, 0, edge[1, 0]), np.where(begins, 1, edge[0, 0]))
    ends, following = np.append(begins[1:], True), np.append(node[1:], 1.0)
    backward = _chain(*(x[::-1] for x in (np.where(ends, 0, edge[1, 1] * following), np.where(ends, 1, edge[1, 0]),
                                          np.where(ends, 0, edge[0, 1] * following), np.where(ends, 1, edge[0, 0]))))[::-1]
    odds = forward * backward
    at = np.flatnonzero(~begins)
    ahead, behind = node[at] * backward[at], forward[at - 1]
    pair = np.stack([np.full(len(at), edge[0, 0]), edge[0, 1] * ahead, edge[1, 0] * behind, edge[1, 1] * ahead * behind])
    return odds / (1 + odds), (pair / pair.sum(0)).sum(1).reshape(2, 2)


def _documents(texts: list[str]) -> Iterator[np.ndarray]:
    """Features of each document's words."""
    for text in texts:
        laid = texts_of(pa.array([text], pa.string()))
        words = words_of(laid)
        yield features_of(laid, words.start, words.end)


def _laid_out(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all documents, where each document starts, and each row's document."""
    chain = np.repeat(np.arange(len(documents)), [len(x) for x in documents])
    return np.concatenate(documents), np.searchsorted(chain, np.arange(len(documents) + 1)), chain


def _blocks(documents: list[np.ndarray], chosen: np.ndarray) -> list[np.ndarray]:
    """The chosen documents in blocks of about ``FIT_WORDS`` words."""
    block = np.cumsum([len(documents[i]) for i in chosen]) // FIT_WORDS
    return np.split(chosen, np.flatnonzero(np.diff(block)) + 1)


def fit(texts: list[str], toxic: np.ndarray) -> Tagger:
    """Fit on labelled documents.  Repeated texts count once."""
    at = np.unique(np.array(texts, object), return_index=True)[1] if texts else np.zeros(0, int)
    texts, toxic = [texts[i] for i in at], np.asarray(toxic, bool)[at]
    none = Tagger(np.zeros(0, np.uint64), np.zeros(0), -8.0, np.zeros((2, 2)), (float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))), 0.0))
    if not toxic.any() or toxic.all():
        return none
    found = [np.unique(x) for x in _documents([t for t, bad in zip(texts, toxic) if bad])]
    features, with_toxic = np.unique(np.concatenate(found), return_counts=True)
    kept = np.argsort(-with_toxic, kind="stable")[:MOST_FEATURES]
    kept = np.sort(kept[with_toxic[kept] >= 3])
    features, with_toxic = features[kept], with_toxic[kept]
    model = Tagger(features, np.zeros(len(features)), -4.0, np.zeros((2, 2)))
    places = [model.places(x).astype(np.int32) for x in _documents(texts)]
    with_clean = sum((np.bincount(np.unique(x), minlength=len(features) + 1) for x, bad in zip(places, toxic) if not bad))[:-1]
    # Likelihood ratio of "tied to toxic documents" against "spread like all documents".
    n, share = with_toxic + with_clean, toxic.mean()
    own = with_toxic / n
    ratio = 2 * (with_toxic * np.log(own / share) + with_clean * np.log(np.maximum(1 - own, 1e-12) / (1 - share)))
    marks = (own > 0.8) & (ratio > 2 * np.log(len(features) + 1))
    if not marks.any():
        return none

    # All toxic documents and a part of the others show what tags look like.
    learned = np.flatnonzero(toxic | (np.cumsum(~toxic) % CLEAN_PART == 0))
    blocks, goal = [], np.zeros((2, 2))
    for part in _blocks(places, learned):
        own, first, chain = _laid_out([places[i] for i in part])
        tags = np.append(marks, False)[own].any(1) & toxic[part][chain]
        inner = np.flatnonzero(chain[1:] == chain[:-1])
        np.add.at(goal, (tags[inner].astype(int), tags[inner + 1].astype(int)), 1)
        blocks.append((own, first, tags))
    # Gradient ascent with a step of its own for each weight (Adagrad).
    squares, square_bias, square_edge, decay = np.full(len(features) + 1, 1e-3), 1e-3, np.full((2, 2), 1e-3), 1e-2
    for _ in range(STEPS):
        slope, missed, pairs = np.zeros(len(features) + 1), 0.0, np.zeros((2, 2))
        for own, first, tags in blocks:
            p, moves = marginals(model.emissions(own), first, model.transitions)
            miss = tags - p
            busy = np.abs(miss) > 1e-4
            slope += np.bincount(own[busy].ravel(), np.repeat(miss[busy], own.shape[1]), len(features) + 1)
            missed += miss.sum()
            pairs += moves
        slope[:-1] -= decay * model.weights
        squares += slope ** 2
        square_bias += missed ** 2
        square_edge += (goal - pairs) ** 2
        model.weights = model.weights + (0.5 * slope / np.sqrt(squares))[:-1]
        model.bias += 0.5 * missed / np.sqrt(square_bias)
        model.transitions = model.transitions + 0.2 * (goal - pairs) / np.sqrt(square_edge)
    expected = np.zeros(len(texts))
    for part in _blocks(places, np.arange(len(texts))):
        own, first, chain = _laid_out([places[i] for i in part])
        expected[part] = np.bincount(chain, marginals(model.emissions(own), first, model.transitions)[0], len(part))
    x = np.log(expected + 0.01)
    model.calibration = _logistic(x, toxic.astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic regression (Newton's method)."""
    design, w = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * w), -1, 1)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fit on a sample of labelled documents, chosen by a hash of their id.
    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1); null labels are left out."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = None
    for toxic, n in SAMPLE.items():
        own = labels.where(F.col("toxic") == toxic).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        chosen = own if chosen is None else chosen.union(own)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # At most 5,000 rows of two numbers, so the texts can stay where they are.
    sample = texts.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit(sample["text"].to_pylist(), sample["toxic"].to_numpy())


def tag(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Score every text.  ``docs`` needs ``doc_id`` and ``text``; further
    columns are ignored.  Returns doc_id, score (0 to 1) and spans, the byte
    ranges [start, end) of toxic words, successive ones joined.  A null or
    empty text has no spans and the lowest score; every row is scored, also one
    that stands there twice."""
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def scored(batches) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in slices(batches, "text", 1 << 20):
            texts = texts_of(batch.column("text"))
            words = words_of(texts)
            # Most words repeat, so features are looked up once for each.
            _, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
            emissions = own.emissions(own.places(features_of(texts, words.start[at], words.end[at])))[back] if len(at) else np.zeros(0)
            p, _ = marginals(emissions, words.first, own.transitions)
            total = np.concatenate([[0], np.cumsum(p)])
            spans = [[] for _ in range(len(texts))]
            hits = np.flatnonzero(p >= 0.5)
            row = np.searchsorted(words.first, hits, "right") - 1
            for i, word in zip(row.tolist(), hits.tolist()):
                start, end = (int(x[word] - texts.bounds[i]) for x in (words.start, words.end))
                if spans[i] and p[word - 1] >= 0.5:
                    spans[i][-1]["end"] = end
                else:
                    spans[i].append({"start": start, "end": end})
            expected = np.maximum(total[words.first[1:]] - total[words.first[:-1]], 0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(own.score(expected)), pa.array(spans, span_type)], names=["doc_id", "score", "spans"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, spans array<struct<start:bigint,end:bigint>>"))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole ``documents`` table by a model of the other two thirds' labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return tag(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
