"""Hard negatives for training embeddings, by exact integer products.

Vectors become small integers.  To score an anchor against many candidates,
several candidates' components are raised above zero and packed into separate
fields of one wide integer.  One multiplication for each component of the
anchor then scores all of them: no field can overflow into the next, so each
score is read from its own field exactly.  The wide integers stay below 2**53,
where floating-point numbers are exact, so a matrix product does the work.

The anchors are compared with all vectors twice: first for the nearest ones of
their own label, then for those of other labels that come close to them.
Blocks of anchors meet blocks of candidates, and of each pair of blocks only an
anchor's few best leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetlake.sources.sinks import materialize

LARGEST = 1 << 20          # integer components are held within this, so that no score exceeds 2**53
EXACT_BITS = 53
SLICE_ROWS = 2048          # vectors that travel in one row
ANCHORS_AT_ONCE = 4096     # anchors in a pair of blocks
CANDIDATE_BYTES = 16 << 20 # size of the candidates in a pair of blocks
SCORES_AT_ONCE = 1 << 21


def _integers(batches, scale: int):
    """Slices of usable vectors of one length as integers: floor(scale * x)."""
    for whole in batches:
        found: dict[int, list] = {}
        for vec_id, label, vector in zip(*(whole.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
            if vector and None not in vector:
                found.setdefault(len(vector), []).append((vec_id, label, vector))
        for size, rows in found.items():
            x = np.array([r[2] for r in rows], np.float64)
            fine = np.isfinite(x).all(1)
            x = np.clip(np.floor(scale * x[fine]), -LARGEST, LARGEST).astype("<i4")
            yield pa.record_batch([pa.array([r[i] for r, f in zip(rows, fine) if f], pa.int64()) for i in (0, 1)] +
                                  [pa.array([v.tobytes() for v in x], pa.binary())], names=["vec_id", "label", "vector"])


class Packed:
    """Candidates packed for products with any number of anchors."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        n, size = rows.shape
        self.n, self.low, self.anchor_low = n, int(rows.min(initial=0)), int(anchors.min(initial=0))
        most = size * (int(rows.max(initial=0)) - self.low) * (int(anchors.max(initial=0)) - self.anchor_low)
        self.bits = max(most.bit_length(), 1)
        self.fields = max(1, EXACT_BITS // self.bits)
        raised = np.zeros((-(-n // self.fields) * self.fields, size))
        raised[:n] = rows - self.low
        self.wide = sum(raised[i::self.fields] * 2.0 ** (self.bits * i) for i in range(self.fields)).T
        self.shift = self.anchor_low * raised[:n].sum(1).astype(np.int64) + size * self.anchor_low * self.low

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of each anchor with each candidate."""
        product = ((anchors - self.anchor_low).astype(np.float64) @ self.wide).astype(np.int64)
        out = np.empty((len(anchors), self.wide.shape[1] * self.fields), np.int64)
        for i in range(self.fields):
            out[:, i::self.fields] = product >> self.bits * i & (1 << self.bits) - 1
        # Take back what raising both sides added.
        return out[:, :self.n] + self.shift + self.low * (anchors.astype(np.int64) - self.anchor_low).sum(1)[:, None]


def _best(anchor: np.ndarray, score: np.ndarray, candidate: np.ndarray, most: int) -> np.ndarray:
    """Places of each anchor's ``most`` highest scores; ties go to the smaller candidate."""
    order = np.lexsort((candidate, -score, anchor))
    new = np.append(True, anchor[order][1:] != anchor[order][:-1])[:len(order)]
    first = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order)))) < most]


def _own_label(scores, same, anchors, candidates, _, most):
    """The nearest candidates with an anchor's own label."""
    same &= anchors[:, None] != candidates
    if scores.shape[1] > most:
        lowest = np.where(same, scores, np.iinfo(np.int64).min)
        same &= scores >= np.partition(lowest, -most, axis=1)[:, -most][:, None]
    row, column = np.nonzero(same)
    found = scores[row, column]
    keep = _best(row, found, candidates[column], most)
    yield 0, row[keep], column[keep], found[keep]


def _close_others(floor: int):
    def best(scores, same, anchors, candidates, limits, most):
        """The nearest candidates with another label, for each limit of the anchor."""
        low = np.where(limits >= 0, limits, np.iinfo(np.int64).max // 200).min(1)
        row, column = np.nonzero(~same & (100 * scores >= floor * low[:, None]) & (scores <= limits.max(1)[:, None]))
        found = scores[row, column]
        for i in range(limits.shape[1]):
            limit = limits[row, i]
            fits = np.flatnonzero((limit >= 0) & (100 * found >= floor * limit) & (found <= limit))
            keep = fits[_best(row[fits], found[fits], candidates[column[fits]], most)]
            yield i, row[keep], column[keep], found[keep]
    return best


def _sliced(rows: DataFrame, *extra: str) -> DataFrame:
    """Many vectors to a row: size (bytes of a vector), n, and all values of each column one after another."""
    names = ["vec_id", "label", "vector", *extra]

    def joined(batches):
        for whole in batches:
            for size in pc.unique(pc.binary_length(whole.column("vector"))).to_pylist():
                own = whole.filter(pc.equal(pc.binary_length(whole.column("vector")), size))
                for at in range(0, own.num_rows, SLICE_ROWS):
                    part = own.slice(at, SLICE_ROWS)
                    values = [c.to_numpy().tobytes() if pa.types.is_int64(c.type) else b"".join(c.to_pylist()) for c in map(part.column, names)]
                    yield pa.record_batch([pa.array([size], pa.int32()), pa.array([part.num_rows], pa.int64()), *(pa.array([x], pa.binary()) for x in values)],
                                          names=["size", "n", *names])

    return rows.select(names).mapInArrow(joined, "size int, n long, " + ", ".join(f"{c} binary" for c in names))


def _compare(anchors: DataFrame, candidates: DataFrame, best, most: int) -> DataFrame:
    """Compare slices of anchors with slices of candidates of the same length.
    Returns anchor_id, number, candidate_id and score, the ``most`` best of each anchor and number."""
    spark = anchors.sparkSession
    spread = 2 * spark.sparkContext.defaultParallelism
    rows = candidates.groupBy("size").agg(F.sum("n").alias("n"), F.count("*").alias("slices"))
    shards = F.greatest(F.ceil(F.col("n") * F.col("size") / CANDIDATE_BYTES), F.least("slices", F.lit(spread))).cast("int")
    counts = rows.select("size", shards.alias("shards")).join(
        anchors.groupBy("size").agg(F.ceil(F.sum("n") / ANCHORS_AT_ONCE).cast("int").alias("groups")), "size")

    def dealt(df: DataFrame, own: bool, mine: str, other: str) -> DataFrame:
        df = df if "limits" in df.columns else df.withColumn("limits", F.lit(None).cast("binary"))
        place, copies = F.pmod(F.xxhash64("vec_id"), F.col(mine)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(counts, "size").withColumn(mine, place).withColumn(other, copies).select(
            "size", "groups", "shards", F.lit(own).alias("own"), "vec_id", "label", "vector", "limits")

    def compared(table: pa.Table) -> pa.Table:
        sides = []
        for side in (table.filter(table["own"]), table.filter(pc.invert(table["own"]))):
            ids, labels, vectors, limits = (np.frombuffer(b"".join(x or b"" for x in side[c].to_pylist()), kind)
                                            for c, kind in (("vec_id", np.int64), ("label", np.int64), ("vector", "<i4"), ("limits", np.int64)))
            sides.append((ids, labels, vectors.reshape(len(ids), -1) if len(ids) else vectors, limits.reshape(len(ids), -1) if len(ids) else limits))
        (a, a_label, x, limits), (b, b_label, y, _) = sides
        out = [[np.zeros(0, np.int64)] * 4]
        if len(a) and len(b):
            packed, strip = Packed(y, x), max(1, SCORES_AT_ONCE // len(b))
            for at in range(0, len(a), strip):
                own = slice(at, at + strip)
                for number, row, column, score in best(packed.scores(x[own]), a_label[own, None] == b_label, a[own], b, limits[own], most):
                    out.append([a[own][row], np.full(len(row), number), b[column], score])
        return pa.table({n: np.concatenate(c) for n, c in zip(("anchor_id", "number", "candidate_id", "score"), zip(*out))})

    pairs = dealt(anchors, True, "groups", "shards").union(dealt(candidates, False, "shards", "groups"))
    found = pairs.groupBy("size", "groups", "shards").applyInArrow(compared, "anchor_id long, number long, candidate_id long, score long")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "candidate_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, floor: int = 80) -> DataFrame:
    """Find, for each anchor and each of its ``positives`` nearest vectors of
    the same label, the ``negatives`` nearest vectors of other labels that
    score at least ``floor`` percent of the positive, and no more than it.

    ``vectors`` needs vec_id, label (a whole number) and embedding; further
    columns are ignored.  ``is_anchor`` chooses the anchors by vec_id or label.
    A component x counts as floor(scale * x), held within 2**20, and a score is
    the inner product.  Ties go to the smaller vec_id.  Rows with a null vec_id
    or label, with a null or empty vector, or with a null or non-finite
    component take no part; nor do vectors of different length meet.  Equal
    rows count once, and of different rows with the same vec_id the one with
    the smallest label and vector counts.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = materialize(usable.mapInArrow(lambda x: _integers(x, scale), "vec_id long, label long, vector binary")
                       .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "integers")
    candidates, anchors = materialize(_sliced(rows), "candidates"), rows.where(is_anchor)
    near = materialize(_compare(_sliced(anchors), candidates, _own_label, positives), "positives").drop("number")

    # Each anchor carries the scores of its positives, -1 where there is none.
    scores = near.groupBy("anchor_id").pivot("rank", list(range(1, positives + 1))).agg(F.first("score")).na.fill(-1)
    limits = _sliced_limits(anchors.join(scores, anchors.vec_id == scores.anchor_id), [str(i) for i in range(1, positives + 1)])
    close = _compare(limits, candidates, _close_others(floor), negatives)
    return (close.join(near.select("anchor_id", (F.col("rank") - 1).alias("number"), F.col("candidate_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       ["anchor_id", "number"])
            .select("anchor_id", "positive_id", "rank", F.col("candidate_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def _sliced_limits(anchors: DataFrame, columns: list[str]) -> DataFrame:
    def packed(batches):
        for batch in batches:
            limits = np.column_stack([batch.column(c).to_numpy() for c in columns])
            yield pa.record_batch([*(batch.column(c) for c in ("vec_id", "label", "vector")), pa.array([x.tobytes() for x in limits], pa.binary())],
                                  names=["vec_id", "label", "vector", "limits"])

    return _sliced(anchors.select("vec_id", "label", "vector", *columns).mapInArrow(packed, "vec_id long, label long, vector binary, limits binary"), "limits")
