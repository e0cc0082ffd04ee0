"""Near-duplicate vectors by an exact metric range join.

Pivots divide the unit vectors into cells, each vector being at home with its
nearest pivot.  Two vectors within the radius r lie on different sides of a
border only if both are near it: for a vector x at home with pivot p, the
triangle inequality puts every point nearer to pivot q at a distance of at
least (d(x,q)**2 - d(x,p)**2) / (2 d(p,q)).  So x is copied to the cells where
that bound is at most r, and then each cell holds all partners of its own
vectors and is joined by itself.

Cells are cut into blocks of bounded size, and each pair of blocks is one
group.  Within it, vectors are first compared by a few rotated components and
the length of the rest, which bound the cosine from above; only pairs that may
reach the threshold are computed in full.  Link counts and a spanning star per
linked set are all that leaves the group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.spark_tools import components
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

MAX_PIVOTS = 4096        # bounds what is broadcast: 4096 vectors
CELL_ROWS = 20_000       # vectors that a cell is meant for
BLOCK_BYTES = 8 << 20    # size of one side of a pair of blocks
SLICE_ROWS = 2048        # vectors dealt out to cells at once
STRIP_ROWS = 512         # rows compared with the other side of a pair at once
PREFIX = 16              # components that are compared first
SENT_ROWS = 1 << 16      # vectors that leave a task in one batch


def _unit_vectors(batches):
    """Unit vectors as doubles; unusable ones get null."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding").to_pylist():
            unit = None
            if vector and None not in vector:
                x = np.array(vector, np.float64)
                size = np.abs(x).max()
                if np.isfinite(size) and size > 0:
                    x = x / size                     # so that squares neither overflow nor vanish
                    unit = (x / math.sqrt(x @ x)).tobytes()
            units.append(unit)
        yield pa.record_batch([batch.column("vec_id"), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All values of a binary column as one array of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _split(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column that holds the rows of ``values`` between the given ends."""
    data = np.ascontiguousarray(values)
    offsets = np.append(0, ends) * (data.nbytes // max(len(data), 1))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _linked(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``x`` and ``y`` have a cosine of at least ``threshold``."""
    size = x.shape[1]
    if size > PREFIX:
        # After one fixed rotation: x.y <= x1.y1 + |x2||y2|, where 1 is the prefix and 2 the rest.
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0][:, :PREFIX]
        short = []
        for side in (x, y):
            first = side @ turn
            rest = np.sqrt(np.maximum(1 - (first * first).sum(1), 0))
            short.append(np.column_stack([first, rest]).astype(np.float32))
        row, column = np.nonzero(short[0] @ short[1].T >= np.float32(threshold - 1e-5))
        if len(row) * size < len(x) * len(y):
            out = np.zeros((len(x), len(y)), bool)
            for at in range(0, len(row), SENT_ROWS):
                a, b = row[at:at + SENT_ROWS], column[at:at + SENT_ROWS]
                out[a, b] = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            return out
    return x @ y.T >= threshold


def embedding_links(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold`` (above 0).

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are
    ignored, and equal rows count once.  Returns vec_id, n_links, component_id (smallest vec_id
    reachable) and kept.  Vectors that are null, empty, zero, or hold a null or
    non-finite component link with nothing, and vectors of different length do
    not link.  Rows without a vec_id are left out.
    """
    spark = vectors.sparkSession
    units = materialize(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                        .where("vec_id is not null").mapInArrow(_unit_vectors, "vec_id long, unit binary").distinct(), "units")
    # Equal vectors are joined once, with the number of copies.
    distinct = materialize(units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct")
    sizes = distinct.groupBy(F.length("unit").alias("size")).count().orderBy(F.desc("count")).collect()  # one row per vector length
    links = [_links_of_size(distinct.where(F.length("unit") == x["size"]), x["count"], threshold) for x in sizes]
    if not links:
        links = [spark.createDataFrame([], "rep long, other long, n long")]
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    found = materialize(found, "links")
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    linked = components(found.where("rep <> other").select(F.col("rep").alias("a"), F.col("other").alias("b")))
    per_unit = (distinct.join(counts, "rep", "left").join(linked, distinct.rep == linked.id, "left")
                .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    return (units.join(per_unit, "unit", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links_of_size(distinct: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links among vectors of one length: (rep, other, n) with the copies that
    ``rep`` links to in one block, and a member of the same component."""
    spark = distinct.sparkSession
    n_pivots = min(MAX_PIVOTS, -(-n // CELL_ROWS))
    chosen = distinct.orderBy(F.xxhash64("unit")).limit(n_pivots).select("unit").collect()
    pivots = spark.sparkContext.broadcast(np.array([np.frombuffer(x.unit, np.float64) for x in chosen]))
    radius = math.sqrt(2 - 2 * threshold) + 1e-9

    def to_cells(batches):
        p = pivots.value
        between = np.sqrt(np.maximum(2 - 2 * p @ p.T, 0))
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(first, SLICE_ROWS)
                rep, copies = batch.column("rep").to_numpy(), batch.column("copies").to_numpy()
                unit = _joined(batch.column("unit"), np.float64).reshape(len(rep), -1)
                squares = 2 - 2 * unit @ p.T
                home = squares.argmin(1)
                gap = squares - squares[np.arange(len(home)), home][:, None]
                cell, row = np.nonzero((gap <= 2 * radius * between[home] + 1e-9).T)
                order = np.lexsort((cell == home[row], cell))
                cell, row = cell[order], row[order]
                for at in range(0, len(row), SENT_ROWS):
                    c, i = cell[at:at + SENT_ROWS], row[at:at + SENT_ROWS]
                    own = c == home[i]
                    ends = np.append(np.flatnonzero((c[1:] != c[:-1]) | (own[1:] != own[:-1])) + 1, len(c))
                    yield pa.record_batch([pa.array(c[ends - 1], pa.int32()), pa.array(own[ends - 1]), pa.array(np.diff(ends, prepend=0)),
                                           *(_split(x[i], ends) for x in (rep, copies, unit))], names=["cell", "home", "n", "reps", "copies", "units"])

    # A row holds all vectors that one slice sends to a cell.
    cells = materialize(distinct.mapInArrow(to_cells, "cell int, home boolean, n long, reps binary, copies binary, units binary"), "cells")
    block_rows = max(1, BLOCK_BYTES // len(chosen[0].unit))
    needed = [F.ceil(F.coalesce(F.sum(n), F.lit(1)) / block_rows).cast("int") for n in (F.when(F.col("home"), F.col("n")), F.col("n"))]
    blocks = cells.groupBy("cell").agg(needed[0].alias("lefts"), needed[1].alias("rights"))
    cells = cells.join(blocks, "cell").withColumn("deal", F.xxhash64("reps"))

    def numbers(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["cell", "left", "right", "own", "reps", "copies", "units"]
    grouped = (cells.where("home").withColumn("own", F.lit(True)).withColumn("left", F.pmod("deal", "lefts").cast("int")).withColumn("right", numbers("rights")).select(columns)
               .union(cells.withColumn("own", F.lit(False)).withColumn("right", F.pmod("deal", "rights").cast("int")).withColumn("left", numbers("lefts")).select(columns)))

    def join(table: pa.Table) -> pa.Table:
        sides = []
        for side in (table.filter(table["own"]), table.filter(pc.invert(table["own"]))):
            rep = _joined(side["reps"], np.int64)
            sides += [rep, _joined(side["copies"], np.int64), _joined(side["units"], np.float64).reshape(len(rep), -1)]
        a, _, x, b, copies, y = sides
        strips = [stars(a[at:at + STRIP_ROWS], x[at:at + STRIP_ROWS], b, copies, y) for at in range(0, len(a) if len(b) else 0, STRIP_ROWS)]
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *(s[i] for s in strips)]) for i, name in enumerate(("rep", "other", "n"))})

    def stars(a, x, b, copies, y):
        """Link counts of ``a``, and for each linked vector the smallest id of its linked set."""
        linked = _linked(x, y, threshold)
        linked &= a[:, None] != b
        has, used = linked.any(1), linked.any(0)
        linked, a, b = linked[has][:, used], a[has], b[used]
        counts = linked @ copies[used].astype(np.float64)
        low, far = a.copy(), np.iinfo(np.int64).max
        while len(a):                                # passed along the links until nothing changes
            across = np.minimum(b, np.where(linked, low[:, None], far).min(0))
            new = np.minimum(low, np.where(linked, across, far).min(1))
            if (new == low).all():
                break
            low = new
        across = np.where(linked, low[:, None], far).min(0) if len(a) else b
        return np.concatenate([a, b]), np.concatenate([low, across]), np.concatenate([counts.astype(np.int64), np.zeros(len(b), np.int64)])

    return grouped.groupBy("cell", "left", "right").applyInArrow(join, "rep long, other long, n long")


def run_embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links over the whole ``embeddings`` table."""
    return embedding_links(read_table(spark, root, "embeddings"))
