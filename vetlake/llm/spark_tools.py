"""Spark building blocks that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.sources.sinks import materialize

_BITMAP_BITS = 1 << 15   # bits of one bitmap built by bitmap_construct_agg
TEXT_ROWS = "2000"       # whole texts that cross to a Python worker at once


def small_text_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function of (spark, ...) exchange whole texts with Python workers
    in small batches.  A batch is held several times, on both sides and for
    each core, so the default of 10,000 texts fills an executor's memory.  The
    session gets its own setting back afterwards."""
    @wraps(stage)
    def run(spark, *args):
        name = "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = spark.conf.get(name)
        spark.conf.set(name, TEXT_ROWS)
        try:
            return stage(spark, *args)
        finally:
            spark.conf.set(name, before)
    return run


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph ``edges`` (long a, long b).

    Returns (id, component) for every id that occurs, ``component`` being the
    smallest id reachable.  Alternates two steps that hang a vertex's
    neighbours on its smallest one, first the larger neighbours and then the
    smaller, until every component is a star around its smallest id.  Each
    step is an aggregate and an equi-join, so a vertex with many neighbours is
    pre-aggregated and its join partition can be split.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.where("low < a")).where("a <> b").distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low).where("a <> b").distinct(), "edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def bitmap_of(df: DataFrame, column: str, bits: int = 1 << 26) -> np.ndarray:
    """A bitmap of ``bits`` bits (a power of two) with bit ``value mod bits``
    set for each long value of the column.

    Its size is fixed, so it can be broadcast whatever the number of values; a
    fuller bitmap only lets more non-members pass to the join behind it.
    """
    slot = F.col(column).bitwiseAND(F.lit(bits - 1)).alias("slot")
    rows = (df.select(slot).groupBy(F.shiftright("slot", 15).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(_BITMAP_BITS - 1))).alias("bitmap"))
            .collect())
    out = np.zeros(bits // 8, np.uint8)
    for row in rows:
        out[row.part * (_BITMAP_BITS // 8):(row.part + 1) * (_BITMAP_BITS // 8)] = np.frombuffer(row.bitmap, np.uint8)
    return out


def in_bitmap(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Re-cut batches that are sorted by ``keys`` so that no group is split
    between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        same = np.ones(batch.num_rows, bool)
        for key, value in zip(keys, last):
            same &= batch.column(key).to_numpy(zero_copy_only=False) == value.as_py()
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if cut or (held and [held[-1].column(k)[held[-1].num_rows - 1] for k in keys] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
