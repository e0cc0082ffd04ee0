"""Best-fit packing of documents into training sequences.

Packing is hierarchical.  Each task encodes its documents and packs a few
thousand pieces at a time by best fit, longest first.  Bins that are nearly
full are final.  The underfull ones become items themselves: they are grouped,
packed by best fit again, and this repeats in ever fewer groups.  Token ids
stay where they were encoded; only bin ids and fill levels move.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.encoding import encode, tokenizer_file
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

LOCAL_TOKENS = 4 << 20         # ids that a task holds while it packs them
GROUP_BINS = 50_000            # underfull bins that meet in one task
BROADCAST_BINS = 500_000       # moved bins (24 bytes each) sent to all executors; more are joined by a shuffle


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the fullest bin that can take it.
    Returns each item's bin and offset, and each bin's fill."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[int] = []                       # distinct free spaces of open bins, ascending
    open_bins: dict[int, list[int]] = {}
    fill: list[int] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(free, size)
        if at < len(free):
            space = free[at]
            chosen = open_bins[space].pop()
            if not open_bins[space]:
                del open_bins[space], free[at]
        else:
            space, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, capacity - space
        fill[chosen] += size
        if space > size:
            if space - size not in open_bins:
                insort(free, space - size)
                open_bins[space - size] = []
            open_bins[space - size].append(chosen)
    return bins, offsets, np.array(fill, np.int64)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, nearly_full: float = 0.995) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, a null
    text counts as empty, and rows without a doc_id are left out.  A row that
    stands there twice is packed twice.  A document is its token ids and ``end_id``.  One longer than ``capacity`` is cut into
    full pieces after a first piece that takes the remainder.  Returns one row
    per piece: doc_id, piece, start (in the document), length, ids
    (little-endian unsigned 32-bit integers), sequence_id and offset.
    """
    def encoded(batches):
        task, held, total, chunk = TaskContext.get().partitionId(), [], 0, 0

        def packed():
            sizes = np.array([len(x[3]) for x in held], np.int64)
            bins, offsets, fill = best_fit(sizes, capacity)
            keys = ((task << 40) + (chunk << 20)) + bins
            return pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], pa.int32()),
                 pa.array([x[2] for x in held], pa.int64()), pa.array(sizes), pa.array([x[3].astype("<u4").tobytes() for x in held], pa.binary()),
                 pa.array(keys), pa.array(offsets), pa.array(fill[bins])],
                names=["doc_id", "piece", "start", "length", "ids", "bin", "offset", "fill"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py(), tokenizer), np.uint32(end_id))
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                held += [(doc_id, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                total += len(ids)
                if total >= LOCAL_TOKENS:
                    yield packed()
                    held, total, chunk = [], 0, chunk + 1
        if held:
            yield packed()

    pieces = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .where("doc_id is not null")
        .mapInArrow(encoded, "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, fill long"), "pieces")

    def merge(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin", ignore_index=True)
        chosen, base, fill = best_fit(bins["fill"].to_numpy(), capacity)
        first = np.full(len(fill), np.iinfo(np.int64).max)
        np.minimum.at(first, chosen, bins["bin"].to_numpy())       # a merged bin keeps its smallest member's id
        return pd.DataFrame({"bin": bins["bin"], "into": first[chosen], "base": base, "total": fill[chosen]})

    limit = int(capacity * nearly_full)
    moved = materialize(pieces.where(F.col("fill") < limit).groupBy("bin").agg(F.first("fill").alias("fill"))
                        .select("bin", F.col("bin").alias("root"), F.lit(0).cast("long").alias("base"), "fill"), "underfull")
    n, level = moved.count(), 0
    while n:
        groups = -(-n // GROUP_BINS)
        roots = moved.where(F.col("fill") < limit).select(F.col("root").alias("bin"), "fill").distinct()
        merged = (roots.withColumn("part", F.pmod(F.xxhash64("bin", F.lit(level)), F.lit(groups)))
                  .groupBy("part").applyInPandas(lambda x: merge(x), "bin long, into long, base long, total long")
                  .select(F.col("bin").alias("root"), "into", F.col("base").alias("shift"), "total"))
        moved = materialize(moved.join(merged, "root", "left").select(
            "bin", F.coalesce("into", "root").alias("root"), (F.col("base") + F.coalesce("shift", F.lit(0))).alias("base"),
            F.coalesce("total", "fill").alias("fill")), "merged")
        left = moved.where(F.col("fill") < limit).select("root").distinct().count()
        if groups == 1 or left > 0.99 * n:      # the groups have met, or what is left no longer fits together
            break
        n, level = left, level + 1
    places = moved.select("bin", "root", "base")
    if moved.count() <= BROADCAST_BINS:
        places = F.broadcast(places)
    return pieces.join(places, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids", F.coalesce("root", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens, and
    report each piece with the checksum of its ids."""
    packed = pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
