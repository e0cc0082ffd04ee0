"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

1. Each text becomes a sketch of 128 registers.  A shingle hash picks a
   register by its top bits; the register keeps the smallest remainder in
   compressed form: its count of leading zeros and the ten bits after the
   first one.
2. Documents with equal shingle sets form a class, represented by one member.
3. Bands of a few registers hash representatives into buckets.  Within a
   bucket, the Jaccard similarity estimated from the registers, corrected for
   chance collisions of compressed values, drops pairs that cannot qualify.
4. Members left with a possible partner fetch their full shingle sets, and
   exact similarity decides.  A task joins what it links and returns only a
   spanning forest, so a large group of copies never becomes a list of pairs.

A bucket with many members is cut into blocks, and each pair of blocks is a
group of its own.  The bands are so narrow that two documents at the threshold
share none with a probability below one in a million (independent registers
assumed).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.spark_tools import bitmap_of, components, in_bitmap, whole_groups
from vetlake.llm.words import shingle_sets, slices, texts_of
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

REGISTERS = 128
MISSED = 1e-6                  # probability that a pair at the threshold shares no band
MANTISSA = 10
BLOCK_ROWS = 1024              # members of a bucket compared within one group
BLOCK_SHINGLES = 4_000_000     # shingles that such a block holds on average at most
MARGIN, ERRORS = 0.15, 4.75    # estimates so far below the threshold, or so many standard errors, still get an exact check


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted array of distinct 64-bit hashes; 0 marks an empty register."""
    shift = np.uint64(64 - 7)
    edges = np.arange(REGISTERS, dtype=np.uint64) << shift
    at = np.searchsorted(shingles, edges)
    out = np.zeros(REGISTERS, np.uint16)
    full = np.flatnonzero(np.append(at[1:], len(shingles)) > at)
    rest = (shingles[at[full]] & ((np.uint64(1) << shift) - np.uint64(1))) >> np.uint64(5)  # 52 bits: exact in a double
    fraction, exponent = np.frexp(rest.astype(np.float64))
    zeros = np.where(rest > 0, 52 - exponent, 53)
    mantissa = np.where(rest > 0, (fraction * 2 - 1) * (1 << MANTISSA), 0).astype(np.int64)
    out[full] = (zeros + 1) * (1 << MANTISSA) + mantissa
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketch rows, less the share of registers expected
    to agree by chance: compressed minima of unrelated sets collide with a
    probability of about 2 / 3 / 2**MANTISSA."""
    used = ((a != 0) | (b != 0)).sum(1)
    same = ((a == b) & (a != 0)).sum(1)
    chance = 2 / 3 / (1 << MANTISSA)
    return np.clip((same / np.maximum(used, 1) - chance) / (1 - chance), 0, 1)


def band_width(threshold: float) -> int:
    """Registers of a band: as many as keep the share of missed pairs below ``MISSED``."""
    return max((n for n in range(1, 9) if (1 - threshold ** n) ** (REGISTERS // n) < MISSED), default=1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        n, digest, sketch = [], [], []
        for own in shingle_sets(texts_of(batch.column("text"))):
            n.append(len(own))
            digest.append(int(own.sum(dtype=np.uint64)) ^ int(np.bitwise_xor.reduce(own)) * 3 % (1 << 64))
            sketch.append(registers(own).tobytes())
        yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()),
                               pa.array(np.array(digest, np.uint64).view(np.int64)), pa.array(sketch, pa.binary())],
                              names=["doc_id", "n_shingles", "digest", "sketch"])


def _pairs(table: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of candidate pairs: equal group, the band in which the two
    sketches first agree, and an estimate within the margin.  Rows are compared
    at growing distance in the sorted table, so no pair table is ever built."""
    key, band = table["key"].to_numpy(), table["band"].to_numpy()
    low, high, block = (table[c].to_numpy() for c in ("low", "high", "block"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    width = band_width(threshold)
    banded = REGISTERS - REGISTERS % width     # registers that the bucket keys cover
    bands = np.arange(0, banded, width)
    least = threshold - max(MARGIN, ERRORS * (threshold * (1 - threshold) / REGISTERS) ** 0.5)
    step, i = 1, np.arange(table.num_rows)
    while True:
        i = i[i + step < table.num_rows]
        i = i[(key[i] == key[i + step]) & (low[i] == low[i + step]) & (high[i] == high[i + step])]
        if not len(i):
            return
        for a in np.array_split(i, len(i) // 20_000 + 1):
            a = a[(low[a] == high[a]) | (block[a] != block[a + step])]
            b = a + step
            near = estimate(sketch[a], sketch[b]) >= least
            a, b = a[near], b[near]
            if len(a):
                agree = np.logical_and.reduceat(sketch[a, :banded] == sketch[b, :banded], bands, axis=1)
                agree &= np.logical_or.reduceat(sketch[a, :banded] != 0, bands, axis=1)
                first = agree.argmax(1) == band[a]
                yield a[first], b[first]
        step += 1


def near_duplicates(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Components of documents whose five-word shingle sets have a Jaccard
    similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` (unique) and ``text``; further columns are
    ignored.  Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable) and kept.  Null, empty and blank texts have no shingles and stay
    alone; a text of fewer than five words has one shingle.  Rows without a
    doc_id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
               .where("doc_id is not null")
    sketches = materialize(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, digest long, sketch binary"), "sketches")
    same_set = ["n_shingles", "digest", "sketch"]
    classes = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("rep"))

    width = band_width(threshold)
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.substring("sketch", 2 * width * i + 1, 2 * width).alias("part"))
                      for i in range(REGISTERS // width)))
    members = materialize(
        classes.select("rep", "n_shingles", F.explode(F.filter(bands, lambda x: x.part != F.lit(bytes(2 * width)))).alias("x"))
        .select("rep", "n_shingles", F.xxhash64("x.band", "x.part").alias("key"), "x.band"), "bands")
    buckets = (members.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
               .where("n > 1")
               .select("key", F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    sketch_of = classes.select("rep", "sketch")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (members.drop("n_shingles").join(buckets, "key").join(sketch_of, "rep")
               .withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
               .withColumn("other", other)
               .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "band", "rep", "sketch"))
    order = ["key", "low", "high"]

    def possible(batches):
        for table in whole_groups(batches, *order):
            found = np.zeros(table.num_rows, bool)
            for a, b in _pairs(table, threshold):
                found[a] = found[b] = True
            yield from table.filter(pa.array(found)).to_batches()

    possible_members = materialize(
        grouped.repartition(*order).sortWithinPartitions(*order).mapInArrow(possible, grouped.schema), "possible")

    wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(possible_members, "rep"))

    def full_sets(batches):
        for batch in batches:
            own = batch.filter(pa.array(in_bitmap(wanted.value, batch.column("doc_id").to_numpy())))
            for part in slices([own], "text"):
                sets = [x.tobytes() for x in shingle_sets(texts_of(part.column("text")))]
                yield pa.record_batch([part.column("doc_id"), pa.array(sets, pa.binary())], names=["rep", "shingles"])

    def confirm(batches):
        for table in whole_groups(batches, *order):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
            reps = table["rep"].to_numpy()
            root = list(range(len(reps)))

            def find(x):
                while root[x] != x:
                    root[x] = root[root[x]]
                    x = root[x]
                return x

            out = []
            for firsts, seconds in _pairs(table, threshold):
                for a, b in zip(firsts.tolist(), seconds.tolist()):
                    x, y = find(a), find(b)
                    n, m = len(sets[a]), len(sets[b])
                    if x == y or min(n, m) < threshold * max(n, m) - 1e-9:
                        continue
                    both = n + m - len(np.unique(np.concatenate([sets[a], sets[b]])))
                    if both >= threshold * (n + m - both) - 1e-9:
                        root[y] = x
                        out.append((reps[a], reps[b]))
            yield pa.record_batch([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["a", "b"])

    edges = (possible_members.join(docs.mapInArrow(full_sets, "rep long, shingles binary"), "rep")
             .repartition(*order).sortWithinPartitions(*order).mapInArrow(confirm, "a long, b long"))
    linked = components(edges)
    component = (classes.join(linked, classes.rep == linked.id, "left")
                 .select(*same_set, F.coalesce("component", "rep").alias("component_id")))
    return (sketches.join(component, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
