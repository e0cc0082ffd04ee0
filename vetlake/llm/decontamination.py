"""Benchmark decontamination: find copies of test items in training documents.

All word n-grams of an item are its seeds, since any of them may be the one
that an edited copy left unchanged.  Where a document holds a seed and enough
of the item's words around it, that stretch is aligned with the item by the
Smith-Waterman algorithm, on words, so edited and partly paraphrased copies
score high while chance meetings of common words do not.

The items are a stated query set.  They are broadcast in blocks of bounded
size, and each block meets all documents; no document is ever moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.spark_tools import in_bitmap
from vetlake.llm.words import Words, grams, slices, texts_of, words_of
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

SEED_WORDS = 3           # any run of so many unchanged words leads to an alignment
MISMATCH, GAP = 0.5, 0.5   # costs, where a matching word earns 1
BLOCK_WORDS = 1_000_000  # item words broadcast at once, about 50 MB with their seeds


@dataclass
class Seeds:
    """Sorted n-gram hashes and where each occurs: the item and the position in it."""

    hash: np.ndarray
    item: np.ndarray
    position: np.ndarray
    bitmap: np.ndarray       # prefilter

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``hashes``, item, position in the item) of all meetings."""
        at = np.flatnonzero(in_bitmap(self.bitmap, hashes))
        first = np.searchsorted(self.hash, hashes[at])
        times = np.searchsorted(self.hash, hashes[at], "right") - first
        index = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[index], self.position[index]


@dataclass
class Items:
    """Test items as word hashes laid end to end, with an index of n-grams."""

    ids: list
    first: np.ndarray
    words: np.ndarray
    seeds: Seeds             # of items long enough to be aligned
    whole: dict[int, Seeds]  # shorter items by their number of words, each as a single n-gram


def _bitmap(hashes: np.ndarray, bits: int = 1 << 24) -> np.ndarray:
    marks = np.zeros(bits, bool)
    marks[hashes & np.uint64(bits - 1)] = True
    return np.packbits(marks, bitorder="little")


def _seeds(words: Words, items: np.ndarray, size: int) -> Seeds:
    """Index every n-gram of ``size`` words of the given items."""
    hashes, item, position = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in items:
        own = grams(words.hash[words.first[i]:words.first[i + 1]], size)
        hashes.append(own)
        item.append(np.full(len(own), i))
        position.append(np.arange(len(own)))
    hashes, item, position = (np.concatenate(x) for x in (hashes, item, position))
    order = np.argsort(hashes, kind="stable")
    return Seeds(hashes[order], item[order], position[order], _bitmap(hashes))


def _index(rows: list, min_words: int) -> Items:
    words = words_of(texts_of(pa.array([r.text for r in rows], pa.string())))
    length = np.diff(words.first)
    whole = {int(n): _seeds(words, np.flatnonzero(length == n), int(n)) for n in np.unique(length[length < min_words])}
    return Items([r.item_id for r in rows], words.first, words.hash, _seeds(words, np.flatnonzero(length >= min_words), SEED_WORDS), whole)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences (Smith-Waterman): its score
    and the position in ``text`` after its last word."""
    slope = GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope       # gaps in the item
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _aligned(words: np.ndarray, items: Items, threshold: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, first word, end) of each copy in one document."""
    for n, seeds in items.whole.items():
        for start, item, _ in zip(*seeds.find(grams(words, n))):
            yield int(item), 1.0, int(start), int(start) + n
    at, item, position = items.seeds.find(grams(words, SEED_WORDS))
    if not len(at):
        return
    begin = at - position
    order = np.lexsort((begin, item))
    item, begin = item[order], begin[order]
    length = (items.first[1:] - items.first[:-1])[item]
    # Seeds that point to about the same place belong to one copy.
    new = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > length[1:] // 2)))
    for a, b in zip(new, np.append(new[1:], len(item))):
        n = int(length[a])
        start, end = max(0, int(begin[a]) - n // 2), int(begin[b - 1]) + n + n // 2
        own = items.words[items.first[item[a]]:items.first[item[a] + 1]]
        # A score is at most the number of item words that occur here at all.
        if np.isin(own, words[start:end]).sum() < threshold * n:
            continue
        score, stop = align(own, words[start:end])
        if score >= threshold * n:
            back, length_back = align(own[::-1], words[start:start + stop][::-1])
            yield int(item[a]), score / n, start + stop - length_back, start + stop


def contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, min_words: int = 8) -> DataFrame:
    """Copies of benchmark items in documents.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; further columns are ignored, and rows without an id are left out.
    Returns a row per copy: doc_id, item_id, score (alignment score as a share
    of the item's words, from ``threshold`` to 1), and the words [start_word,
    end_word) of the document that it takes up.  Items of fewer than
    ``min_words`` words meet similar ones by chance, so only their whole word
    sequence counts as a copy.  Null and empty items match nothing; nor does a
    null or empty document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    size = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null") \
                     .withColumn("n", size).where(F.col("n") > 0)
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, score double, start_word long, end_word long"
    found = spark.createDataFrame([], schema)
    held, n = [], 0
    for row in items.toLocalIterator():
        held.append(row)
        n += row.n
        if n >= BLOCK_WORDS:
            found, held, n = found.union(_copies_of(held, docs, threshold, min_words, schema)), [], 0
    return found.union(_copies_of(held, docs, threshold, min_words, schema)) if held else found


def _copies_of(rows: list, docs: DataFrame, threshold: float, min_words: int, schema: str) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(_index(rows, min_words))
    columns = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def copies(batches):
        for batch in slices(batches, "text"):
            words, ids, out = words_of(texts_of(batch.column("text"))), batch.column("doc_id"), []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                out += [(ids[i].as_py(), index.value.ids[item], *rest) for item, *rest in _aligned(words.hash[a:b], index.value, threshold)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*out), columns)], schema=columns)

    return docs.mapInArrow(copies, schema)


def clean_documents(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns."""
    leaked = materialize(contamination(docs, benchmark, threshold).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Copies of all ``benchmark`` items in the whole ``documents`` table."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
