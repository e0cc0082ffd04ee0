"""Removal of long byte strings that occur before, by prefix doubling.

The question is, for every position of every text, whether the ``length``
bytes that start there also start at an earlier position.  Positions are
ranked by names of growing pieces; Spark sorts the pairs of name and position,
and only positions whose name occurs twice go on to a piece twice as long:

1. A third of the length, at sampled positions only.  In every string of
   ``length`` bytes the smallest-named short piece is its sample, so equal
   strings have equal samples, and a string whose sample is unique is unique.
   Neighbouring positions that share a sample form a run.  Runs that cover the
   same bytes are ranked as one: all but the first are repeats throughout.
2. Two thirds of the length, on either side of the sample, for the first of
   each kind of run, where runs of other kinds have the same sample.
3. Single positions at full length, for what is left.

Each task first ranks what it has gathered itself, so only one position of
each name leaves it, however common a passage is.  Names that occur twice are
carried back to the texts as bitmaps of fixed size.  These only spare work: a
false hit sends a position to the next round, where its name decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.spark_tools import bitmap_of, in_bitmap
from vetlake.llm.words import Texts, mix, prefix_hashes, slices, span_hashes, texts_of
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

PLACE_BITS = 23                   # a piece of text ranked at once is shorter than 2**23 bytes
PIECE = 1 << 20                   # bytes of a huge text ranked at once, at about 100 bytes of memory each
GATHERED_ROWS = 2_000_000         # rows that a task ranks by itself before they leave it


def _pieces(texts: Texts, overlap: int):
    """Runs of whole texts, or parts of a huge text that overlap by
    ``overlap`` bytes: (texts, number of the first one, bytes left out)."""
    if len(texts.data) <= PIECE + overlap:
        yield texts, 0, 0
        return
    for i, (a, b) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:])):
        for at in range(a, max(b - overlap, a + 1), PIECE):
            end = min(b, at + PIECE + overlap)
            yield Texts(texts.data[at:end], np.array([0, end - at])), i, at - a


@dataclass
class Runs:
    """Runs of positions that share a sample: first and last position, the
    sample's place, and the names of the sample, of all bytes that the run
    covers, and of two thirds of the length on either side of the sample."""

    begin: np.ndarray
    stop: np.ndarray
    place: np.ndarray
    sample: np.ndarray
    name: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray


def _runs(texts: Texts, length: int) -> Runs:
    sums = prefix_hashes(texts.data)
    short = max(length // 3, 1)
    n = len(texts.data) - length + 1
    if n <= 0:
        return Runs(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 4, sums)
    at = np.arange(len(texts.data) - short + 1)
    names = span_hashes(sums, at, at + short)
    # The smallest name, then the leftmost place, over each string's short pieces.
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, span = (names & ~low) | at.astype(np.uint64), 1, length - short + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sample = (least[:n] & low).astype(np.int64)
    end_of_text = np.repeat(texts.bounds[1:], texts.bounds[1:] - texts.bounds[:-1])[:n]
    fits = np.arange(n) + length <= end_of_text
    new = np.append(True, (sample[1:] != sample[:-1]) | (end_of_text[1:] != end_of_text[:-1]) | ~fits[:-1])
    begin = np.flatnonzero(new & fits)
    stop = np.flatnonzero(fits & np.append(new[1:] | ~fits[1:], True))
    place = sample[begin]
    return Runs(begin, stop, place, names[place], span_hashes(sums, begin, stop + length),
                span_hashes(sums, np.maximum(place - short, 0), place + short),
                span_hashes(sums, place, np.minimum(place + length - short, len(texts.data))), sums)


def _placed(batches, length: int):
    """Runs of every text, with each one's doc_id and what to add to a
    position to get its place in the document."""
    for batch in slices(batches, "text"):
        ids = batch.column("doc_id").to_numpy()
        for texts, row, skipped in _pieces(texts_of(batch.column("text")), length - 1):
            runs = _runs(texts, length)
            own = np.searchsorted(texts.bounds, runs.begin, "right") - 1
            yield ids[own + row], skipped - texts.bounds[own], runs


def _ranked(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Sort gathered rows by name and place.  The first row of each name stays
    open; for the others an earlier one is known, and they need no more names.
    A place that comes twice, from a repeated document row, is kept once."""
    columns = [np.concatenate(x) for x in zip(*parts)]
    name, doc_id, start = columns[:3]
    order = np.lexsort((start, doc_id, name))
    order = order[np.append(True, (np.diff(name[order]) != 0) | (np.diff(doc_id[order]) != 0) | (np.diff(start[order]) != 0))[:len(order)]]
    name = name[order]
    is_open = np.append(True, name[1:] != name[:-1])[:len(name)]
    kept = {"doc_id", "start", "last"}
    return pa.record_batch([*(pa.array(x[order] if n in kept else np.where(is_open, x[order], 0)) for n, x in zip(names, columns)), pa.array(is_open)],
                           names=[*names, "open"])


def _gathered(parts, names: list[str]):
    """``_ranked`` over as many rows as a task may hold."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= GATHERED_ROWS:
            yield _ranked(held, names)
            held, n = [], 0
    if held:
        yield _ranked(held, names)


def _rerank(rows: DataFrame) -> DataFrame:
    """Rank open rows of all tasks together: only the first of each name stays
    open.  An open place that several tasks found is kept once."""
    def ranked(batches):
        last = (None, None, None)
        for batch in batches:
            if not batch.num_rows:
                continue
            is_open = batch.column("open").to_numpy(zero_copy_only=False)
            keys = [batch.column(c).to_numpy() for c in ("name", "doc_id", "start")]
            new, moved, at = [np.append(x[0] != y, x[1:] != x[:-1]) for x, y in zip(keys, last)]
            last = tuple(x[-1] for x in keys)
            batch = batch.set_column(batch.schema.get_field_index("open"), "open", pa.array(new & is_open))
            yield batch.filter(pa.array(~is_open | new | moved | at))

    # Closed rows are dealt out by their place, so that a common passage does not fill one task.
    return rows.repartition(F.when(F.col("open"), F.col("name")).otherwise(F.xxhash64("doc_id", "start"))).sortWithinPartitions("name", "doc_id", "start").mapInArrow(ranked, rows.schema)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges of ``docs`` (doc_id, text) covered by strings of ``length``
    bytes that also start earlier: a smaller doc_id, or the same document and
    an earlier start.  Returns doc_id and spans, an array of disjoint ranges
    (first, last) in order; documents without any are left out.
    """
    context, short = docs.sparkSession.sparkContext, max(length // 3, 1)

    def signed(x):
        return x.view(np.int64)

    def twice(names: DataFrame):
        """Bitmap of the names that occur more than once; ``n`` counts them."""
        return context.broadcast(bitmap_of(names.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1"), "name", 1 << 27))

    def samples(batches):
        held, n = [], 0
        for *_, runs in _placed(batches, length):
            held.append(runs.sample)
            n += len(runs.sample)
            if n >= GATHERED_ROWS:
                yield counted(held)
                held, n = [], 0
        if held:
            yield counted(held)

    def counted(held):
        distinct, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(signed(distinct)), pa.array(n)], names=["name", "n"])

    shared = twice(docs.mapInArrow(samples, "name long, n long"))

    def runs_of(batches):
        def parts():
            for ids, shift, runs in _placed(batches, length):
                on = in_bitmap(shared.value, runs.sample)
                yield tuple(x[on] for x in (signed(mix(runs.sample) ^ runs.name), ids, runs.begin + shift, runs.stop + shift,
                                            signed(runs.sample), signed(runs.left), signed(runs.right)))
        return _gathered(parts(), ["name", "doc_id", "start", "last", "sample", "left", "right"])

    found = materialize(_rerank(docs.mapInArrow(runs_of, "name long, doc_id long, start long, last long, sample long, left long, right long, open boolean")), "runs")
    first = found.where("open")
    kinds = twice(first.select(F.col("sample").alias("name"), F.lit(1).alias("n")))
    sides = twice(first.select(F.explode(F.array("left", "right")).alias("name"), F.lit(1).alias("n")))
    places = context.broadcast(bitmap_of(first.select(_place(F.col("doc_id"), F.col("start")).alias("place")), "place", 1 << 27))

    def positions(batches):
        def parts():
            for ids, shift, runs in _placed(batches, length):
                on = in_bitmap(kinds.value, runs.sample)
                on[on] = in_bitmap(places.value, _place(ids[on], (runs.begin + shift)[on]))
                begin, stop, ids, shift = runs.begin[on], runs.stop[on], ids[on], shift[on]
                # Up to ``middle`` a string holds the left side of its sample, after it the right one.
                middle = np.clip(runs.place[on] - short, begin - 1, stop)
                begin = np.where(in_bitmap(sides.value, runs.left[on]), begin, middle + 1)
                stop = np.where(in_bitmap(sides.value, runs.right[on]), stop, middle)
                size = np.maximum(stop - begin + 1, 0)
                at = np.repeat(begin, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield signed(span_hashes(runs.sums, at, at + length)), np.repeat(ids, size), at + np.repeat(shift, size)
        return _gathered(parts(), ["name", "doc_id", "start"])

    single = _rerank(docs.mapInArrow(positions, "name long, doc_id long, start long, open boolean"))
    spans = found.where("not open").select("doc_id", "start", "last").union(
        single.where("not open").select("doc_id", "start", F.col("start").alias("last")))

    def merged(batches):
        for batch in batches:
            out = []
            for own in batch.column("spans"):
                a, b = (x.to_numpy() for x in own.values.flatten())
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order] + length)
                new = np.append(True, a[1:] > b[:-1])
                out.append([{"first": int(x), "last": int(y)} for x, y in zip(a[new], b[np.append(new[1:], True)])])
            yield pa.record_batch([batch.column("doc_id"), pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))], names=["doc_id", "spans"])

    return (spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("spans"))
            .mapInArrow(merged, "doc_id long, spans array<struct<first:bigint,last:bigint>>"))


def _place(doc_id, start):
    """A place as one number, by the same rule for Spark columns and arrays."""
    low = (1 << 40) - 1       # so that no product overflows
    doc_id = doc_id & low if isinstance(doc_id, np.ndarray) else doc_id.bitwiseAND(F.lit(low))
    return doc_id * 1_000_003 + start * 7_919


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut repeated strings out of every text.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, a null
    text counts as empty, and rows without a doc_id are left out.  A row that
    stands there twice is no copy of itself: both get the result of one.
    Returns doc_id, n_bytes, spans (what was cut) and kept, the bytes that
    remain; a cut may fall inside a character.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
               .where("doc_id is not null")
    spans = materialize(repeated_spans(docs, length), "spans")

    def cut(batches):
        for batch in batches:
            kept = []
            for text, own in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, at, parts = text.as_buffer(), 0, []
                for span in own or ():
                    parts.append(data[at:span["first"]])
                    at = span["last"]
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.record_batch([batch.column("doc_id"), pa.array([x.as_buffer().size for x in batch.column("text")], pa.int64()), batch.column("spans"), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<first:bigint,last:bigint>>, kept binary")


def cut_texts(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; all columns stay,
    and ``n_chars``, where there is one, is counted anew.

    A cut never splits a character: one that a repeat covers only in part is
    kept.  Texts without repeats, nulls included, stay as they are; documents
    of which nothing but white space is left are dropped.  A row that stands
    there twice is no copy of itself, and both stay.
    """
    spans = materialize(repeated_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                                       .where("doc_id is not null"), length), "spans")
    inside = 0b10000000          # the top bits 10 mark the second and later bytes of a character

    def cut(batches):
        for batch in batches:
            out = []
            for text, own in zip(batch.column("text"), batch.column("__spans").to_pylist()):
                data, at, parts = text.as_buffer().to_pybytes(), 0, []
                for span in own:
                    first, last = span["first"], span["last"]
                    while first < last and data[first] & 0b11000000 == inside:
                        first += 1
                    while first < last < len(data) and data[last] & 0b11000000 == inside:
                        last -= 1
                    parts.append(data[at:first])
                    at = last
                out.append(b"".join([*parts, data[at:]]).decode())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(out, pa.string())).drop_columns(["__spans"])

    spans = spans.select(F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans"))
    found = docs.join(spans, docs.doc_id == F.col("__doc"), "left")
    changed = found.where("__spans is not null").select(*docs.columns, "__spans").mapInArrow(cut, docs.schema).where(~F.col("text").rlike(r"^\s*$"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.where("__spans is null").select(docs.columns).union(changed.select(docs.columns))


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut 100-byte repeats out of the whole ``documents`` table and report
    what was removed and a digest of what remains."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x.last - x.first)
    return cut.select("doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).alias("n_removed"),
                      F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
