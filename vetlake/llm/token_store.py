"""A token file format with random access, and its Spark writer and reader.

Ids are stored as directly addressable codes.  An id is split into eight-bit
chunks, lowest first.  Level 0 holds the first chunk of every id, and a bitmap
marks those that continue; level 1 holds the next chunk of those only, and so
on.  A directory of running counts gives the number of marks before any
position, and that is the position on the next level.  So any token, or any
run of tokens, is read without decoding what stands before it.

A store is a folder with two Parquet tables: ``blocks`` (one row per block of
documents: the codes and the documents' ids and bounds) and ``parts`` (the
number of tokens before each writer task's first block).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetlake.llm.encoding import encode, tokenizer_file
from vetlake.session import scratch_dir
from vetlake.sources.tables import read_table

RANK_BYTES = 64                 # bitmap bytes between two entries of the rank directory
BLOCK_TOKENS = 1 << 20          # a block ends with the document that reaches this number


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of an array of ids below 2**32."""
    rest, parts, sizes = np.asarray(ids, np.uint32), [], []
    while len(rest) or not sizes:
        longer = rest > 255
        bitmap = np.packbits(longer, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BYTES), dtype=np.uint32) if len(bitmap) else np.zeros(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(ones) else ones
        parts += [(rest & 255).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()]
        sizes.append(len(rest))
        rest = rest[longer] >> 8
    return struct.pack(f"<B{len(sizes)}Q", len(sizes), *sizes) + b"".join(parts)


class PackedIds:
    """Random access to the ids in ``pack_ids`` output; nothing is decoded ahead."""

    def __init__(self, data):
        view = memoryview(data)
        sizes = struct.unpack_from(f"<{view[0]}Q", view, 1)
        at, self.levels = 1 + 8 * len(sizes), []
        for n in sizes:
            bits = -(-n // 8)
            blocks = -(-bits // RANK_BYTES)
            self.levels.append((np.frombuffer(view, np.uint8, n, at), np.frombuffer(view, np.uint8, bits, at + n),
                                np.frombuffer(view, "<u4", blocks, at + n + bits)))
            at += n + bits + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _marks_before(self, level: int, position: int) -> int:
        chunks, bitmap, ranks = self.levels[level]
        if not len(ranks):
            return 0
        byte = position >> 3
        block = min(byte // RANK_BYTES, len(ranks) - 1)
        count = int(ranks[block]) + int(np.bitwise_count(bitmap[block * RANK_BYTES:byte]).sum())
        return count + (int(bitmap[byte]) & ((1 << (position & 7)) - 1)).bit_count() if position & 7 else count

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids at positions [start, end)."""
        out, at = np.zeros(end - start, np.uint32), np.arange(end - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if end <= start:
                break
            out[at] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            marks = np.unpackbits(bitmap[start >> 3:(end + 7) >> 3], bitorder="little")[start & 7:][:end - start]
            at = at[marks == 1]
            start = self._marks_before(level, start)
            end = start + len(at)
        return out

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode all texts and write them as a token store in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty, rows
    without a doc_id are left out, and further columns are ignored.  A row that
    stands there twice is stored twice.  Each document ends with ``end_id``.
    """
    def blocks(batches):
        part, start, ids, bounds, codes = TaskContext.get().partitionId(), 0, [], [0], []

        def block():
            return pa.RecordBatch.from_pydict(
                {"part": [part], "start": [start], "n_tokens": [bounds[-1]], "doc_ids": [ids], "bounds": [bounds],
                 "codes": [pack_ids(np.concatenate(codes))]}, schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                codes.append(np.append(encode(text.as_py(), tokenizer), np.uint32(end_id)))
                ids.append(doc_id)
                bounds.append(bounds[-1] + len(codes[-1]))
                if bounds[-1] >= BLOCK_TOKENS:
                    yield block()
                    start, ids, bounds, codes = start + bounds[-1], [], [0], []
        if ids:
            yield block()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", longs), ("bounds", longs), ("codes", pa.binary())])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, "part int, start long, n_tokens long, doc_ids array<long>, bounds array<long>, codes binary")
     .write.parquet(f"{path}/blocks"))
    totals = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token store: doc_id, start (tokens of all documents
    before it) and ids (little-endian unsigned 32-bit integers)."""
    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                codes = PackedIds(batch.column("codes")[row].as_buffer())
                first = batch.column("before")[row].as_py() + batch.column("start")[row].as_py()
                bounds = batch.column("bounds")[row].values.to_numpy()
                ids = [codes.read(a, b).astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([batch.column("doc_ids")[row].values, pa.array(first + bounds[:-1]), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "ids"])

    blocks, parts = (spark.read.parquet(f"{path}/{x}") for x in ("blocks", "parts"))
    return blocks.join(parts, "part").mapInArrow(documents, "doc_id long, start long, ids binary")


def run_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole ``documents`` table as a token store, read it back and
    report each document's place, length and checksum."""
    path = scratch_dir(spark, "token-store")
    write_tokens(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
