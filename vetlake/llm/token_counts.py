"""Exact token counts for texts of any length.

A huge text is cut into overlapping chunks that different tasks encode.  Where
two chunks overlap, both list the places where a token begins after white
space.  The tokenizer never looks across such a place, so if both have one in
common, the encoding up to it from the first chunk and from it on in the
second one is the encoding of the whole.  If they have none, the text is cut
again with larger chunks and overlaps.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetlake.llm.encoding import tokenizer_file
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

CACHED_WORDS = 400_000
# Runs of characters without Unicode's White_Space property.
_WORD = re.compile("[^\t-\r \x85\xa0  -     　]+")


class WordTokens:
    """Token counts of the words between white space, each encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> list[int]:
        new = list({w for w in words if w not in self.known})
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, list(set(words))
        self.known.update(zip(new, (len(x.ids) for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [self.known[w] for w in words]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _boundaries(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Places in a chunk where a token begins after white space, and the
    tokens before each; the chunk's end and its total come last."""
    found = list(_WORD.finditer(text))
    counts = _word_tokens(path).counts([m[0] for m in found])
    return np.array([m.start() for m in found] + [len(text)], np.int64), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def token_counts(docs: DataFrame, tokenizer: str, chunk: int = 1 << 16, overlap: int = 256) -> DataFrame:
    """Count the tokens of every text, without added special tokens.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, a null
    text counts as empty, equal rows count once, and rows without a doc_id are
    left out.  ``tokenizer`` is a tokenizer file whose tokens do not cross white
    space.  ``chunk`` and ``overlap`` are in characters; the overlap must stay
    below half a chunk.  Returns doc_id, n_bytes and n_tokens.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
               .where("doc_id is not null")

    def short(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                words = [_WORD.findall(x) for x in batch.column("text").to_pylist()]
                counts = np.concatenate([[0], np.cumsum(_word_tokens(tokenizer).counts([w for x in words for w in x]))])
                ends = np.cumsum([0] + [len(x) for x in words])
                yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array((counts[ends[1:]] - counts[ends[:-1]]).astype(np.int64))],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    done = sized.where(F.length("text") <= chunk).mapInArrow(short, "doc_id long, n_bytes long, n_tokens long")
    todo = sized.where(F.length("text") > chunk)
    while True:
        chunks = materialize(_encode_chunks(todo, tokenizer, chunk, overlap).dropDuplicates(["doc_id", "number"]), "chunks")
        following = chunks.select("doc_id", (F.col("number") - 1).alias("number"), "head")
        shared = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("head")))
        spliced = chunks.drop("head").join(following, ["doc_id", "number"], "left").withColumn("at", shared)
        twice = F.col("n_tokens") - F.element_at("tail", F.col("at")) + F.element_at("head", F.col("at"))
        totals = spliced.groupBy("doc_id", "n_bytes").agg(
            F.sum(F.col("n_tokens") - F.when(F.col("last"), 0).otherwise(twice)).alias("n_tokens"),
            F.bool_or(~F.col("last") & F.col("at").isNull()).alias("failed"))
        done = done.union(totals.where("not failed").drop("failed"))
        failed = totals.where("failed").select("doc_id")
        if failed.isEmpty():
            return done.dropDuplicates(["doc_id"])
        todo = todo.join(failed, "doc_id", "left_semi")
        chunk, overlap = 4 * chunk, min(16 * overlap, 2 * chunk - 1)


def _encode_chunks(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """Encode each chunk of each text by itself.  ``head`` and ``tail`` map the
    boundaries inside the overlap with the previous and the next chunk to the
    tokens before them in this chunk."""
    def cut(batches):
        for batch in batches:
            for doc_id, n_bytes, text in zip(*(batch.column(c) for c in ("doc_id", "n_bytes", "text"))):
                text = text.as_py()
                starts = range(0, max(len(text) - overlap, 1), chunk - overlap)
                for i, at in enumerate(starts):
                    yield pa.record_batch([pa.array([doc_id.as_py()]), pa.array([n_bytes.as_py()]), pa.array([i], pa.int32()), pa.array([at], pa.int64()),
                                           pa.array([i == len(starts) - 1]), pa.array([text[at:at + chunk]])],
                                          names=["doc_id", "n_bytes", "number", "start", "last", "text"])

    pairs = pa.map_(pa.int64(), pa.int64())

    def encode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                start, text = batch.column("start")[i].as_py(), batch.column("text")[i].as_py()
                at, before = _boundaries(text, tokenizer)
                # A chunk may begin inside a word, so its first character is no boundary, nor is its end.
                inner = (at > 0) & (at < len(text))
                head, tail = inner & (at < overlap), inner & (at >= chunk - overlap)
                sides = [pa.array([list(zip((start + at[x]).tolist(), before[x].tolist()))], pairs) for x in (head, tail)]
                yield pa.record_batch([*(batch.column(c).slice(i, 1) for c in ("doc_id", "n_bytes", "number", "last")), pa.array(before[-1:]), *sides],
                                      names=["doc_id", "n_bytes", "number", "last", "n_tokens", "head", "tail"])

    return (texts.mapInArrow(cut, "doc_id long, n_bytes long, number int, start long, last boolean, text string")
            .repartition("doc_id", "number")
            .mapInArrow(encode, "doc_id long, n_bytes long, number int, last boolean, n_tokens long, head map<long,long>, tail map<long,long>"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of the whole ``documents`` table and mark texts of more than 2048."""
    counts = token_counts(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
