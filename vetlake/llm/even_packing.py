"""Packing into evenly filled training sequences by multiway differencing.

Documents longer than a sequence first fill whole ones.  What is left is cut
into pieces of up to a quarter of a sequence and divided among as many
sequences as the tokens need.  Partial partitions, each with one piece for
every sequence, are merged by the largest difference first: the fullest
sequence of one meets the emptiest of the other, so their imbalances cancel
out.  If a sequence exceeds its capacity, there are too few sequences for the
tokens, and fewer tokens are divided among them.  The small room that is left
in each, 1 % or so, is filled exactly by cutting up the last documents.

Each task packs the documents that it encodes, a few million tokens at a time,
and nothing is shuffled.  Its last tokens, fewer than a sequence holds, go into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetlake.llm.encoding import tokenizer_file
from vetlake.llm.words import LOWER, Texts, prefix_hashes, slices, span_hashes, texts_of, words_of
from vetlake.sources.tables import read_table

LOCAL_TOKENS = 4 << 20     # ids that a task holds while it packs them
SLICE_BYTES = 1 << 20      # text bytes encoded at once
CACHED_IDS = 4 << 20       # ids of known words that a worker keeps
JOINED_WORDS = 500         # new words encoded in one go
MARKS = ".,;:!?"
IS_MARK = np.isin(np.arange(256), [ord(x) for x in MARKS])
IS_LETTER = (LOWER >= ord("a")) & (LOWER <= ord("z"))


class WordEncoder:
    """Token ids of whole texts from those of their words, each encoded once.

    Words lie between ASCII white space, across which the tokenizer never
    looks.  Where it also separates a punctuation mark from a letter before it,
    marks at the end are words of their own, and where it ignores case, so does
    the search for known words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")       # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        letters, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.case = LOWER if self._ids(letters) == self._ids(upper) else np.arange(256, dtype=np.uint8)
        self.parts_marks = all(self._ids(x + m) == self._ids(x) + self._ids(m) for x in letters + upper for m in MARKS) and \
            not any(m.encode() in x for m in MARKS for x in self.special)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _words(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """First word of each text; start, end and hash of each word."""
        words, data = words_of(texts), texts.data
        start, end, first = words.start, words.end, words.first
        if self.parts_marks and len(start):
            marked = IS_MARK[data[end - 1]] & IS_LETTER[data[end - 2]] & (end - start > 1)
            first = first + np.append(0, np.cumsum(marked))[first]
            twice = np.repeat(np.arange(len(start)), 1 + marked)
            mark = np.append(False, twice[1:] == twice[:-1])
            start, end = np.where(mark, end[twice] - 1, start[twice]), end[twice] - np.append(mark[1:], False)
        sums = prefix_hashes(self.case[data])
        hashes = span_hashes(sums, start, end) if len(start) else words.hash
        # Special strings count as written, so words that hold one in any case are hashed as written.
        lower = self.case[data].tobytes()
        for special in self.special if self.case is LOWER else ():
            at = lower.find(special.lower())
            while at >= 0:
                word = np.searchsorted(start, at, "right") - 1
                own = hashlib.blake2b(data[start[word]:end[word]].tobytes(), digest_size=8)
                hashes[word] = int.from_bytes(own.digest(), "little")
                at = lower.find(special.lower(), at + 1)
        return first, start, end, hashes

    def _forget(self) -> None:
        self.hash, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.hash, hashes)
        return place, self.hash[np.minimum(place, len(self.hash) - 1)] == hashes if len(self.hash) else np.zeros(len(hashes), bool)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, one after another, and how many each has.  Many
        words are encoded in one go, with a special string between them."""
        ids, sizes = [], []
        for i in range(0, len(words), JOINED_WORDS):
            part = words[i:i + JOINED_WORDS]
            if self.special:
                mark = self.special[0].decode()
                own = np.array(self._ids(mark.join(part)), np.uint32)
                between = own == self.tokenizer.token_to_id(mark)
                if between.sum() == len(part) - 1:             # no word holds that string itself
                    ids.append(own[~between])
                    sizes.append(np.diff(np.concatenate([[-1], np.flatnonzero(between), [len(own)]])) - 1)
                    continue
            each = [self._ids(x) for x in part]
            ids.append(np.array([i for x in each for i in x], np.uint32))
            sizes.append(np.array([len(x) for x in each]))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text begins and the last ends."""
        first, first_byte, end, hashes = self._words(texts)
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > CACHED_IDS:
            self._forget()
        new = ~self._find(distinct)[1]
        if new.any():
            data = texts.data.tobytes()
            spans = zip(first_byte[example[new]].tolist(), end[example[new]].tolist())
            ids, size = self._encode_words([data[a:b].decode() for a, b in spans])
            start = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hash, distinct[new])
            self.hash, self.start, self.size = (np.insert(x, at, y) for x, y in ((self.hash, distinct[new]), (self.start, start), (self.size, size)))
        known = self._find(distinct)[0]
        start, size = self.start[known][back], self.size[known][back]
        ends = np.append(0, np.cumsum(size))
        return self.ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])], ends[first]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def divide(sizes: np.ndarray, ways: int) -> tuple[np.ndarray, np.ndarray]:
    """Divide items among ``ways`` sets of nearly equal size.  Returns a column
    of items for each set, -1 where there is none, and the size of each set."""
    items = np.full(-(-max(len(sizes), 1) // ways) * ways, -1)
    items[:len(sizes)] = np.argsort(-sizes, kind="stable")
    loads = np.where(items >= 0, np.append(sizes, 0)[items], 0).reshape(-1, ways)
    partial = [(int(x[-1] - x[0]), i, x, own[None]) for i, (x, own) in enumerate(zip(loads, items.reshape(-1, ways)))]
    heapq.heapify(partial)                     # the largest difference comes first; loads are in descending order
    made = len(partial)
    while len(partial) > 1:
        (_, _, a, own), (_, _, b, others) = heapq.heappop(partial), heapq.heappop(partial)
        total = a + b[::-1]
        order = np.argsort(-total, kind="stable")
        total, made = total[order], made + 1
        heapq.heappush(partial, (int(total[-1] - total[0]), made, total, np.concatenate([own, others[:, ::-1]])[:, order]))
    return partial[0][3], partial[0][2]


def _cut(ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut segments that lie end to end at more places: the number of the
    segment that each piece belongs to, and its first and last place."""
    last = np.unique(np.concatenate([ends, places]))
    last = last[last > 0]
    return np.searchsorted(ends, last), np.append(0, last[:-1])[:len(last)], last


def _parts(sizes: np.ndarray, most: int) -> np.ndarray:
    """Places that cut segments into parts of about 0.4 to 1.6 times equal
    ones of at most ``most``.  Parts of many sizes can be divided evenly;
    equal ones could not, unless their number fits."""
    parts = -(-sizes // most)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    shift = np.where(number > 0, 0.6 * (number * 0.618034 % 1 - 0.5), 0)
    return np.repeat(np.cumsum(sizes) - sizes, parts) + (np.repeat(sizes / np.maximum(parts, 1), parts) * (number + shift)).astype(np.int64)


def _powers_of_two(total: int) -> list[int]:
    return [1 << i for i in range(total.bit_length()) if total >> i & 1]


def arrange(sizes: np.ndarray, capacity: int, last: bool) -> tuple[np.ndarray, ...]:
    """Cut segments and place them in sequences.  Returns, for each piece, the
    segment, its start there, its length, the sequence and the offset.  Unless
    this is the ``last`` call, pieces for which no sequence is full yet are
    placed in sequence -1."""
    whole = sizes // capacity * capacity                   # the first tokens of long segments fill whole sequences
    full = np.repeat(np.arange(len(sizes)), whole // capacity)
    start = (np.arange(len(full)) - np.searchsorted(full, full)) * capacity
    out = [(full, start, np.full(len(full), capacity), np.arange(len(full)), np.zeros(len(full), np.int64))]
    used, rest = len(full), sizes - whole
    ends, total = np.cumsum(rest), int(rest.sum())
    ways, room, parts = total // capacity, max(capacity // 128, 1), _parts(rest, max(capacity // 4, 1))
    while ways:
        even = ways * max(capacity - room, 0)              # tokens to divide; those behind them fill the room that is left
        own, first, end = _cut(ends, np.append(parts, even))
        own, first, end = (x[end <= even] for x in (own, first, end))
        sets, loads = divide(end - first, ways)
        if loads.max() <= capacity:
            break
        room *= 2                                          # more sequences for each token

    def piece(own, first, end):
        return own, whole[own] + first - (ends - rest)[own], end - first

    if ways:
        lengths = np.where(sets >= 0, np.append(end - first, 0)[sets], 0)
        offsets, there = np.cumsum(lengths, 0) - lengths, sets >= 0
        chosen = sets[there]
        out.append((*piece(own[chosen], first[chosen], end[chosen]), used + np.nonzero(there)[1], offsets[there]))
    else:
        even, loads = 0, np.zeros(0, np.int64)
    # What is left fills those sequences exactly, and then ones of 1, 2, 4, ... tokens, or waits for the next call.
    filled = np.append(loads, np.zeros(len(powers := _powers_of_two(total - ways * capacity) if last else []), np.int64))
    bounds = even + np.cumsum([*(capacity - loads), *powers])
    own, first, end = _cut(ends, np.append(bounds, even).astype(np.int64))
    own, first, end = (x[first >= even] for x in (own, first, end))
    sequence = np.searchsorted(bounds, end)
    waits = sequence == len(bounds)
    begin, filled = np.append(even, bounds), np.append(filled, 0)
    out.append((*piece(own, first, end), np.where(waits, -1, used + sequence), (first - begin[sequence] + filled[sequence]).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def pack_evenly(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into evenly filled sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, a null
    text counts as empty, and rows without a doc_id are left out.  A row that
    stands there twice is packed twice.  A document is its token ids and
    ``end_id``; ``tokenizer`` is a tokenizer file whose tokens do not cross
    white space.  Returns one row per piece: doc_id, start (in the document),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens (of the
    whole document), sequence_id and offset.
    """
    def packed(batches):
        task, chunk, held, total = TaskContext.get().partitionId(), 0, [], 0

        def placed(last):
            """Arrange what is held; what no sequence takes yet is held on."""
            doc_id, before, tokens, sizes, ids = (np.concatenate(x) for x in zip(*held))
            own, start, length, sequence, offset = arrange(sizes, capacity, last)
            at = (np.cumsum(sizes) - sizes)[own] + start
            left = sequence < 0
            held[:] = [(doc_id[own[left]], (before[own] + start)[left], tokens[own[left]], length[left],
                        np.concatenate([ids[:0], *(ids[a:b] for a, b in zip(at[left], (at + length)[left]))]))] if left.any() else []
            own, start, length, sequence, offset, at = (x[~left] for x in (own, start, length, sequence, offset, at))
            return pa.record_batch([pa.array(doc_id[own]), pa.array(before[own] + start), pa.array(length),
                                    pa.array([ids[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist())], pa.binary()),
                                    pa.array(tokens[own]), pa.array((task << 40) + (chunk << 24) + sequence), pa.array(offset)],
                                   names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches, "text", SLICE_BYTES):
            ids, bounds = _encoder(tokenizer).encode(texts_of(batch.column("text")))
            sizes = np.diff(bounds) + 1
            held.append((batch.column("doc_id").to_numpy(), np.zeros(len(sizes), np.int64), sizes, sizes, np.insert(ids, bounds[1:], end_id).astype("<u4")))
            total += len(ids)
            if total >= LOCAL_TOKENS:
                yield placed(False)
                total, chunk = 0, chunk + 1
        if held:
            yield placed(True)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
            .mapInArrow(packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def run_even_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole ``documents`` table into even sequences of up to 2048
    tokens, and report each piece with the checksum of its ids."""
    packed = pack_evenly(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
