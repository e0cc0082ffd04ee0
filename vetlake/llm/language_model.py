"""Language-model scores from a log-frequency Bloom filter.

The model holds counts of words and of word sequences up to five long.  A count
is quantised on a log scale, and an n-gram enters the filter once for every
level up to its own.  Its count is read back by probing level after level
until one is absent.  All bits of one level lie in one 64-bit word, so a probe
reads memory once.  Probabilities are smoothed from longer n-grams to single
words.  N-grams count as their level's lower edge and contexts as the upper
one, so the probabilities after a context never add up to more than 1, but for
the rare false hits of the filter.

An n-gram is stored if it occurs at least twice, whatever the size of the
corpus.  It can do so only if both n-grams one word shorter within it do, so the
lengths are counted one after another, and most sequences that occur once are
never shuffled.  The others are shuffled in blocks of many, as a row for each
costs several times the processor time and memory.  The filter grows with the corpus, so it is a table of small filters,
broadcast in blocks of bounded size.  With several blocks, each notes the levels
of the n-grams that it holds, and the notes on a text are then put together.

The baseline needs the exact count of every word.  The vocabulary is broadcast
in blocks of bounded size, and each block scores the words it knows in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.spark_tools import bitmap_of, in_bitmap, small_text_batches, whole_groups
from vetlake.llm.words import Texts, grams, mix, slices, texts_of, words_of
from vetlake.session import setting
from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

ORDER = 5                          # words of the longest n-grams
LEAST = 2                          # occurrences from which an n-gram is stored
LEVELS = np.unique(np.floor(1.4 ** np.arange(70)).astype(np.int64))   # 1, 2, 3, 5, 7, 10, ...: the counts that are told apart
COUNTS = np.append([0, 0], LEVELS[1:])                    # least count by number of levels passed; a single one is a false hit
MOST = np.append([0, 0], np.append(LEVELS[2:] - 1, 1 << 62))  # greatest count
PROBES, BITS_PER_ENTRY = 6, 11     # an absent n-gram passes a level with a probability of about 1 %
CONTEXT_WEIGHT = 20.0              # how many occurrences of a context the shorter n-gram is worth
RANGE_ENTRIES = 1 << 20            # filter entries built by one task
FILTERS_AT_ONCE = 384              # filters broadcast at once, about half a MB each
VOCABULARY_ROWS = 4_000_000        # exact word counts broadcast at once, 16 bytes each
FLUSH_BYTES = 8 << 20              # text bytes counted before n-grams leave a task
SUMMED_ROWS = 1 << 21              # n-gram counts summed by one task, about
PARTS = 16                         # blocks by which they are dealt to a task
DEALT_ROWS = 1 << 19               # stored n-grams that leave a task together for their filters
RECURRING_BITS = 1 << 28           # most bits of the bitmap of n-grams that recur, 32 MB
END = mix(np.array([1], np.uint64))[0]
# Places of an entry's bits in its word, of which the hash chooses one set.
BIT_SETS = np.random.default_rng(0).permuted(np.tile(np.arange(64), (1 << 12, 1)), axis=1)[:, :PROBES]
MASKS = np.bitwise_or.reduce(np.uint64(1) << BIT_SETS.astype(np.uint64), axis=1)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts with an end mark after each: hashes and bounds."""
    words = words_of(texts)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def _ngrams(tokens: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n-gram that ends at each token; 0 where the text has none."""
    if n == 1:
        return tokens
    out = np.zeros(len(tokens), np.uint64)
    out[n - 1:] = grams(tokens, n)
    for i in range(n - 1):
        at = first[:-1] + i
        out[at[at < first[1:]]] = 0
    return out


def _probe(hashes: np.ndarray, level: np.ndarray | int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram's word on one level, in a filter of ``words`` words, and its set of bits there."""
    own = mix(hashes + np.asarray(2 * level + 1).astype(np.uint64))
    place = ((own >> np.uint64(32)) * np.asarray(words).astype(np.uint64)) >> np.uint64(32)
    return place.astype(np.int64), (own & np.uint64(len(MASKS) - 1)).astype(np.int64)


PACKED = "part int, words binary, counts binary"


def _packed(words: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """N-grams in order of their part: a row for each part, with all its n-grams and their counts."""
    start = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = [*zip(start, np.append(start[1:], len(part)))]
    columns = (pa.array([x[a:b].tobytes() for a, b in bounds], pa.binary()) for x in (words, counts.astype(np.int64)))
    return pa.record_batch([pa.array(part[start], pa.int32()), *columns], names=["part", "words", "counts"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
                     for name, kind in (("words", np.uint64), ("counts", np.int64)))
    return words, counts


@dataclass
class LogFrequencyFilter:
    """A block of Bloom filters side by side; a hash belongs to one by its remainder."""

    words: np.ndarray         # 64 bits each
    start: np.ndarray         # first word of each filter
    size: np.ndarray          # words of each filter
    first: int                # number of the first filter
    n_filters: int            # in all blocks

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """How many levels each n-gram passes; 0 if absent or in another block."""
        own = (hashes % np.uint64(self.n_filters)).astype(np.int64) - self.first
        out, at = np.zeros(len(hashes), np.uint8), np.flatnonzero((hashes != 0) & (own >= 0) & (own < len(self.size)))
        hashes, start, size = hashes[at], self.start[own[at]], self.size[own[at]]
        for level in range(len(LEVELS)):
            place, bits = _probe(hashes, level, size)
            mask = MASKS[bits]
            there = self.words[start + place] & mask == mask
            at, hashes, start, size = at[there], hashes[there], start[there], size[there]
            if not len(at):
                break
            out[at] = level + 1
        return out


@dataclass
class LanguageModel:
    filters: DataFrame        # part, bits
    n_filters: int
    order: int
    tokens: int
    distinct: int
    vocabulary: DataFrame     # word, n: exact counts

    def block(self, first: int) -> LogFrequencyFilter:
        """Up to ``FILTERS_AT_ONCE`` filters from number ``first`` on."""
        end = min(first + FILTERS_AT_ONCE, self.n_filters)
        own = self.filters.where(F.col("part").between(first, end - 1))
        size = np.ones(end - first, np.int64)
        for part, words in own.select("part", (F.length("bits") / 8).cast("long")).collect():
            size[part - first] = words
        start = np.cumsum(size) - size
        words = np.zeros(size.sum(), np.uint64)
        for r in own.toLocalIterator():
            at = start[r.part - first]
            words[at:at + size[r.part - first]] = np.frombuffer(r.bits, np.uint64)
        return LogFrequencyFilter(words, start, size, first, self.n_filters)


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count the n-grams of all ``docs`` (text) and build the filter."""
    def counts_of(n: int, recurring: Broadcast | None = None) -> DataFrame:
        """Counts of all n-grams, or of those whose shorter n-grams are both in the bitmap ``recurring``."""
        def counted(batches):
            held, total = [], 0

            def flushed():
                hashes, times = np.unique(np.concatenate(held), return_counts=True)
                if recurring:
                    # Parts are ranges of hashes, which are in order.
                    return _packed(hashes, times, ((hashes >> np.uint64(32)) * np.uint64(PARTS * tasks) >> np.uint64(32)).astype(np.int64))
                return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(times)], names=["word", "n"])

            for batch in slices(batches, "text"):
                texts = texts_of(batch.column("text"))
                tokens, first = _tokens(texts)
                found = _ngrams(tokens, first, n)
                keep = found != 0
                if recurring:
                    known = in_bitmap(recurring.value, _ngrams(tokens, first, n - 1))
                    keep[1:] &= known[1:] & known[:-1]
                held.append(found[keep])
                total += len(texts.data)
                if total >= FLUSH_BYTES:
                    yield flushed()
                    held, total = [], 0
            if held:
                yield flushed()

        # The tasks have counted their own n-grams, so these are shuffled as they are.
        return docs.select("text").mapInArrow(counted, PACKED if recurring else "word long, n long")

    def recurring_of(part: pa.Table) -> pa.Table:
        """Sum the counts of a part's n-grams and keep those that recur."""
        words, times = _unpacked(part)
        order_of = np.argsort(words)
        words, times = words[order_of], times[order_of]
        start = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        times = np.add.reduceat(times, start)
        return pa.table({"word": words[start][times >= LEAST].view(np.int64), "n": times[times >= LEAST]})

    vocabulary = materialize(counts_of(1).repartition("word").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tasks = 1 + tokens // SUMMED_ROWS
    stored = longest = vocabulary.where(F.col("n") >= LEAST)
    for n in range(2, order + 1):
        bits = min(RECURRING_BITS, max(1 << 15, 1 << (32 * longest.count()).bit_length()))
        recurring = docs.sparkSession.sparkContext.broadcast(bitmap_of(longest, "word", bits))
        # The shuffle files of one length go before those of the next are written.
        with setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            counts = counts_of(n, recurring).repartition(tasks, "part")
            longest = materialize(counts.groupBy("part").applyInArrow(recurring_of, "word long, n long"), "ngrams")
        recurring.destroy()
        stored = stored.union(longest)
    n_filters = max(1, -(-stored.count() // (RANGE_ENTRIES // 8)))

    def by_filter(batches):
        def dealt():
            words, times = map(np.concatenate, zip(*held))
            part = (words % np.uint64(n_filters)).astype(np.int64)
            order_of = np.argsort(part, kind="stable")
            return _packed(words[order_of], times[order_of], part[order_of])

        held, rows = [], 0
        for batch in batches:
            held.append((batch["word"].to_numpy().view(np.uint64), batch["n"].to_numpy()))
            rows += batch.num_rows
            if rows >= DEALT_ROWS:
                yield dealt()
                held, rows = [], 0
        if held:
            yield dealt()

    def build(batch: pa.Table) -> pa.Table:
        hashes, times = _unpacked(batch)
        levels = np.searchsorted(LEVELS, times, "right")
        entry = np.repeat(np.arange(len(hashes)), levels)
        level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
        size = -(-len(entry) * BITS_PER_ENTRY // 64)
        marks = np.zeros(64 * size, bool)
        place, bits = _probe(hashes[entry], level, size)
        for probe in range(PROBES):
            marks[64 * place + BIT_SETS[bits, probe]] = True
        return pa.table({"part": batch["part"][:1], "bits": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

    filters = materialize(stored.mapInArrow(by_filter, PACKED).groupBy("part").applyInArrow(build, "part int, bits binary"), "filters")
    return LanguageModel(filters, n_filters, order, tokens, distinct, vocabulary)


def _levels(block: LogFrequencyFilter, order: int, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each length of n-grams: the levels of the one that ends at each token."""
    rows = []
    whole = len(block.size) == block.n_filters
    for n in range(1, order + 1):
        hashes = _ngrams(tokens, first, n)
        there = hashes != 0
        if rows and whole:
            # An n-gram is stored only if both shorter ones within it are.
            there[1:] &= (rows[-1][1:] > 1) & (rows[-1][:-1] > 1)
        # Frequent n-grams have many levels, so each is looked up once.
        distinct, back = np.unique(hashes[there], return_inverse=True)
        rows.append(np.zeros(len(tokens), np.uint8))
        rows[-1][there] = block.levels(distinct)[back]
    return np.stack(rows)


def _log_probabilities(levels: np.ndarray, total: float, first: np.ndarray) -> np.ndarray:
    """log10 of each token's smoothed probability after the words before it."""
    p = (COUNTS[levels[0]] + 0.1) / total
    for shorter, own in zip(levels, levels[1:]):
        context = np.append(0, MOST[shorter[:-1]])
        context[first[:-1][first[:-1] < len(context)]] = 0
        p = np.where(context > 0, (np.minimum(COUNTS[own], context) + CONTEXT_WEIGHT * p) / (context + CONTEXT_WEIGHT), p)
    return np.log10(p)


def _scores_by_blocks(docs: DataFrame, model: LanguageModel, total: float) -> DataFrame:
    """doc_id and score by a model whose filters take several broadcasts."""
    order = model.order

    def noted(first_filter: int) -> DataFrame:
        block = docs.sparkSession.sparkContext.broadcast(model.block(first_filter))

        def levels(batches):
            for batch in slices(batches, "text", 1 << 20):
                tokens, first = _tokens(texts_of(batch.column("text")))
                found = _levels(block.value, order, tokens, first)
                yield pa.record_batch([batch.column("doc_id"), pa.array([found[:, a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                                      names=["doc_id", "levels"])

        out = materialize(docs.mapInArrow(levels, "doc_id long, levels binary"), "levels")
        block.unpersist()
        return out

    notes = noted(0)
    for first_filter in range(FILTERS_AT_ONCE, model.n_filters, FILTERS_AT_ONCE):
        notes = notes.union(noted(first_filter))

    def scored(batches):
        for table in whole_groups(batches, "doc_id"):
            ids, levels = table["doc_id"].to_numpy(), table["levels"].to_pylist()
            start = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
            scores = []
            for a, b in zip(start, np.append(start[1:], len(ids))):
                # An n-gram has levels in one block only.
                own = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in levels[a:b]]).reshape(order, -1)
                scores.append(_log_probabilities(own, total, np.array([0, own.shape[1]])).sum())
            yield pa.record_batch([pa.array(ids[start] if len(ids) else ids), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return notes.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(scored, "doc_id long, score double")


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text by the model and by the baseline of single words.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, a null
    text counts as empty, equal rows count once, and rows without a doc_id are
    left out.  A text's tokens are its words and an end mark.  Returns doc_id,
    n_tokens, n_known (tokens that occur in training), base_score and score
    (log10 probabilities of the whole text).
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    total, order = model.tokens + 0.1 * (model.distinct + 1), model.order
    one_block = model.n_filters <= FILTERS_AT_ONCE
    blocks = max(1, -(-model.distinct // VOCABULARY_ROWS))
    in_block = F.pmod(F.shiftright("word", 8), F.lit(blocks))

    def one_pass(block: int) -> DataFrame:
        ngrams = context.broadcast(model.block(0)) if one_block and block == 0 else None
        known = model.vocabulary.where(in_block == block).toArrow()
        words = known["word"].to_numpy().view(np.uint64)
        order_of = np.argsort(words)
        n = known["n"].to_numpy()[order_of]
        table = context.broadcast((words[order_of], n.astype(np.min_scalar_type(n.max(initial=0)))))

        def scored(batches):
            # Counting leaves memory with a worker, which would come on top of the model's.
            pa.default_memory_pool().release_unused()
            words, n = table.value
            for batch in slices(batches, "text", 1 << 20):
                tokens, first = _tokens(texts_of(batch.column("text")))
                # Each word of the slice is looked up once, in the order of the vocabulary.
                own, back = np.unique(tokens, return_inverse=True)
                counts = np.zeros(len(own), np.int64)
                if len(words):
                    place = np.minimum(np.searchsorted(words, own), len(words) - 1)
                    counts = np.where(words[place] == own, n[place], 0)
                base = np.log10((counts + 0.1) / total)
                base[(own.view(np.int64) >> 8) % blocks != block] = 0
                columns = [(counts > 0)[back].astype(np.int64), base[back],
                           _log_probabilities(_levels(ngrams.value, order, tokens, first), total, first) if ngrams else np.zeros(len(tokens))]
                columns = [np.add.reduceat(x, first[:-1]) if len(first) > 1 else x for x in columns]
                yield pa.record_batch([batch.column("doc_id"), pa.array(first[1:] - first[:-1] if block == 0 else 0 * first[1:]), *map(pa.array, columns)],
                                      names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

        out = materialize(docs.mapInArrow(scored, "doc_id long, n_tokens long, n_known long, base_score double, score double").dropDuplicates(["doc_id"]), "scores")
        for sent in (table, ngrams):
            if sent:
                sent.unpersist()
        return out

    passes = one_pass(0)
    if blocks == 1 and one_block:
        return passes
    for block in range(1, blocks):
        passes = passes.union(one_pass(block))
    if not one_block:
        none = F.lit(0).cast("long")
        passes = passes.union(_scores_by_blocks(docs, model, total).select("doc_id", none, none, F.lit(0.0), "score"))
    return passes.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in passes.columns[1:]))


def held_out(doc_id: Column) -> Column:
    """The tenth of all documents that the model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


@small_text_batches
def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole ``documents`` table by a model of nine tenths of it."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
