"""Near-duplicate texts and vectors, and repeated passages, against brute force."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vetlake.llm import embedding_links as links
from vetlake.llm import near_duplicates as sketches
from vetlake.llm import repeats
from vetlake.llm.near_duplicates import near_duplicates


def components(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def edited_texts(seed=3):
    """Invented texts: copies of a few bases with some words replaced."""
    rng = np.random.default_rng(seed)
    bases = [[f"w{x}" for x in rng.integers(0, 500, n)] for n in (12, 60, 60, 200)]
    rows = []
    for i in range(60):
        words = list(bases[i % 4])
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(len(words))] = f"new{rng.integers(1000)}"
        rows.append((i * 3 - 20, " ".join(words)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one two three")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark):
    rows = edited_texts()
    sets = {i: shingles(t) for i, t in rows}
    want = components(list(sets), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows] + [(None, "no id", "x", 0)], "doc_id long, text string, component_id string, key int")
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, c == i) for i, c in want.items()}


def test_pairs_that_agree_in_the_last_band_only():
    one = np.arange(1, sketches.REGISTERS + 1, dtype=np.uint16)
    other = one.copy()
    other[:120:5] += 1     # one register of each earlier band
    other[127] += 1        # and one that belongs to no band
    table = pa.table({"key": [7, 7], "band": [24, 24], "low": [0, 0], "high": [0, 0], "block": [0, 0], "sketch": [one.tobytes(), other.tobytes()]})
    assert [(a.tolist(), b.tolist()) for a, b in sketches._pairs(table, 0.85)] == [([0], [1])]


def test_bands_find_nearly_all_pairs_at_the_threshold():
    assert [sketches.band_width(x) for x in (0.8, 0.85)] == [4, 5]


def test_pipeline_drops_copies_at_similarity_above_080(spark):
    # Made-up words; one changed word of 50 costs five of 46 shingles: 41 / 51 = 0.804.
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:25] + ["new"] + words[26:])), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(links, "CELL_ROWS", 30)
    monkeypatch.setattr(links, "BLOCK_BYTES", 16 * 24 * 8)
    monkeypatch.setattr(links, "SLICE_ROWS", 10)
    monkeypatch.setattr(links, "STRIP_ROWS", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] + rng.normal(size=24) * rng.choice([0, 0.15, 0.3])).tolist() for i in range(150)}
    odd = {200: None, 201: [], 202: [0.0] * 16, 203: [None] + [1.0] * 15, 204: [float("nan")] * 16, 205: [1.0, 2.0], 206: [2.0, 4.0]}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    linked = lambda i, j: i != j and ({i, j} == {205, 206} or i in units and j in units and units[i] @ units[j] >= 0.95)
    ids = [*vectors, *odd]
    want = components(ids, linked)
    rows = [*(vectors | odd).items()]                  # every row stands there twice, and counts once
    got = links.embedding_links(spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(ids)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (sum(linked(i, j) for j in ids), want[i]) for i in ids}


def without_repeats(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        out[doc_id] = hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).digest()
    return out


@pytest.mark.parametrize("piece", [repeats.PIECE, 150])
def test_remove_repeats(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "GATHERED_ROWS", 50)
    rows = edited_texts() + [(1000, "a" * 300), (1001, "éa" * 150), (1002, "a" * 99), (1003, "a" * 100)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).digest() for r in got} == without_repeats(rows, 100)


def test_a_repeated_row_is_no_copy_of_itself(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GATHERED_ROWS", 50)
    rows = edited_texts() + [(1000, "a" * 300)]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    got = [(r.doc_id, hashlib.sha256(r.kept).digest()) for r in repeats.remove_repeats(docs).collect()]
    assert len(got) == 2 * len(rows) and dict(got) == without_repeats(rows, 100) and len(set(got)) == len(rows)
    text = "".join(chr(97 + i * i % 23) for i in range(150))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert [r.doc_id for r in repeats.cut_texts(docs).collect()] == [1, 1]


def test_cut_texts_keeps_columns_and_characters(spark):
    rows = [(1, "x" + "é" * 80, 81), (2, "é" * 80 + "y", 81), (3, None, None), (4, "short", 5)]
    got = repeats.cut_texts(spark.createDataFrame(rows, "doc_id long, text string, n_chars int")).collect()
    texts = {r.doc_id: (r.text, r.n_chars) for r in got}
    assert texts[3] == (None, None) and texts[4] == ("short", 5) and texts[2] == ("y", 1)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert links.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
