"""Packing, the token store and token counts, against the tokenizers themselves."""

import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from vetlake.llm import packing, token_store
from vetlake.llm.encoding import encode, tokenizer_file
from vetlake.llm.token_counts import token_counts

TEXTS = ["", None, "Hello  world,\n\n it's 12³½ ñ", "a <|endoftext|> b", "\x85 x\x1cy　z ", "word " * 900, "no" * 3000, "ß" * 500 + " x " + "y" * 900, "Hello  world,\n\n it's 12³½ ñ"]
BYTE_BPE, WORD_BPE = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 5 - 7, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")], "doc_id long, text string, ids string")


def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return {i * 5 - 7: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_encode():
    assert [encode(t, BYTE_BPE).tolist() for t in TEXTS] == [*expected(BYTE_BPE).values()]


def test_encode_long_white_space():
    text = "a" + " " * 1_100_000 + "b"
    assert encode(text, BYTE_BPE).tolist() == Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).ids


def test_pack(docs):
    rows = packing.pack(docs, BYTE_BPE, capacity=64).collect()
    whole, bins = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(ids) and (r.piece == 0 or r.length == 64)
        whole[r.doc_id] += ids
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert whole == {i: x + [0] for i, x in expected(BYTE_BPE).items()}
    for parts in bins.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0] + [n for _, n in parts[:-1]]).tolist() and sum(n for _, n in parts) <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1


def test_packed_ids_random_access():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << rng.integers(1, 32, 5000)).astype(np.uint32)
    packed = token_store.PackedIds(token_store.pack_ids(ids))
    assert len(packed) == 5000 and (packed.read(0, 5000) == ids).all()
    assert [packed[i] for i in range(0, 5000, 97)] == ids[::97].tolist()
    assert packed.read(1234, 1234).tolist() == [] and len(token_store.PackedIds(token_store.pack_ids(ids[:0]))) == 0


def test_token_store(spark, docs):
    path = tempfile.mkdtemp() + "/store"
    token_store.write_tokens(docs, path, BYTE_BPE)
    start = 0
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_store.read_tokens(spark, path).collect()}
    for doc_id, ids in sorted(expected(BYTE_BPE).items()):
        assert got.pop(doc_id) == (start, ids + [2])
        start += len(ids) + 1
    assert not got


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 256), (200, 20)])
def test_token_counts(docs, chunk, overlap):
    counts = token_counts(docs.union(docs), WORD_BPE, chunk, overlap).collect()      # equal rows count once
    got = {r.doc_id: r.n_tokens for r in counts}
    assert len(counts) == len(got)
    assert got == {i: len(x) for i, x in expected(WORD_BPE).items()}
