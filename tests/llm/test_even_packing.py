"""Even packing against the tokenizer, and its padding."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from vetlake.llm import even_packing
from vetlake.llm.encoding import tokenizer_file

WORD_BPE = tokenizer_file("word_bpe_49k.json")
TEXTS = ["", None, "Hello  world,\n\n it's 12³½ ñ é", "a <|endoftext|> b<|ENDOFTEXT|> <|endoftext|>. <|EndOfText|>, It's. A, A. é, é! x?! \'S, i'll.", "\x85 x\x1cy　z ", "word " * 900, "no" * 3000, "ß" * 500 + " x " + "y" * 900, " ́a"]


def padding(rows, capacity):
    """Tokens that pad all sequences, which must be gapless."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        total += 0 if end & (end - 1) == 0 else capacity - end
    return total


@pytest.mark.parametrize("held,capacity", [(4 << 20, 64), (500, 64), (3000, 512), (4 << 20, 2048)])
def test_pack_evenly(spark, monkeypatch, held, capacity):
    monkeypatch.setattr(even_packing, "LOCAL_TOKENS", held)
    monkeypatch.setattr(even_packing, "SLICE_BYTES", 2000)
    monkeypatch.setattr(even_packing, "CACHED_IDS", 300)
    rng = np.random.default_rng(2)
    texts = TEXTS + [" ".join(f"w{x}" for x in rng.integers(0, 3000, n)) for n in rng.integers(0, 200, 150)]
    docs = spark.createDataFrame([(i * 5 - 7, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    rows = even_packing.pack_evenly(docs.coalesce(2), WORD_BPE, capacity).collect()
    whole, tokenizer = {}, Tokenizer.from_file(WORD_BPE)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(ids)
        whole[r.doc_id] += ids
    assert whole == {i * 5 - 7: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(whole[r.doc_id]) for r in rows)
    assert padding(rows, capacity) == 0


def test_empty_table(spark):
    assert even_packing.pack_evenly(spark.createDataFrame([], "doc_id long, text string"), WORD_BPE).count() == 0


@pytest.mark.parametrize("ways", [1, 3, 40])
def test_divide(ways):
    sizes = np.random.default_rng(ways).integers(1, 100, 400)
    sets, loads = even_packing.divide(sizes, ways)
    assert sorted(sets[sets >= 0]) == list(range(400)) and loads.max() - loads.min() <= 20
    assert [np.append(sizes, 0)[x].sum() for x in sets.T] == loads.tolist()
