"""Hard negatives against a search of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vetlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def expected(rows, is_anchor):
    usable = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    out = set()
    for a, (label, x) in usable.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, own) for i, (own, y) in usable.items() if i != a and len(x) == len(y))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:
        for name, value in (("SLICE_ROWS", 7), ("ANCHORS_AT_ONCE", 9), ("CANDIDATE_BYTES", 2000), ("SCORES_AT_ONCE", 100)):
            monkeypatch.setattr(mining, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12)) / 4
    rows = [(i * 3 - 50, int(rng.integers(0, 3)), (centres[i % 4] + rng.normal(size=12) / 20).tolist()) for i in range(200)]
    rows += [(900 + i, i % 2, rows[i % 3][2]) for i in range(12)]                             # ties
    rows += [(1000, None, rows[0][2]), (1001, 1, None), (1002, 1, []), (1003, 1, [None] * 12), (1004, 1, [float("inf")] * 12), (None, 1, rows[0][2]),
             (1005, 1, [1.0, 2.0]), (1010, 1, [1.0, 1.5]), (1015, 2, [1.0, 1.75]), (1020, 7, [0.0] * 12), (1025, 2, [-900.0] * 12)]
    df = spark.createDataFrame([(*r, "x") for r in rows + rows], SCHEMA)                       # every row stands there twice
    got = [tuple(r) for r in mining.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    want = expected(rows, lambda i: i % 5 == 0)
    assert set(got) == want and len(got) == len(want) > 100


@pytest.mark.parametrize("largest,size", [(3, 64), (200, 64), (mining.LARGEST, 40)])
def test_packed_products_are_exact(largest, size):
    rng = np.random.default_rng(1)
    x, y = (rng.integers(-largest, largest + 1, (n, size), dtype=np.int32) for n in (5, 11))
    x[0], y[0], y[1] = largest, largest, -largest
    packed = mining.Packed(y, x)
    assert (packed.scores(x) == x.astype(object) @ y.T.astype(object)).all() and packed.fields == {3: 4, 200: 2}.get(largest, 1)


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
