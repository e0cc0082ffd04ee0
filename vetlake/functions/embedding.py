"""Default deterministic text embedding: signed feature hashing.

Each lower-cased letter-or-digit token t adds a sign to one of 64 components
(Weinberger et al., "Feature Hashing for Large Scale Multitask Learning",
ICML 2009).  With h = hex MD5 of t's UTF-8 bytes, the component is the integer
value of h's first 8 hex digits modulo 64, and the sign is +1 when the integer
value of hex digits 9-10 is even, else -1.  The sums are divided by their
Euclidean norm; a text with no token (or sums that cancel) has no vector.

Everything is a built-in expression: one pass over the token array, so the
embedding runs inside the scan stage with no shuffle and no Python worker.
The inputs it is applied to are bounded (200-word chunks, 2,000-character
record excerpts, captions and queries), which bounds the per-row work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.text import col_, tokens
from vetlake.schemas import VECTOR_DIM

MODEL_VERSION = "hash64-v2"


def _signed_code(t: Column) -> Column:
    """(component + 1) * sign for one token."""
    h = F.md5(t)
    bucket = F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(VECTOR_DIM))
    even = F.pmod(F.conv(F.substring(h, 9, 2), 16, 10).cast("int"), F.lit(2)) == 0
    return ((bucket + 1) * F.when(even, 1).otherwise(-1)).cast("int")


def hash_codes(text) -> Column:
    return F.transform(tokens(text), _signed_code)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda variable)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def hash_sums(codes: Column) -> Column:
    """64 signed counts from the signed codes.  Component j counts codes
    equal to -(j+1) and j+1 with native ``array_remove`` passes, so no
    per-token lambda runs here."""
    def sums(c: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(VECTOR_DIM)), lambda j: (
            F.size(F.array_remove(c, -j)) - F.size(F.array_remove(c, j))))
    return _bind(codes, sums)


def unit_float_vector(sums: Column) -> Column:
    """array<float> of sums / norm, or NULL for a zero (or NULL) vector."""
    def scaled(v: Column) -> Column:
        norm = F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"),
                                  lambda a, x: a + x.cast("double") * x.cast("double")))
        return F.when(norm > 0, F.transform(v, lambda x: (x / norm).cast("float")))
    return _bind(sums, scaled)


def embed_text(text) -> Column:
    """The 64-value unit vector of a text, NULL when it has no token."""
    return unit_float_vector(hash_sums(hash_codes(col_(text))))


def token_count(text) -> Column:
    return F.coalesce(F.size(tokens(text)), F.lit(0)).cast("int")


def text_vector(text: Column, embedder: Callable[[pd.Series], pd.Series] | None = None) -> Column:
    """The vector of a text by a caller's ``embedder``, which takes a Series of
    texts and returns one of vectors for each Arrow batch; by default texts are
    embedded by signed feature hashing."""
    if embedder is None:
        return embed_text(text)

    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield embedder(batch)

    return embed(text)
