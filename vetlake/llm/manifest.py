"""A Merkle manifest of a dataset, with a proof for every document.

Documents are the leaves of one tree per source; the roots of the sources are
the leaves of a last tree, whose root stands for the whole dataset.  Every
three successive nodes have a common parent.

Each document gets a witness: the siblings along its way up, which lead from
its own digest to the root.  Leaves are appended in order.  A leaf that is
appended opens a witness, and whenever a subtree gets its last sibling, the
witnesses of all leaves below are extended.  Tasks do so for aligned blocks of
leaves.  The roots of the blocks are then appended to trees of their own, until
one root is left, and their witnesses continue those of the leaves below them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetlake.sources.sinks import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")   # what a leaf covers
ARITY = 3
BLOCK_LEVELS = 7             # a task holds the witnesses of 3 ** 7 leaves at once, about 1 MB
DIGEST = 32                  # bytes
ROW_BITS = 33                # of a row number within its partition


def leaf_digest(fields=FIELDS) -> Column:
    """SHA-256 of a document's fields: '-' for null, else size in bytes, colon, value."""
    texts = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def parent_of(digests) -> bytes:
    return hashlib.sha256("".join(x.hex() for x in digests).encode()).digest()


class OpenBlock:
    """Leaves appended so far, the witness of each, and the subtrees that wait for siblings."""

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[bytearray] = []
        self.waiting: list[list[tuple[bytes, int, int]]] = [[] for _ in range(levels + 1)]   # digest, first leaf, end

    def append(self, digest: bytes) -> None:
        self.witnesses.append(bytearray())
        self._add(0, digest, len(self.witnesses) - 1, len(self.witnesses))

    def _add(self, level: int, digest: bytes, first: int, end: int) -> None:
        self.waiting[level].append((digest, first, end))
        if level < self.levels and len(self.waiting[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        """Give the waiting siblings their parent, and each leaf below them a step of its witness."""
        run, self.waiting[level] = self.waiting[level], []
        digests = [x[0] for x in run]
        for place, (_, first, end) in enumerate(run):
            step = bytes([place, len(run)]) + b"".join(digests[:place] + digests[place + 1:])
            for witness in self.witnesses[first:end]:
                witness += step
        self._add(level + 1, parent_of(digests), run[0][1], run[-1][2])

    def close(self) -> bytes:
        """Join what still waits, in runs of fewer siblings, and return the root."""
        for level in range(self.levels):
            if self.waiting[level]:
                self._join(level)
        return self.waiting[self.levels][0][0]


def siblings(witness: bytes):
    """The steps of a witness: own place among the siblings, and the others."""
    at = 0
    while at < len(witness):
        place, end = witness[at], at + 2 + DIGEST * (witness[at + 1] - 1)
        yield place, [witness[i:i + DIGEST] for i in range(at + 2, end, DIGEST)]
        at = end


def fold(digest: bytes, witness: bytes) -> bytes:
    """The root that a leaf's digest leads to."""
    for place, others in siblings(witness):
        digest = parent_of([*others[:place], digest, *others[place:]])
    return digest


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (tree, ...) sorted by ``order`` within each tree: adds position
    and levels, the height of the tree.  Only counts per partition meet in one task."""
    rows = materialize(nodes.repartitionByRange("tree", *order).dropDuplicates(["tree", *order]).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("row", ROW_BITS)
    runs = rows.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy("tree"))
    height = F.size(F.filter(F.array(*(F.lit(ARITY ** i) for i in range(39))), lambda x: x < F.col("total")))
    runs = runs.withColumns({"shift": before - F.col("first"), "total": total}).select(F.col("tree").alias("of"), "part", "shift", height.alias("levels"))
    return (rows.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .withColumn("position", F.col("row") + F.col("shift")).drop("row", "of", "part", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Append ``nodes`` (tree, position, levels, digest) to trees of up to
    ``BLOCK_LEVELS`` levels: adds block, witness, and top, the block's root."""
    size = ARITY ** BLOCK_LEVELS

    def appended(batches):
        held, block = [], None

        def closed():
            top = block.close()
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return pa.record_batch([*rows.columns, pa.array([bytes(x) for x in block.witnesses], pa.binary()), pa.array([top] * rows.num_rows, pa.binary())],
                                   names=[*rows.schema.names, "witness", "top"])

        for batch in batches:
            start = 0
            for i, (position, levels, digest) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("position", "levels", "digest")))):
                if position % size == 0:
                    if block:
                        held.append(batch.slice(start, i - start))
                        yield closed()
                    held, start, block = [], i, OpenBlock(min(levels, BLOCK_LEVELS))
                block.append(digest)
            held.append(batch.slice(start))
        if block:
            yield closed()

    nodes = nodes.withColumn("block", F.floor(F.col("position") / size))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return materialize(nodes.repartition("tree", "block").sortWithinPartitions("tree", "position").mapInArrow(appended, schema + ", witness binary, top binary"), "blocks")


def _trees(nodes: DataFrame) -> DataFrame:
    """Grow every tree to its root.  Adds witness and top, now the tree's root,
    to ``nodes`` (tree, position, levels, digest)."""
    grown = _blocks(nodes)
    if not grown.agg(F.max("levels") > BLOCK_LEVELS).first()[0]:
        return grown.drop("block")
    above = grown.groupBy("tree", F.col("block").alias("position")).agg(
        F.greatest(F.first("levels") - BLOCK_LEVELS, F.lit(0)).alias("levels"), F.first("top").alias("digest"))
    above = _trees(above).select(F.col("tree").alias("of"), F.col("position").alias("at"), F.col("witness").alias("rest"), F.col("top").alias("root"))
    return (grown.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
            .withColumns({"witness": F.concat("witness", "rest"), "top": F.col("root")}).drop("block", "of", "at", "rest", "root"))


def build_manifest(docs: DataFrame) -> DataFrame:
    """Manifest of ``docs``, which needs the columns of ``FIELDS``; others are ignored.

    Leaves stand in the order of doc_id within their source, null first.  Nulls
    have a digest of their own, and so have empty texts.  Equal rows are one
    leaf; different rows with the same doc_id are ordered by digest.  Returns
    doc_id, source, leaf, subroot (of the source), root (digests in
    hexadecimal) and witness.  An empty table has an empty manifest.
    """
    leaves = docs.select(F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.unhex(leaf_digest()).alias("digest"))
    leaves = _trees(_numbered(leaves, "doc_id", "digest"))
    sources = leaves.groupBy("tree").agg(F.first("top").alias("digest")).select(F.lit("").alias("tree"), F.struct("tree").alias("name"), "digest")
    sources = _trees(_numbered(sources, "name", "digest")).select(F.col("name.tree").alias("of"), F.col("witness").alias("rest"), F.col("top").alias("root"))
    return (leaves.join(F.broadcast(sources) if sources.count() <= 10_000 else sources, F.col("tree").eqNullSafe(F.col("of")))
            .select("doc_id", F.col("tree").alias("source"), *(F.lower(F.hex(x)).alias(y) for x, y in (("digest", "leaf"), ("top", "subroot"), ("root", "root"))),
                    F.concat("witness", "rest").alias("witness")))


def verify(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check ``docs`` against a manifest made earlier.

    Each entry of the manifest is returned once for every different row with
    its doc_id, with folded_root (where that row and the stored witness lead),
    verified (whether that is the root) and proof_sha256, a digest of the
    witness.  Entries without a row in ``docs`` have no folded_root and are not
    verified; rows that the manifest does not know are left out.
    """
    def folded(batches):
        for batch in batches:
            roots, proofs = [], []
            for now, witness in zip(*(batch.column(c).to_pylist() for c in ("now", "witness"))):
                roots.append(now and fold(now, witness).hex())
                proofs.append(hashlib.sha256("".join(x.hex() for _, others in siblings(witness) for x in others).encode()).hexdigest())
            yield pa.record_batch([*batch.drop_columns(["now"]).columns, pa.array(roots, pa.string()), pa.array(proofs, pa.string())],
                                  names=[*(c for c in batch.schema.names if c != "now"), "folded_root", "proof_sha256"])

    now = docs.select(F.col("doc_id").cast("long").alias("of"), F.unhex(leaf_digest()).alias("now")).distinct()
    found = manifest.join(now, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema)
    return (found.mapInArrow(folded, schema + ", folded_root string, proof_sha256 string")
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
