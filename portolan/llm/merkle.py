"""Merkle manifest: one hash that vouches for every document, and a short proof for each.

The documents of a source are the leaves of its tree, the sources' roots those of a top tree.
No task sees a whole tree. Trees are cut into aligned subtrees of HEIGHT levels, and the roots
of those are the leaves of the next tier, up to the last root.

A subtree is stored as one array in van Emde Boas order: the tree is split at half its height,
the upper part comes first, then the lower parts one after another, each in the same order. A
walk from leaf to root so touches few stretches of the array, whatever a cache or disk block
holds. ``addresses`` computes where each node lies; hashing upwards and finding the siblings
for a proof both go by it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.text import stored

#: Children of a node, and levels of a stored subtree above its leaves.
FANOUT, HEIGHT = 3, 6
#: Leaves of a full subtree.
SPAN = FANOUT**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TEXTS = T.ArrayType(T.StringType())


def size(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each depth, the root's first, where its nodes lie in the array."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    top = levels // 2
    starts = size(top) + np.arange(FANOUT**top) * size(levels - top)
    return addresses(top) + [(starts[:, None] + depth).ravel() for depth in addresses(levels - top)]


def digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(leaves: list[str], levels: int) -> list[str | None]:
    """The subtree over the leaves; places without a node stay empty."""
    tree: list[str | None] = [None] * size(levels)
    for places in reversed(addresses(levels)):
        for place, node in zip(places.tolist(), leaves):
            tree[place] = node
        leaves = [digest(leaves[i : i + FANOUT]) for i in range(0, len(leaves), FANOUT)]
    return tree


def siblings(tree: list[str | None], levels: int, count: int) -> list[tuple[list[str], list[str]]]:
    """For each of ``count`` leaves, what stands left and right of its path on every level, the lowest first."""
    paths: list[tuple[list[str], list[str]]] = [([], [])]
    for places in addresses(levels)[1:]:
        row = [tree[place] for place in places.tolist()]
        below = []
        for start in range(0, len(row), FANOUT):
            run = [node for node in row[start : start + FANOUT] if node is not None]
            for i in range(len(run)):
                left, right = paths[start // FANOUT]
                below.append((["".join(run[:i]), *left], ["".join(run[i + 1 :]), *right]))
        paths = below
    return paths[:count]


def levels_of(leaves: int, total: int) -> int:
    """A subtree of a larger tree has its full height; one that is the whole tree ends at its root."""
    levels = 1
    while FANOUT ** (levels - 1) < (SPAN if total > SPAN else leaves):
        levels += 1
    return levels


def members_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.StructArray]]:
    """Row number, levels and members of each subtree."""
    members, totals = batch.column("members"), batch.column("total").to_pylist()
    for i, total in enumerate(totals):
        own = members[i].values
        yield i, levels_of(len(own), total), own


def grow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [grow(pc.struct_field(own, "digest").to_pylist(), levels) for _, levels, own in members_of(batch)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.list_(pa.string()))], names=[*batch.schema.names, "nodes"])


def spread_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every member of the subtrees with its whole path to the root."""
    for batch in batches:
        trees, names, roots, lefts, rights = (batch.column(c).to_pylist() for c in ("nodes", "tree", "subroot", "left", "right"))
        for i, levels, own in members_of(batch):
            paths = siblings(trees[i], levels, len(own))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[i]] * len(own), pa.string()), *(pc.struct_field(own, c) for c in ("place", "digest", "item")),
                    pa.array([roots[i]] * len(own), pa.string()),
                    pa.array([left + lefts[i] for left, _ in paths], pa.list_(pa.string())),
                    pa.array([right + rights[i] for _, right in paths], pa.list_(pa.string())),
                ],
                names=["tree", "place", "digest", "item", "subroot", "left", "right"],
            )


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, counted from 0 within each ``tree`` in the given order, and ``total``.

    Rows are sorted across partitions, so a large tree takes many tasks. Only the number of rows
    that each partition holds of each tree is brought together.
    """
    row = F.monotonically_increasing_id()
    keyed = stored(rows.withColumn("row", row), "manifest-leaves")  # the last key: lets equal rows go to several tasks
    by = ["tree", *order, "row"]
    held = stored(keyed.repartitionByRange(*by).sortWithinPartitions(*by).withColumns({"row": row, "part": F.spark_partition_id()}), "manifest-order")
    parts = held.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    shifts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return held.join(stored(shifts, "manifest-shifts"), ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of subtrees over rows (tree, place, total, digest, item), the lowest first."""
    tiers = []
    while True:
        block = F.floor(F.col("place") / SPAN).alias("block")
        member = F.struct("place", "digest", "item")
        blocks = leaves.groupBy("tree", "total", block).agg(F.sort_array(F.collect_list(member)).alias("members"))
        tiers.append(stored(blocks.mapInArrow(grow_all, T.StructType([*blocks.schema.fields, T.StructField("nodes", TEXTS)])), "manifest-tier"))
        leaves = tiers[-1].where(F.col("total") > SPAN).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("nodes")[0].alias("digest"), F.lit(None).cast("string").alias("item")
        )
        if leaves.isEmpty():
            return tiers


def roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and digest of every finished tree."""
    found = [tier.where(F.col("total") <= SPAN).select("tree", F.col("nodes")[0].alias("digest")) for tier in tiers]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def spread(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of all trees with their paths, given those of the trees' roots (tree, subroot, left, right)."""
    paths = None
    for depth, tier in enumerate(reversed(tiers), 1):
        held = tier.where(F.col("total") <= SPAN).join(above, "tree")
        if paths is not None:
            upper = paths.select("tree", F.col("place").alias("block"), "subroot", "left", "right")
            held = held.unionByName(tier.where(F.col("total") > SPAN).join(upper, ["tree", "block"]))
        item = tier.schema["members"].dataType.elementType["item"].dataType
        texts = [T.StructField("subroot", T.StringType()), T.StructField("left", TEXTS), T.StructField("right", TEXTS)]
        leaf = [T.StructField("tree", T.StringType()), T.StructField("place", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("item", item)]
        paths = held.select("tree", "total", "members", "nodes", "subroot", "left", "right").mapInArrow(spread_all, T.StructType(leaf + texts))
        if depth < len(tiers):
            paths = stored(paths, "manifest-paths")
    return paths


def leaf_digest(docs: DataFrame, fields: Sequence[str] = FIELDS, **instead: Column) -> Column:
    """SHA-256 of a row's fields, each as byte count, colon and value, or ``-`` where it is null.

    ``instead`` replaces the columns it names.
    """
    values = [instead.get(name, F.col(name)).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column) -> Column:
    """The root that a leaf leads to along the path in ``left`` and ``right``."""
    return F.aggregate(F.arrays_zip("left", "right"), leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


@dataclass
class Manifest:
    """The stored subtrees of the sources and of the top tree over them, and the root of all."""

    sources: list[DataFrame]
    top: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """For every document its leaf, ``item``, subroot and root, and the path between them.

        ``left`` and ``right`` hold, level by level from the leaf up, the joined hashes of the
        siblings before and after the path.
        """
        start = self.top[-1].sparkSession.createDataFrame([("", "", [], [])], "tree string, subroot string, left array<string>, right array<string>")
        above = spread(self.top, start).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "left", "right")
        found = spread(self.sources, stored(above, "manifest-subroots"))
        return found.select("item", F.col("digest").alias("leaf"), "subroot", F.lit(self.root).alias("root"), "left", "right")


def write_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[Column] = ()) -> Manifest:
    """Hashes all documents into one tree per source, and the sources' roots into the top tree.

    Leaves go by ``doc_id`` within a source (nulls first, equal ids by hash, so repeated rows
    each have their leaf), sources by code point with null first. Any column may be null and
    texts may have any length. Without documents there is no root. ``keep`` names further
    values to hand on in ``item`` beside ``doc_id``.
    """
    # Trees are named so that a null source differs from every text and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest(docs, fields).alias("digest"), F.struct("doc_id", *keep).alias("item"))
    sources = build(numbered(leaves, ["doc_id", "digest"]).drop("doc_id"))
    subroots = roots(sources).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    top = build(numbered(subroots, ["item"]))
    root = roots(top).first()
    return Manifest(sources, top, root["digest"] if root else None)
