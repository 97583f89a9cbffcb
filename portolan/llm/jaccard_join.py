"""Similarity join: documents whose shingle sets have a high Jaccard index, as linked groups.

1. Documents with the same set become one node, so copies cost nothing further on.
2. Nodes that share a MinHash band may be similar. Chained together they form neighbourhoods.
3. Inside a neighbourhood, signature trees find the similar pairs. A leaf holds a set's token
   bitmap and size, an inner node the OR of the bitmaps below it and their range of sizes. Two
   trees are walked together, and a pair of nodes is dropped as soon as the largest overlap
   that its bitmaps and sizes allow is too small. Pairs that remain are compared exactly.
4. A large neighbourhood is cut into blocks. Some members sit in every block and tie the
   blocks' groups together.
5. Where groups stay apart, passages that many members share have often brought them together.
   Two similar sets must share one of their rarest shingles, however, so the members are dealt
   anew to neighbourhoods of those who share one with another group. Pages that have only
   their boilerplate in common drop out here. What remains is compared in full, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.components import connected
from portolan.llm.shingles import mix, shingle_sets
from portolan.llm.text import fresh, stored

#: Chance that a pair right at the threshold shares no band, at most.
MISSED = 1e-7
#: MinHash values per band.
BAND_ROWS = 6
#: Bits of a token bitmap, and children of an inner tree node.
BITS, FANOUT = 2048, 8
#: Nodes in a block of a large neighbourhood, and those that sit in all of its blocks.
BLOCK, SHARED = 1000, 16
#: A shingle counts as common from this share of a neighbourhood's members on.
COMMON = 1 / 64
PRINT_SCHEMA = "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"
PRINT_ROWS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])
LINK_ROWS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def document_key(doc_id: Column, text_hash: Column) -> Column:
    """Tells documents apart even where they share an id or lack one; those without an id come last."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def node_of(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A hash for each band of BAND_ROWS MinHash values."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(small), 4096):
        least = np.minimum(least, (factors[:, None] * small[start : start + 4096]).min(axis=1))
    bands = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    weights = np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    return mix((bands * weights).sum(axis=1) + np.arange(len(bands), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def fingerprints(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """doc_id, text_hash, n_shingles, node and bands of every document; documents without words have no bands."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_ROWS))
    factors = np.random.default_rng(6).integers(1, 2**32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                nodes.append(node_of(shingles) if len(shingles) else None)
                keys.append(band_keys(shingles, factors) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                schema=PRINT_ROWS,
            )

    return keyed_texts(docs).mapInArrow(run, PRINT_SCHEMA)


def neighbourhoods(nodes: DataFrame) -> DataFrame:
    """node and component for all nodes that share a band with another one."""
    keys = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(keys.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("band", "least"), "shared-bands")
    return connected(keys.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))


def tree_levels(sets: list[np.ndarray]) -> list[dict[str, np.ndarray]]:
    """The levels of a signature tree over the sets, from the leaves to the root."""
    sizes = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), BITS), dtype=bool)
    for i, shingles in enumerate(sets):
        bits[i, (shingles % np.uint64(BITS)).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    # Shingles of a set that share a bit with another one add to what a bitmap can show.
    level = {"maps": maps, "low": sizes, "high": sizes, "hidden": sizes - bits.sum(axis=1)}
    levels = [level]
    while len(level["low"]) > 1:
        starts = np.arange(0, len(level["low"]), FANOUT)
        level = {
            "maps": np.bitwise_or.reduceat(level["maps"], starts, axis=0), "low": np.minimum.reduceat(level["low"], starts),
            "high": np.maximum.reduceat(level["high"], starts), "hidden": np.maximum.reduceat(level["hidden"], starts),
        }
        levels.append(level)
    return levels


def possible(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether a member of tree node a can be similar enough to one of tree node b."""
    out = np.zeros(len(a), dtype=bool)
    for start in range(0, len(a), 20_000):
        x, y = a[start : start + 20_000], b[start : start + 20_000]
        common = np.bitwise_count(level["maps"][x] & level["maps"][y]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(level["hidden"][x], level["hidden"][y]), np.minimum(level["high"][x], level["high"][y]))
        needed = similarity / (1 + similarity) * (level["low"][x] + level["low"][y])
        sizes = (level["high"][x] >= similarity * level["low"][y] - 1e-6) & (level["high"][y] >= similarity * level["low"][x] - 1e-6)
        out[start : start + 20_000] = sizes & (overlap >= needed - 1e-6)
    return out


def similar_pairs(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves (a < b) that a walk over the tree with itself can't rule out."""
    levels = tree_levels(sets)
    a = b = np.zeros(1, dtype=np.int64)
    for level in reversed(levels[:-1]):
        step = np.arange(FANOUT)
        a, b = (np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel(), np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel())
        inside = (a <= b) & (b < len(level["low"]))
        a, b = a[inside], b[inside]
        kept = possible(level, a, b, similarity)
        a, b = a[kept], b[kept]
    return a[a < b], b[a < b]


def links(nodes: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[dict]:
    """Edges that join the similar sets of one block; sets already in one group are not compared."""
    # Sets of about the same size, and with the same smallest shingle, share a branch of the tree.
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    nodes, groups, sets = nodes[order], groups[order], [sets[i] for i in order]
    parent = list(range(len(nodes)))
    first: dict[int, int] = {}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, group in enumerate(groups.tolist()):
        parent[i] = first.setdefault(group, i)
    found = []
    for a, b in zip(*(side.tolist() for side in similar_pairs(sets, percent / 100)), strict=True):
        x, y = root(a), root(b)
        if x != y:
            common = len(sets[a]) + len(sets[b]) - len(np.union1d(sets[a], sets[b]))
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                parent[y] = x
                found.append({"a": int(nodes[a]), "b": int(nodes[b])})
    return found


def compare_blocks(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) between similar members of each block, from rows (block, node, group, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, groups, sets = None, [], [], []

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(links(np.array(nodes), sets, np.array(groups), percent), schema=LINK_ROWS)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("block", "node", "group"))
            for key, node, group, shingles in zip(*columns, shingle_sets(batch.column("text"), size), strict=True):
                if key != block:
                    if len(nodes) > 1:
                        yield done()
                    block, nodes, groups, sets = key, [], [], []
                elif node == nodes[-1]:
                    continue  # a repeated row
                nodes.append(node)
                groups.append(group)
                sets.append(shingles)
        if len(nodes) > 1:
            yield done()

    return rows.select("block", "node", "group", "text").repartition("block").sortWithinPartitions("block", "node").mapInArrow(run, "a long, b long")


def common_shingles(rows: DataFrame, size: int) -> DataFrame:
    """component, shingle and count for the shingles that many members of a neighbourhood have.

    About BLOCK members of each neighbourhood are looked at. The counts only put shingles in an
    order, which any other order could replace without losing a pair.
    """
    least = max(2, int(BLOCK * COMMON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, sets = None, []

        def done() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= least
            return pa.RecordBatch.from_pydict({"component": np.full(often.sum(), component), "shingle": shingles[often].view(np.int64), "n": counts[often]})

        for batch in batches:
            for key, shingles in zip(batch.column("component").to_pylist(), shingle_sets(batch.column("text"), size), strict=True):
                if key != component:
                    if sets:
                        yield done()
                    component, sets = key, []
                sets.append(shingles)
        if sets:
            yield done()

    drawn = rows.where(F.pmod(F.xxhash64("node", F.lit("drawn")), F.col("members")) < BLOCK).select("component", "text")
    return drawn.repartition("component").sortWithinPartitions("component").mapInArrow(run, "component long, shingle long, n long")


def rarest_shingles(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """component, node, group and shingle for the rarest shingles of each set.

    There are as many as a similar set can lack, and one more, so it has at least one of them
    among its own rarest.
    """

    def run(members: pa.Table, common: pa.Table) -> pa.Table:
        often = common.column("shingle").to_numpy().view(np.uint64)
        order = np.argsort(often)
        often, counts = np.append(often[order], np.uint64(2**64 - 1)), np.append(common.column("n").to_numpy()[order], 0)
        kept, sizes = [], []
        for shingles in shingle_sets(members.column("text").combine_chunks(), size) if len(members) else ():
            at = np.searchsorted(often, shingles)
            rank = np.where(often[at] == shingles, counts[at], 0)
            first = len(shingles) + 1 - -(-percent * len(shingles) // 100)
            kept.append(shingles[np.lexsort((shingles, rank))[:first]])
            sizes.append(len(kept[-1]))
        columns = {name: np.repeat(members.column(name).to_numpy(), sizes) for name in ("component", "node", "group")}
        return pa.table(columns | {"shingle": np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)})

    parts = F.ceil(F.col("members") / BLOCK)
    members = rows.select("component", F.pmod(F.xxhash64("node"), parts).alias("part"), "node", "group", "text")
    shingles = common_shingles(rows, size).join(rows.select("component", parts.alias("parts")).distinct(), "component")
    common = shingles.select("component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "shingle", "n")
    return members.groupBy("component", "part").cogroup(common.groupBy("component", "part")).applyInArrow(run, "component long, node long, group long, shingle long")


def closer_neighbourhoods(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """node and component for the members that share one of their rarest shingles with another group.

    ``rows`` has component, members (their number), node, group and text.
    """
    rare = stored(rarest_shingles(rows, size, percent), "rare-shingles")
    shared = rare.groupBy("component", "shingle").agg(F.min("node").alias("least"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    edges = rare.join(stored(shared.select("component", "shingle", "least"), "shared-shingles"), ["component", "shingle"])
    return connected(edges.select(F.col("node").alias("a"), F.col("least").alias("b")))


def similar_links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges between similar nodes, enough to connect all nodes that a chain of links connects."""
    near = stored(neighbourhoods(nodes), "neighbourhoods")
    sizes = near.groupBy("component").agg(F.count("*").alias("members"))
    large = stored(sizes.where(F.col("members") > BLOCK), "large-neighbourhoods")
    members = near.join(large, "component", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("members") / BLOCK), F.lit(1)))
    members = members.join(nodes.select("node", "key"), "node")
    texts = keyed_texts(docs).select(document_key(F.col("doc_id"), F.col("text_hash")).alias("key"), "text")
    rows = stored(members.join(texts, "key").select("component", "members", "blocks", "node", "text"), "neighbours")
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), F.col("blocks") * BLOCK) < SHARED)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    each = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    blocks = F.when(everywhere, each).otherwise(F.array(own))
    first = rows.select("component", F.explode(blocks).alias("n"), "node", F.col("node").alias("group"), "text")
    found = stored(compare_blocks(first.withColumn("block", F.xxhash64("component", "n")), size, percent), "links")
    if large.isEmpty():
        return found
    # Members of large neighbourhoods that are still in different groups.
    grouped = rows.where("blocks > 1").join(connected(found).withColumnRenamed("component", "group"), "node", "left")
    grouped = stored(grouped.withColumn("group", F.coalesce("group", "node")).drop("blocks"), "large-groups")
    apart = grouped.groupBy("component").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("component")
    still = stored(grouped.join(stored(apart, "apart"), "component").dropDuplicates(["node"]), "still-apart")
    closer = stored(closer_neighbourhoods(still, size, percent), "closer-neighbourhoods")
    dealt = closer.join(closer.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "component")
    pairs = still.drop("component").join(dealt, "node").withColumn("own", own).withColumn("other", F.explode(each))
    pairs = pairs.where("own != other or blocks = 1").withColumn("block", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
    return found.unionByName(stored(compare_blocks(pairs, size, percent), "links"))


def grouped_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """key, n_shingles and first (the smallest key of its group) for every document."""
    key = document_key(F.col("doc_id"), F.col("text_hash")).alias("key")
    prints = stored(fingerprints(docs, size, percent / 100).select(key, "n_shingles", "node", "bands"), "fingerprints")
    nodes = stored(prints.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("bands").alias("bands")), "nodes")
    groups = connected(similar_links(docs, nodes, size, percent))
    labelled = nodes.select("node", "key").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labels = stored(labelled.groupBy("component").agg(F.min("key").alias("first")), "labels")
    of_node = stored(labelled.join(labels, "component").select("node", "first"), "node-labels")
    alone = prints.where("node is null").select("key", "n_shingles", F.col("key").alias("first"))
    return prints.where("node is not null").join(of_node, "node").select("key", "n_shingles", "first").unionByName(alone)


def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Documents link when the Jaccard index of their sets of ``size``-word shingles is at least
    ``percent`` / 100. ``component_id`` is the smallest doc_id that links lead to. Null, empty
    and blank texts have an empty set and stay alone. Repeated rows each keep their own, and
    different texts under one id are different documents.
    """
    return grouped_documents(docs, size, percent).select("key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group, with all its columns: the one with the smallest id.

    A document without an id stays only if its whole group has none. Of rows that repeat an id
    and a text, one stays.
    """
    key = fresh(docs, "document_key")
    kept = grouped_documents(docs, size, percent).where("key = first").select(F.col("key").alias(key)).distinct()
    keyed = docs.withColumn(key, document_key(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def with_groups(docs: DataFrame, name: str, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with a further column ``name`` that is the same for all documents of a group.

    It also tells groups apart whose documents share an id or lack one. Documents without words
    belong to no group and have null there.
    """
    key = fresh(docs, "document_key")
    group = F.when(F.col("n_shingles") > 0, F.xxhash64("first")).alias(name)
    groups = grouped_documents(docs, size, percent).select(F.col("key").alias(key), group).distinct()
    keyed = docs.withColumn(key, document_key(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return keyed.join(groups, key, "left").drop(key)
