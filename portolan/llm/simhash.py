"""Near-duplicate groups by SimHash: documents whose 64-bit fingerprints differ in few bits.

1. Equal fingerprints become one, so copies cost nothing further on.
2. The upper nodes of the index split the fingerprints. The bits are dealt to one more block
   than may differ, so two near fingerprints agree in at least one whole block. Each block so
   gives one split, by the pattern of its bits, and near fingerprints meet in one of them. A
   node that is still too large is split again by its other bits. No pair is lost.
3. Inside a node, fingerprints are sorted by Gray rank, which puts those side by side that
   differ little. Every few neighbours form a group that stores the bits they all share, those
   groups form larger ones, and so on. A fingerprint goes down from the top and adds up the bits
   in which it differs. As soon as the sum is too large, the whole group is left out.

Only links that join two groups are kept, so a large cluster gives as many links as members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.components import connected
from portolan.llm.text import stored

#: Bits in which linked fingerprints may differ.
DISTANCE = 3
#: Fingerprints in a node of the upper index, and in a group and its groups further down.
NODE, FANOUT = 1 << 14, 8
#: Fingerprints that go down the index together.
SLICE = 1024
#: Bytes of text that are cut into words in one go.
CHUNK = 1 << 20
SEED = 42
SMALL = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACES = b" \t\n\v\f\r"
PRINT_ROWS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
LINK_ROWS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about CHUNK bytes, cut between words only."""
    at = 0
    while at < len(text):
        to = at + CHUNK
        while to < len(text) and text[to] not in SPACES:
            to += 1
        yield text[at:to]
        at = to


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    joined, lengths = b" ".join(words), [len(word) + 1 for word in words]
    ends = list(accumulate(lengths))
    starts = [0, *ends]
    spans = zip(starts, ends[size - 1 :])
    return np.fromiter((xxhash.xxh64_intdigest(joined[start : end - 1], SEED) for start, end in spans), np.uint64, len(words) - size + 1)


def fingerprint(text: bytes | None, size: int) -> int:
    """A bit is set if it is set in more than half of the hashes of the text's shingles.

    Capitals A-Z count as small letters, and a shingle counts as often as it occurs. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    bits, total, words = np.zeros(64, dtype=np.int64), 0, []
    for piece in pieces(text or b""):
        words += piece.translate(SMALL).split()
        if len(words) >= size:
            hashes = shingle_hashes(words, size)
            bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[len(words) - size + 1 :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bits > total, bitorder="little").tobytes(), "little")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and fingerprint of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [signed(fingerprint(text, size)) for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], schema=PRINT_ROWS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def blocks_of(fixed: int) -> list[int]:
    """``fixed`` and one block of the other bits, for each of DISTANCE + 1 blocks."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for bit in free[i :: DISTANCE + 1]) for i in range(DISTANCE + 1)]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each value in the sequence where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(prints: np.ndarray, nodes: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The groups over sorted fingerprints, from single ones to the top.

    ``own`` marks the bits that all members share and the group above does not, ``bits`` has
    their values. ``low`` and ``high`` are the smallest and largest upper node of the members.
    """
    all_set = any_set = prints
    low, high, last = nodes, nodes, np.arange(len(prints))
    levels = []
    while True:
        shared = ~(all_set ^ any_set)
        levels.append({"bits": all_set, "own": shared, "low": low, "high": high, "last": last})
        if len(levels) > 1:
            levels[-2]["own"] = levels[-2]["own"] & ~np.repeat(shared, FANOUT)[: len(levels[-2]["own"])]
        if len(low) == 1:
            break
        starts = np.arange(0, len(low), FANOUT)
        all_set, any_set = np.bitwise_and.reduceat(all_set, starts), np.bitwise_or.reduceat(any_set, starts)
        low, high, last = low[starts], np.maximum.reduceat(high, starts), np.maximum.reduceat(last, starts)
    return levels


def near(levels: list[dict[str, np.ndarray]], queries: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, later fingerprint) of the same upper node that link and have different labels."""
    ranges = [(labels, labels)]
    for level in levels[1:]:
        starts = np.arange(0, len(ranges[-1][0]), FANOUT)
        ranges.append((np.minimum.reduceat(ranges[-1][0], starts), np.maximum.reduceat(ranges[-1][1], starts)))
    prints, nodes = levels[0]["bits"], levels[0]["low"]
    query, group, differing = queries, np.zeros(len(queries), dtype=np.int64), np.zeros(len(queries), dtype=np.uint8)
    for depth in range(len(levels) - 1, -1, -1):
        level, (least, most) = levels[depth], ranges[depth]
        if depth < len(levels) - 1:
            group = (group[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
            exists = group < len(level["low"])
            query, group, differing = query[exists], group[exists], differing[exists]
        own_node, own_label = nodes[query], labels[query]
        kept = (level["low"][group] <= own_node) & (level["high"][group] >= own_node) & (level["last"][group] > query)
        kept &= (least[group] != own_label) | (most[group] != own_label)
        query, group, differing = query[kept], group[kept], differing[kept]
        differing = differing + np.bitwise_count((prints[query] ^ level["bits"][group]) & level["own"][group])
        kept = differing <= DISTANCE
        query, group, differing = query[kept], group[kept], differing[kept]
    return query, group


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after joining those of the fingerprints ``a`` with those of ``b``."""
    pairs = np.unique(labels[a] * len(labels) + labels[b])
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pair in pairs.tolist():
        x, y = map(root, divmod(pair, len(labels)))
        parent[max(x, y)] = min(x, y)
    moved = np.arange(len(labels))
    for x in list(parent):
        moved[x] = root(x)
    return moved[labels]


def link(prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints within each of the upper nodes."""
    order = np.lexsort((gray_rank(prints), nodes))
    prints, nodes = prints[order], nodes[order]
    labels = np.arange(len(prints))
    beside = np.flatnonzero((nodes[1:] == nodes[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= DISTANCE))
    labels = merge(labels, beside, beside + 1)
    levels = index_levels(prints, nodes)
    for start in range(0, len(prints), SLICE):
        labels = merge(labels, *near(levels, np.arange(start, min(start + SLICE, len(prints))), labels))
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[moved], prints[labels[moved]]


def node_links(rows: DataFrame) -> DataFrame:
    """Links (a, b) within the upper nodes, from rows (path, pattern, fingerprint)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def done(part: np.ndarray) -> pa.RecordBatch:
            starts = np.append(True, (part[1:, :2] != part[:-1, :2]).any(axis=1))
            a, b = link(part[:, 2].copy().view(np.uint64), np.cumsum(starts))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=LINK_ROWS)

        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1))
            if sum(map(len, held)) > NODE:
                rows = np.concatenate(held)
                # The last node may go on in the next batch.
                cut = int(np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0])
                if cut:
                    yield done(rows[:cut])
                held = [rows[cut:]]
        if held:
            yield done(np.concatenate(held))

    ordered = rows.select("path", "pattern", "fingerprint").repartition("path", "pattern").sortWithinPartitions("path", "pattern")
    return ordered.mapInArrow(run, "a long, b long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which chains of near ones connect."""
    found, masks = None, [0]
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("path"))
    while True:
        masks = [mask for fixed in masks for mask in blocks_of(fixed)]
        first = F.col("path") * (DISTANCE + 1)
        rows = rows.select("fingerprint", F.explode(F.sequence(first, first + DISTANCE)).alias("path"))
        pattern = F.col("fingerprint").bitwiseAND(F.element_at(F.lit([signed(mask) for mask in masks]), (F.col("path") + 1).cast("int")))
        rows = rows.withColumn("pattern", pattern)
        large = stored(rows.groupBy("path", "pattern").count().where(F.col("count") > NODE).drop("count"), "simhash-large-nodes")
        links = stored(node_links(rows.join(large, ["path", "pattern"], "left_anti")), "simhash-links")
        found = links if found is None else found.unionByName(links)
        if large.isEmpty():
            return found
        rows = stored(rows.join(large, ["path", "pattern"], "left_semi").select("fingerprint", "path"), "simhash-large-rows")


def near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id for every document.

    Documents link when their fingerprints differ in at most DISTANCE bits. ``component_id`` is
    the smallest doc_id that links lead to, null if none has an id. Null, empty and blank texts
    have fingerprint 0 and link like others. Repeated rows each keep their own.
    """
    prints = stored(fingerprints(docs, size), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    groups = connected(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    labelled = stored(distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "simhash-groups")
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(labelled.join(least, "component").select("fingerprint", "component_id"), "simhash-components")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
