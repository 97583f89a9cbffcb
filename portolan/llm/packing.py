"""Best-fit packing: documents put together into training sequences of a fixed length.

Each partition packs its own documents, the largest first. Its open bins are ordered by the
room they have left. A document goes to the tightest bin that has room and no conflict: a bin
holds one member of a duplicate cluster at most, and few documents of one source. Both are
kept as bitmaps, so a check is one operation. The search moves up from the tightest bin until
one fits, and opens a new bin if none does. Copies come one after another, so the next copy
goes on where the search for the last one ended.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import stored, word_count

#: Documents per partition; more documents make more partitions.
PART_ROWS = 20_000
#: Bits in a bin's bitmaps. Clusters that share a bit are kept apart without need, never put together.
BITS = 1024
SCHEMA = "doc_id long, text_hash long, first_word long, n_words long, bin_id long, bin_offset long"
ROWS = pa.schema([(name, pa.int64()) for name in ("doc_id", "text_hash", "first_word", "n_words", "bin_id", "bin_offset")])


class Bins:
    """The open bins of one partition."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.order: list[tuple[int, int]] = []  # (room left, bin)
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []  # one bitmap for each further document of a source
        self.last: tuple = ()
        self.next = 0

    def place(self, size: int, source: int | None, cluster: int | None) -> tuple[int, int]:
        """The bin for a document and its offset there; without a source or cluster it conflicts with none."""
        source, cluster = (0 if value is None else 1 << value % BITS for value in (source, cluster))
        again = cluster and (size, source, cluster) == self.last
        start = self.next if again else bisect_left(self.order, (size, -1))
        opened = False
        for i in range(start, len(self.order)):
            room, found = self.order[i]
            if not self.clusters[found] & cluster and not self.sources[found][-1] & source:
                del self.order[i]
                break
        else:
            i, room, found, opened = len(self.order), self.capacity, len(self.clusters), True
            self.clusters.append(0)
            self.sources.append([0] * self.per_source)
        self.clusters[found] |= cluster
        counts = self.sources[found]
        first_free = next(k for k, bitmap in enumerate(counts) if not bitmap & source)
        counts[first_free] |= source
        if room > size:
            insort(self.order, (room - size, found))
            i += 1  # the bins still to be tried have moved up by one
        # A new bin was opened because all others conflict, and so does the new one now.
        i = len(self.order) if opened else i
        self.last, self.next = (size, source, cluster), i
        return found, self.capacity - room


def pack(docs: DataFrame, capacity: int = 4096, per_source: int = 8, cluster: str | None = None) -> DataFrame:
    """Where each document goes: doc_id, text_hash, first_word, n_words, bin_id and bin_offset.

    ``text_hash`` is Spark's ``xxhash64`` of the text, for tables where an id stands for several texts.

    Documents longer than ``capacity`` words are cut into pieces of that size, so every word
    of every text is placed exactly once. A document without words has one row of size 0 and
    goes wherever there is room. Documents with the same value in the column ``cluster`` form a
    duplicate cluster; without the column, or where it is null, those with the same text do. Repeated rows are placed like any
    others, and null sources count as one source.
    """
    same = F.xxhash64(F.coalesce("text", F.lit("")))
    if cluster is not None:
        same = F.when(F.col(cluster).isNull(), same).otherwise(F.xxhash64(cluster))
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), word_count("text").alias("size"),
            same.alias("cluster"), F.xxhash64("source").alias("source"), F.monotonically_increasing_id().alias("row"),
        ),
        "packing-sizes",
    )
    pieces = sized.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)))).alias("piece")).select(
        "doc_id", "text_hash", *[F.when(F.col("size") > 0, F.col(name)).alias(name) for name in ("cluster", "source")], "row", (F.col("piece") * capacity).cast("long").alias("first_word"),
        F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity).cast("long").alias("n_words"),
    )
    parts = max(1, math.ceil(pieces.count() / PART_ROWS))
    dealt = pieces.repartition(parts, F.xxhash64("row", "first_word")).sortWithinPartitions(F.desc("n_words"), "cluster", "source", "row", "first_word").drop("row")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = Bins(capacity, per_source), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes, sources, clusters = (batch.column(c).to_pylist() for c in ("n_words", "source", "cluster"))
            placed = [bins.place(*row) for row in zip(sizes, sources, clusters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "text_hash", "first_word", "n_words")),
                 pa.array([base + b for b, _ in placed], pa.int64()), pa.array([offset for _, offset in placed], pa.int64())],
                schema=ROWS,
            )

    return dealt.mapInArrow(fill, SCHEMA)
