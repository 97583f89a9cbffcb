"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import stored

#: Edges that a task joins at once.
TASK_EDGES = 200_000
EDGE_ROWS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def contracted(edges: DataFrame, parts: int) -> DataFrame:
    """The edges in ``parts`` tasks, each of which links its nodes straight to the smallest that its edges lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        seen = 0

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def done() -> pa.RecordBatch:
            moved = [(x, root(x)) for x in list(parent) if parent[x] != x]
            return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in moved], pa.int64()) for i in range(2)], schema=EDGE_ROWS)

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
            seen += batch.num_rows
            if seen > 2 * TASK_EDGES:  # tasks can get more than their share
                yield done()
                parent, seen = {}, 0
        yield done()

    return edges.coalesce(parts).mapInArrow(run, "a long, b long")


def hook(edges: DataFrame) -> DataFrame:
    """Moves every edge (a, b) with a > b to the smallest neighbour of a."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "component-least")
    moved = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
    return moved.select("e.a", "e.b").where("a > b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b), both longs.

    Tasks first join their own edges. If there are more than one task can take, two steps then
    take turns until nothing changes: link the larger neighbours of each node, then the smaller
    ones, to the smallest. The number of rounds grows with the logarithm of the graph's size.
    Nodes without an edge to another node are left out.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    parts = max(1, math.ceil(edges.count() / TASK_EDGES))
    edges = stored(contracted(edges, parts), "edges")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() if parts > 1 else None
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least")), "component-least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = stored(hook(larger), "edges")
