"""Totals that reveal no small group.

A table of two attributes, with its totals, is a graph: every row and every column is a node, the
totals among them, and every group is an edge between its row and its column. Each node says that
its groups add up. So a withheld number can be worked out from the published ones exactly if its
edge lies on no cycle of withheld edges. Small groups are therefore closed into cycles, by way of
the smallest other groups, and whatever turns out needless is published after all.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.ids import materialize

Edge = tuple[tuple, tuple]


def _neighbours(edges) -> dict[tuple, list[tuple]]:
    found = defaultdict(list)
    for row, column in edges:
        found[row].append(column)
        found[column].append(row)
    return found


def on_cycles(edges: set[Edge]) -> set[Edge]:
    """The edges that lie on a cycle: those outside a spanning forest, and the paths in it that they bridge."""
    near, above, depth = _neighbours(edges), {}, {}
    for start in near:
        if start in depth:
            continue
        depth[start], above[start], queue = 0, None, [start]
        for node in queue:
            for other in near[node]:
                if other not in depth:
                    depth[other], above[other] = depth[node] + 1, node
                    queue.append(other)
    found = set()
    for row, column in edges:
        if above[row] == column or above[column] == row:
            continue
        found.add((row, column))
        a, b = row, column
        while a != b:
            if depth[a] < depth[b]:
                a, b = b, a
            found.add((a, above[a]) if a[0] == "row" else (above[a], a))
            a = above[a]
    return found


def detour(sizes: dict[Edge, int], near: dict[tuple, list[tuple]], withheld: set[Edge], edge: Edge) -> set[Edge]:
    """The way between the ends of ``edge``, without it, that withholds the fewest further people."""
    start, goal = edge
    turn, came, done = count(), {}, set()
    heap = [(0, next(turn), start, None)]
    while heap:
        cost, _, node, before = heapq.heappop(heap)
        if node in done:
            continue
        done.add(node)
        came[node] = before
        if node == goal:
            break
        for other in near[node]:
            step = (node, other) if node[0] == "row" else (other, node)
            if step != edge and other not in done:
                heapq.heappush(heap, (cost + (0 if step in withheld else sizes[step]), next(turn), other, node))
    path, node = set(), goal
    while node != start:
        path.add((node, came[node]) if node[0] == "row" else (came[node], node))
        node = came[node]
    return path


def further_withheld(groups: dict[tuple, int], limit: int) -> set[tuple]:
    """The groups of ``limit`` or more people that must be withheld to protect the smaller ones.

    ``groups`` maps (row, column) to its people, with None for a side summed over. Publishing any
    one of the groups returned would let a small group be worked out.
    """
    sizes = {(("row", row), ("column", column)): n for (row, column), n in groups.items()}
    small = {edge for edge, n in sizes.items() if n < limit}
    near, withheld = _neighbours(sizes), set(small)
    for edge in sorted(small - on_cycles(small), key=sizes.get):
        withheld |= detour(sizes, near, withheld, edge)
    for edge in sorted(withheld - small, key=sizes.get, reverse=True):
        if small <= on_cycles(withheld - {edge}):
            withheld.remove(edge)
    return {(row[1], column[1]) for row, column in withheld - small}


def totals_without_small_groups(df: DataFrame, row: str, column: str, limit: int = 10) -> DataFrame:
    """``(row, column, published)``: rows of ``df`` per group, per row, per column and all together.

    ``published`` is NULL for groups of fewer than ``limit`` and for those that would reveal them.
    A side summed over is NULL, so neither attribute may hold NULLs. ``column`` is the attribute
    with few values. The driver sees the row labels with ``limit`` or more people. Of rarer labels,
    which are withheld whole, it sees two for each set of columns, since more alike change nothing.
    """
    counts = df.groupBy(row, column).agg(F.count(F.lit(1)).alias("n"))
    groups = materialize(counts.cube(row, column).agg(F.sum("n").alias("n")))
    rows = groups.groupBy(F.col(row).alias("label")).agg(F.max("n").alias("people"), F.sort_array(F.collect_list(F.struct(column, "n"))).alias("cells"))
    rare = (F.col("people") < limit) & F.col("label").isNotNull()
    whole = F.struct("label", "cells")
    alike = rows.where(rare).groupBy(F.col(f"cells.{column}")).agg(F.array(F.min(whole), F.max(whole)).alias("two"))
    seen = rows.where(~rare).select("label", "cells").unionByName(alike.select(F.inline("two")))
    known = {(r["label"], cell[column]): cell["n"] for r in seen.collect() for cell in r["cells"]}
    schema = f"_row {groups.schema[row].dataType.simpleString()}, _column {groups.schema[column].dataType.simpleString()}, _hidden boolean"
    hidden = df.sparkSession.createDataFrame([(*group, True) for group in further_withheld(known, limit)], schema)
    joined = groups.join(hidden, F.col(row).eqNullSafe(F.col("_row")) & F.col(column).eqNullSafe(F.col("_column")), "left")
    return joined.select(row, column, F.when((F.col("n") >= limit) & F.col("_hidden").isNull(), F.col("n")).alias("published"))
