"""Exact top-k search by inner product, with histograms that close in on each k-th score.

Every query is scored against every vector. The first pass puts the scores into wide bins and
adds up the bins of all tasks, which tells the bin of each query's k-th best score. Each
further pass splits only that bin, until it holds a single value. The last pass returns the
scores from that value up, and ties go to smaller ids.

A task never reports bins below its own k-th best score: the global one cannot lie there. So
each task sends at most k bins per query. Queries are handled in blocks of a fixed size, and
only a block and its current bounds are sent to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.text import stored

#: Queries per block, and vectors that a task scores at once.
BLOCK, CHUNK = 4096, 1024
#: Bins that each pass splits a range of scores into.
BINS = 4096


def participants(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component, for vectors that can be scored.

    Rows with a null id or vector, or with a null, NaN or infinite component, take no part.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(value, lambda x: F.floor(x * scale)).cast("array<long>").alias("vector")
    )


def matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), dtype=kind)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def scored(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, schema: str, each: Callable, last: Callable) -> DataFrame:
    """Scores a block of queries against all vectors, a chunk at a time in every task.

    ``each(scores, vec_ids, floor, state)`` sees the scores of a chunk, with the query's own
    vector at the lowest value, and the k-th best score so far; ``last(state)`` returns the
    task's columns.
    """
    width, kind = queries.shape[1], queries.dtype.type
    lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        floor = np.full(len(ids), lowest, dtype=kind)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                vec_ids = part.column("vec_id").to_numpy()
                scores = queries @ matrix(part.column("vector"), width, kind).T
                scores[ids[:, None] == vec_ids] = lowest
                if len(vec_ids) >= k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
                each(scores, vec_ids, floor, state)
        if state:
            yield pa.RecordBatch.from_pydict(last(state))

    return vectors.mapInArrow(run, schema)


def kth_bins(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the bin of its k-th best score at or above ``low``, and whether it has one."""
    kind = queries.dtype.type

    def each(scores: np.ndarray, vec_ids: np.ndarray, floor: np.ndarray, state: dict) -> None:
        bounds = np.maximum(floor, low.astype(kind))
        rows, columns = np.nonzero(scores >= bounds[:, None])
        bins = np.minimum((scores[rows, columns].astype(np.int64) - low[rows]) // width, BINS)
        keys, counts = np.unique(rows * (BINS + 1) + bins, return_counts=True)
        old = state.get("keys", np.zeros(0, np.int64)), state.get("counts", np.zeros(0, np.int64))
        keys, place = np.unique(np.concatenate([old[0], keys]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([old[1], counts])).astype(np.int64)
        above = keys // (BINS + 1) * (BINS + 1)
        total = np.cumsum(counts[::-1])[::-1]
        ends = np.append(total, 0)[np.searchsorted(keys, above + BINS + 1)]
        needed = total - counts - ends < k  # fewer than k scores lie in higher bins
        state["keys"], state["counts"] = keys[needed], counts[needed]

    def last(state: dict) -> dict:
        return {"query": state["keys"] // (BINS + 1), "bin": state["keys"] % (BINS + 1), "n": state["counts"]}

    found = scored(vectors, ids, queries, k, "query long, bin long, n long", each, last).groupBy("query", "bin").agg(F.sum("n").alias("n"))
    higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    bins = found.withColumn("higher", higher).where(F.col("higher") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toPandas()
    out, has = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    out[bins["query"]], has[bins["query"]] = bins["bin"], True
    return out, has


def best_of(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> DataFrame:
    """query_id, vec_id and score for all scores that may be among the k best.

    These are the scores above ``least`` and, of those equal to it, the k smallest ids of each task.
    """
    kind = queries.dtype.type

    def each(scores: np.ndarray, vec_ids: np.ndarray, floor: np.ndarray, state: dict) -> None:
        rows, columns = np.nonzero((scores >= least[:, None].astype(kind)) & (ids[:, None] != vec_ids))
        new = np.stack([rows, vec_ids[columns], scores[rows, columns].astype(np.int64)])
        found = np.concatenate([state.get("found", np.zeros((3, 0), np.int64)), new], axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        starts = np.searchsorted(found[0], found[0])
        state["found"] = found[:, np.arange(found.shape[1]) - starts < k]

    def last(state: dict) -> dict:
        rows, vec_ids, scores = state["found"]
        return {"query_id": ids[rows], "vec_id": vec_ids, "score": scores}

    return scored(vectors, ids, queries, k, "query_id long, vec_id long, score long", each, last)


def search_block(vectors: DataFrame, block: pa.Table, k: int, largest: int, width: int) -> DataFrame:
    """query_id, rank, vec_id and score for one block of queries."""
    ids = block.column("vec_id").to_numpy()
    queries = matrix(block.column("vector").combine_chunks(), width, np.int64)
    bound = int(np.abs(queries).sum(axis=1).max()) * largest + 1
    if bound >= 2**62:
        raise ValueError("components are too large: an inner product would not fit a long")
    if bound < 2**53:  # sums of this size are exact as doubles, whose matrix product is faster
        queries = queries.astype(np.float64)
    low, size = np.full(len(ids), -bound, np.int64), 2 * bound + 1
    while size > 1:
        step = math.ceil(size / BINS)
        bins, has = kth_bins(vectors, ids, queries, k, low, step)
        low, size = np.where(has, low + bins * step, low), step
    found = best_of(vectors, ids, queries, k, low)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(embeddings: DataFrame, every: int = 50, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k best matches of each vector whose id is divisible by ``every``, among all others.

    The score is the integer inner product of the scaled vectors. A shorter vector counts as
    filled up with zeros. Rows that repeat an id are matches of their own, but never of a
    query with the same id; a repeated query is answered once, for its smallest vector.
    """
    vectors = stored(participants(embeddings, scale), "vectors")
    size = vectors.agg(
        F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))).alias("largest"), F.max(F.size("vector")).alias("width")
    ).first()
    queries = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(queries.count() / BLOCK))))
    queries = stored(queries.withColumn("block", blocks), "queries")
    results = [
        stored(search_block(vectors, queries.where(F.col("block") == row["block"]).toArrow(), k, size["largest"] or 0, size["width"]), "matches")
        for row in queries.select("block").distinct().orderBy("block").collect()
    ]
    empty = queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, results, empty)
