"""Labelled documents to learn from: a bounded, repeatable sample with a held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 12_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_EXAMPLES) -> DataFrame:
    """At most ``max_rows`` rows (doc_id, text, label) outside the held-out fifth.

    The ids are the first by hash, so any rerun takes the same ones. An id that is
    labelled both 0 and 1 counts as 1; labels other than 0 and 1 are skipped. An id
    that stands for several texts gives the smallest of them.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )
