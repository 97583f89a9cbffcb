"""From raw documents to packed training sequences, in five stages.

Poor and toxic documents go, one document of each group of near-duplicates stays, sources are
mixed to target weights, and what remains is packed. Every stage is written to the shared work
folder before the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.llm import jaccard_join, packing, quality_ranker, source_mix, toxicity
from portolan.llm.queries import MIX_SHARE, MIX_WEIGHTS, table
from portolan.llm.text import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as poor. A null or empty text scores like any short one."""
    return quality_ranker.keep_good(docs, quality_ranker.train(docs, table(spark, sf_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic. Null and empty texts stay."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies. Texts without words are no copies, but a repeated row goes."""
    return jaccard_join.one_of_each(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some of them twice, until each source has its share of words. A null source is one source."""
    return source_mix.mixed(docs, MIX_SHARE, MIX_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in a training sequence. Texts without words take no room."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
