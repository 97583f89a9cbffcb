"""The corpus jobs over a folder of tables, with their usual settings.

Each takes a session and the folder that holds ``documents``, ``labels``, ``embeddings``,
``pages`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import chat_format, jaccard_join, merkle, packing, quality_ranker, rule_list, simhash, source_mix, spelling, topk_search, toxicity, url_filter, warc
from portolan.llm.text import stored

#: Words of the mix for every word of the corpus, and the weights that sources get in turn.
MIX_SHARE, MIX_WEIGHTS = 1.5, (5, 2, 1)
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def chat_windows_digest(turns: DataFrame) -> DataFrame:
    """Formats conversations into windows, reads them back, and hashes turns and loss text."""
    return chat_format.digest_conversations(chat_format.format_conversations(turns, budget=1024, history=256))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    return topk_search.top_k(table(spark, sf_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    rows = stored(source_mix.sized(table(spark, sf_dir, "documents")), "mix-sizes")
    return source_mix.with_copies(rows, source_mix.plan_mix(rows, MIX_SHARE, MIX_WEIGHTS)).select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), (F.col("size") * F.col("copies")).alias("taken")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document is, by a ranking learned from preferences."""
    docs = table(spark, sf_dir, "documents")
    return quality_ranker.score_quality(docs, quality_ranker.train(docs, table(spark, sf_dir, "labels")))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similarity_groups(table(spark, sf_dir, "documents"), size=3, percent=90)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to allow or block, by rule or by the look of the URL."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit(pages, URL_RULES)).drop("url")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document, and whether learned rules keep it."""
    docs = table(spark, sf_dir, "documents")
    judged = rule_list.judge_documents(docs, rule_list.train(docs, table(spark, sf_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to web archives and reports what the archives hold for each."""
    return warc.payload_report(warc.write_archives(table(spark, sf_dir, "pages")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence and offset at which each document is placed, apart from its near copies."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return packing.pack(jaccard_join.with_groups(docs, "cluster", size=5, percent=80), cluster="cluster")


def checked_documents(docs: DataFrame) -> DataFrame:
    """Hashes documents into a manifest and checks the texts in the column ``received`` against it."""
    received = merkle.leaf_digest(docs, text=F.col("received")).alias("received")
    proofs = merkle.write_manifest(docs, keep=[received]).proofs()
    steps = F.flatten(F.transform(F.arrays_zip("left", "right"), lambda step: F.array(step["left"], step["right"])))
    return proofs.select(
        "item.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"), merkle.fold(F.col("item.received")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    prints = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return prints.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
