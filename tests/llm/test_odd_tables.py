"""Null, blank, very long and repeated rows, clashing column names, and tables without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portolan.llm import jaccard_join, quality_ranker, queries, source_mix, toxicity

#: Made up: every kind of text that a corpus can hold besides ordinary ones.
ODD = [(1, None, None), (2, "", "a"), (3, " \t\n ", "a"), (4, "one", None), (4, "one", None), (5, "one", "b"), (None, "no id", "b"), (6, "very long text " * 40_000, "c"), (7, "$" * 5000, None)]
CLASHING = ("score", "features", "prediction", "target", "copies", "size", "hash", "node", "component", "of", "label")


def odd_documents(spark):
    df = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    return df.select("*", *[F.lit("kept").alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def models(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    return quality_ranker.train(docs, labels), toxicity.train(docs, labels)


def test_filters_keep_columns_and_harmless_rows(spark, models):
    docs = odd_documents(spark)
    good, clean = quality_ranker.keep_good(docs, models[0]), toxicity.drop_toxic(docs, models[1])
    assert good.columns == clean.columns == docs.columns
    assert good.where("doc_id = 7").isEmpty() and clean.count() == len(ODD)
    assert quality_ranker.score_quality(docs, models[0]).where("score between 0 and 1").count() == len(ODD)
    assert toxicity.score_toxicity(docs, models[1]).where("score between 0 and 1").count() == len(ODD)


def test_one_of_each_keeps_blank_rows_and_one_copy(spark):
    kept = jaccard_join.one_of_each(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "3", "4", "6", "7", "None"]


def test_one_of_each_tells_texts_under_one_id_apart(spark):
    long, other = (" ".join(f"{stem}{i}" for i in range(60)) for stem in ("a", "b"))
    rows = [(1, long), (2, f"{long} end"), (2, other), (2, other), (None, f"{other} end"), (None, "alone here"), (None, "alone here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, jaccard_join.one_of_each(df).collect()))) == sorted(map(str, [(1, long), (2, other), (None, "alone here")]))
    groups = jaccard_join.similarity_groups(df).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, groups))) == sorted(map(str, [(1, 1), (2, 1), (2, 2), (2, 2), (None, 2), (None, None), (None, None)]))


def test_mix_repeats_whole_rows(spark):
    docs = odd_documents(spark)
    mixed = source_mix.mixed(docs, 2.0, (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.where("doc_id = 6").count() == 2


def test_tables_without_rows_give_results_without_rows(spark, sf_small, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        queries.nearest_vectors, queries.toxicity_scores, queries.source_mixture, queries.quality_scores, queries.linked_documents,
        queries.url_verdicts, queries.rule_verdicts, queries.archived_pages, queries.packed_documents, corpus_pipeline.run,
    ):
        assert job(spark, str(tmp_path)).isEmpty(), job.__name__
    assert queries.chat_windows_digest(spark.read.parquet(f"{tmp_path}/conversations.parquet")).isEmpty()


def test_pipeline_drops_poor_toxic_and_repeated_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns and not after.isEmpty()
        docs = after
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, sf_small).collect()}
    assert packed == {r["doc_id"] for r in docs.collect()} and packed
