"""Streaming staging equals the batch pipeline, across restarts and repeats in later batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from portolan.operators import ids
from portolan.operators import reports as R
from portolan.operators.star import fact_immigrants
from portolan.plans.staging import lookups_for, staged_arrivals
from portolan.sources.inputs import read_arrivals
from portolan.streaming import arrivals as ST
from tests import builders as B


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_in_two_landings_matches_batch(spark, sf_small, scratch):
    source, targets = f"{scratch}/incoming", ST.StreamTargets.under(f"{scratch}/out")
    lookups = lookups_for(spark, sf_small)
    raw = read_arrivals(spark, sf_small)
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    first.repartition(2).write.mode("append").parquet(source)
    ST.run_to_completion(ST.stage_arrival_stream(spark, source, lookups, targets))
    # The second landing repeats some rows of the first, which must not be staged twice.
    second.unionByName(first.limit(200)).repartition(3).write.mode("append").parquet(source)
    ST.run_to_completion(ST.stage_arrival_stream(spark, source, lookups, targets))

    batch = staged_arrivals(spark, sf_small, check_ids=True)
    assert _rows(ST.staged_rows(spark, targets)) == _rows(batch)
    influx = R.influx_by_month(fact_immigrants(batch))
    assert _rows(ST.streamed_monthly_influx(spark, targets)) == _rows(influx)


def test_restart_with_nothing_new_changes_nothing(spark, sf_small, scratch):
    source, targets = f"{scratch}/incoming", ST.StreamTargets.under(f"{scratch}/out")
    lookups = lookups_for(spark, sf_small)
    read_arrivals(spark, sf_small).where(F.col("i94mon") <= 6).repartition(2).write.parquet(source)
    ST.run_to_completion(ST.stage_arrival_stream(spark, source, lookups, targets))
    before = _rows(ST.staged_rows(spark, targets))
    ST.run_to_completion(ST.stage_arrival_stream(spark, source, lookups, targets))
    assert _rows(ST.staged_rows(spark, targets)) == before


def test_replaying_a_batch_neither_loses_nor_repeats_rows(spark, sf_small, scratch):
    targets = ST.StreamTargets.under(f"{scratch}/out")
    lookups = lookups_for(spark, sf_small)
    first, second = read_arrivals(spark, sf_small).randomSplit([0.5, 0.5], seed=23)
    ST.stage_batch(spark, first, 0, lookups, targets)
    ST.stage_batch(spark, second, 1, lookups, targets)
    once = _rows(ST.staged_rows(spark, targets))
    counts = _rows(ST.streamed_monthly_influx(spark, targets))
    # A crash after batch 1 was written but before it was committed replays batch 1.
    ST.stage_batch(spark, second, 1, lookups, targets)
    assert _rows(ST.staged_rows(spark, targets)) == once
    assert _rows(ST.streamed_monthly_influx(spark, targets)) == counts
    assert once == _rows(staged_arrivals(spark, sf_small, check_ids=True))


def test_rows_with_equal_ids_both_survive_and_repeats_do_not(spark):
    columns = "value string, _fp_a long, _fp_b long, immigrant_id long"
    staged = spark.createDataFrame([("old", 1, 1, 42)], columns)
    batch = spark.createDataFrame([("old", 1, 1, 42), ("other", 2, 2, 42), ("third", 3, 3, 42), ("plain", 4, 4, 7)], columns)
    fresh = {r["value"]: r["immigrant_id"] for r in ST.unstaged_rows(batch, staged).collect()}
    assert set(fresh) == {"other", "third", "plain"} and fresh["plain"] == 7
    assert len({42, *fresh.values()}) == 4


def test_equal_hashes_in_two_months_give_two_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(ids, "row_key", lambda *columns: F.lit(42).cast("long"))
    targets, lookups = ST.StreamTargets.under(f"{scratch}/out"), B.lookups(spark)
    for batch_id, month in enumerate((4.0, 5.0, 5.0)):
        ST.stage_batch(spark, B.arrivals(spark, {"i94mon": month, "i94bir": 30.0 + batch_id}), batch_id, lookups, targets)
    rows = ST.staged_rows(spark, targets)
    assert rows.count() == rows.select("immigrant_id").distinct().count() == 3


def test_repeated_row_with_unreadable_month_is_staged_once(spark, scratch):
    targets, lookups = ST.StreamTargets.under(f"{scratch}/out"), B.lookups(spark)
    batch = B.arrivals(spark, {"i94mon": float("nan")})
    ST.stage_batch(spark, batch, 0, lookups, targets)
    ST.stage_batch(spark, batch, 1, lookups, targets)
    assert ST.staged_rows(spark, targets).count() == 1


def test_new_rows_are_told_apart_without_shuffling_them(spark):
    columns = "value string, _fp_a long, _fp_b long, immigrant_id long"
    staged = spark.createDataFrame([("old", 1, 1, 1)], columns)
    fresh = ST.unstaged_rows(spark.createDataFrame([("old", 1, 1, 1), ("new", 2, 2, 2)], columns), staged)
    assert [r["value"] for r in fresh.collect()] == ["new"]
    assert "SortMergeJoin" not in fresh._jdf.queryExecution().executedPlan().toString()
