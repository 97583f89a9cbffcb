"""Row ids: unique, repeatable under any partitioning, and re-keyed when hashes clash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.operators import ids
from portolan.operators.ids import ensure_unique_ids, repeated_ids
from portolan.plans.arrivals import distinct_arrivals, stage_arrivals
from portolan.plans.warehouse import Inputs, Lake, stage_to_lake
from portolan.plans.staging import lookups_for, staged_arrivals
from portolan.schemas import ARRIVAL_COLUMNS
from portolan.sources.inputs import read_arrivals


def _ids(df):
    return {tuple(r[:-1]): r[-1] for r in df.select(*ARRIVAL_COLUMNS[:2], "address", "gender", "airline",
                                                    "arrival_date", "departure_date", "age", "mode",
                                                    "resident_country_code", "visa_code", "birth_year",
                                                    "immigrant_id").collect()}


def test_ids_unique_and_not_null(spark, sf_small):
    staged = staged_arrivals(spark, sf_small, check_ids=True)
    assert staged.where(F.col("immigrant_id").isNull()).count() == 0
    assert repeated_ids(staged, "immigrant_id").count() == 0


def test_ids_survive_repartitioning_and_file_order(spark, sf_small):
    raw = read_arrivals(spark, sf_small)
    lookups = lookups_for(spark, sf_small)
    first = _ids(stage_arrivals(raw, lookups))
    shuffled = raw.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    second = _ids(stage_arrivals(shuffled, lookups))
    assert first == second


def test_duplicating_the_input_changes_nothing(spark, sf_small):
    raw = read_arrivals(spark, sf_small)
    lookups = lookups_for(spark, sf_small)
    assert _ids(stage_arrivals(raw, lookups)) == _ids(stage_arrivals(raw.unionByName(raw), lookups))


def test_clashing_ids_are_rekeyed(spark, sf_small):
    rows = distinct_arrivals(read_arrivals(spark, sf_small)).orderBy(*ARRIVAL_COLUMNS).limit(50)
    forced = rows.withColumn("immigrant_id", F.lit(42).cast("long"))
    fixed = ensure_unique_ids(forced, ARRIVAL_COLUMNS, "immigrant_id")
    assert fixed.count() == 50
    assert fixed.select("immigrant_id").distinct().count() == 50
    again = ensure_unique_ids(forced, ARRIVAL_COLUMNS, "immigrant_id")
    assert sorted(r[0] for r in fixed.select("immigrant_id").collect()) == sorted(
        r[0] for r in again.select("immigrant_id").collect()
    )


def test_month_slice_ids_match_full_load(spark, sf_small):
    from portolan.plans.staging import load_arrivals_month_slice

    full = staged_arrivals(spark, sf_small, check_ids=True).where("year = 2016 AND month = 7")
    part = load_arrivals_month_slice(spark, sf_small)
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, part.collect()), key=repr)


def test_forced_clashes_leave_unique_ids_in_staging_and_lake(spark, sf_small, scratch, monkeypatch):
    """Every row gets the same first id, so all of them have to be re-keyed."""
    monkeypatch.setattr(ids, "row_key", lambda *columns: F.lit(42).cast("long"))
    staged = staged_arrivals(spark, sf_small, check_ids=True)
    assert repeated_ids(staged, "immigrant_id").isEmpty()
    stage_to_lake(Inputs.from_folder(spark, sf_small), Lake(scratch))
    for dataset, id_col in (("staging_immigrations", "immigrant_id"), ("staging_cities", "city_id")):
        written = spark.read.parquet(f"{scratch}/{dataset}")
        assert repeated_ids(written, id_col).isEmpty() and not written.isEmpty()


def test_arrivals_without_clashes_are_staged_without_a_copy(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr("portolan.plans.arrivals.ensure_unique_ids", lambda *_: pytest.fail("no id clashes"))
    stage_to_lake(Inputs.from_folder(spark, sf_small), Lake(scratch))
    written = spark.read.parquet(f"{scratch}/staging_immigrations")
    assert written.count() == distinct_arrivals(read_arrivals(spark, sf_small)).count()


def test_repeated_rows_are_refused(spark, sf_small):
    rows = distinct_arrivals(read_arrivals(spark, sf_small)).orderBy(*ARRIVAL_COLUMNS).limit(3)
    with pytest.raises(ids.DuplicateIdError):
        ids.with_unique_row_ids(rows.unionByName(rows), ARRIVAL_COLUMNS, "immigrant_id")



def test_row_keys_tell_null_positions_apart(spark):
    from itertools import product

    from portolan.functions.keys import row_fingerprint, row_key

    values = [None, 0, 1]
    rows = list(product(values, values, values))
    frame = spark.createDataFrame(rows, "a int, b int, c int")
    keyed = frame.select(row_key("a", "b", "c").alias("k"), *row_fingerprint("a", "b", "c")).collect()
    assert len({r["k"] for r in keyed}) == len(rows)
    assert len({(r["_fp_a"], r["_fp_b"]) for r in keyed}) == len(rows)
