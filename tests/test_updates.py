"""Updating, rolling back and refreshing a warehouse from delivered files."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from portolan import schemas as S
from portolan.operators.ids import avoid_ids
from portolan.plans import warehouse as W
from portolan.plans.reports import forecast_arrivals_by_state
from portolan.plans.snapshots import back_up, roll_back
from portolan.plans.staging import latest_month, lookups_for, staged_arrivals, without_month
from portolan.plans.updates import add_month, backfill
from portolan.sources.files import write_delimited, write_parquet
from portolan.sources.inputs import read_city_text
from portolan.sources.tables import LoadError
from tests import builders as B


def content(warehouse, ids: bool = True) -> dict[str, Counter]:
    """Rows of every warehouse table; without ids, to compare different builds."""
    out = {}
    for layout in S.ALL_TABLES:
        columns = [c for c in layout.names if ids or c not in ("immigrant_id", "city_id")]
        out[layout.name] = Counter(map(tuple, warehouse.table(layout.name).select(columns).collect()))
    return out


def test_new_month_and_roll_back(spark, sf_small, scratch):
    inputs = W.Inputs.from_folder(spark, sf_small)
    year, month = latest_month(inputs.arrivals)
    assert (year, month) == (2017, 12)
    warehouse, lake = W.new_warehouse(spark)
    W.refresh(replace(inputs, arrivals=without_month(inputs.arrivals, year, month)), warehouse, lake)
    before = content(warehouse)
    back_up(warehouse, scratch, "before")

    whole, whole_lake = W.new_warehouse(spark)
    W.refresh(inputs, whole, whole_lake)
    for _ in range(2):
        add_month(warehouse, inputs.arrivals, year, month, lookups_for(spark, sf_small))
        assert content(warehouse, ids=False) == content(whole, ids=False)
        after = content(warehouse)
        assert all(not before[t] - after[t] for t in before)
    assert warehouse.table("immigrants").select("immigrant_id").distinct().count() == warehouse.table("immigrants").count()

    for _ in range(2):
        roll_back(warehouse, scratch, "before")
        assert content(warehouse) == before


def test_ids_in_use_are_avoided(spark):
    earlier = spark.createDataFrame([(1,), (2,)], "id bigint")
    rows = spark.createDataFrame([(2, "a"), (3, "b")], "id bigint, v string")
    got = {r["v"]: r["id"] for r in avoid_ids(rows, earlier, "id").collect()}
    assert got["b"] == 3 and got["a"] not in (1, 2, 3)


# Made-up text that is easily changed on its way through a delimited file.
ODD_TEXT = [" Lead and trail ", "semi;colon", 'say "so"', '"', "two\nlines", "back\\slash", "", None, "007", "1e5", "Zoë", "cr\rhere", "NULL", "#x"]


def test_refresh_from_delivered_files(spark, scratch):
    cities = B.cities(spark, *[(t, "Ohio", 30.5, 1, 2, 3, None, 5, 2.5, "OH", t, 7) for t in ODD_TEXT])
    headings = dict(zip(cities.columns, [k for k in S.CITY_RENAMES if k[0].isupper()]))
    delivered = cities.select(*reversed(cities.columns)).withColumnsRenamed(headings)
    write_delimited(delivered, f"{scratch}/cities", sep=";")
    assert Counter(r["City"] for r in read_city_text(spark, f"{scratch}/cities").collect()) == Counter(ODD_TEXT)

    arrivals = B.arrivals(spark, {}, {"i94addr": None}, {"i94bir": 40.0}, {"i94bir": 40.0})
    for i, condition in enumerate(("cicid < 3", "cicid >= 3")):
        arrivals.where(condition).write.parquet(f"{scratch}/arrivals-{i}")
    codes = B.dictionaries(spark)
    for name, frame in codes.named().items():
        write_parquet(frame, f"{scratch}/codes/{name}.parquet")
    from_files, plain = W.new_warehouse(spark), W.new_warehouse(spark)
    W.refresh(W.Inputs.from_source_files(spark, f"{scratch}/arrivals-*", f"{scratch}/cities", f"{scratch}/codes"), *from_files)
    W.refresh(W.Inputs(arrivals, cities, codes), *plain)
    assert content(from_files[0]) == content(plain[0])


def test_backfill_loads_each_month_once(spark, sf_small, scratch):
    staged = staged_arrivals(spark, sf_small, check_ids=True)
    runs = [{"year": 2016, "month": m} for m in (1, 2)]
    for run in runs:
        write_parquet(staged.where(F.expr("year = {year} AND month = {month}".format(**run))), f"{scratch}/{run['year']}-{run['month']}")
    warehouse, _ = W.new_warehouse(spark)
    warehouse.recreate(S.STAGING_IMMIGRATIONS)
    loaded = backfill(warehouse, "staging_immigrations", scratch + "/{year}-{month}", runs)
    assert Counter(map(tuple, loaded.collect())) == Counter(map(tuple, staged.where("year = 2016 AND month <= 2").collect()))
    with pytest.raises(LoadError, match="day"):
        backfill(warehouse, "staging_immigrations", scratch + "/{year}-{month}-{day}", runs)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_last_year(spark, data_root, folder):
    rows = forecast_arrivals_by_state(spark, f"{data_root}/{folder}").collect()
    staged = staged_arrivals(spark, f"{data_root}/{folder}")
    n = {tuple(r)[:3]: r["count"] for r in staged.groupBy("state_address", "year", "month").count().collect()}
    tested = [r for r in rows if r["part"] == "test"]
    assert all(r["forecast"] >= 0 for r in rows)
    assert all(r["actual"] == n.get((r["state_address"], r["year"], r["month"]), 0) for r in tested)
    error = sum(abs(r["forecast"] - r["actual"]) for r in tested)
    naive = sum(abs(n.get((r["state_address"], r["year"] - 1, r["month"]), 0) - r["actual"]) for r in tested)
    assert error <= naive, (error, naive)
