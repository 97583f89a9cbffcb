"""Warehouse refresh: repeatable, referentially whole, and failing loudly on bad data."""

from __future__ import annotations

import pytest

from portolan import schemas as S
from portolan.operators.quality import QualityCheckError
from portolan.plans import warehouse as W
from portolan.sources.files import load_delimited_into, write_delimited
from portolan.sources.tables import LoadError


@pytest.fixture(scope="module")
def refreshed(spark, sf_small):
    wh, lake = W.new_warehouse(spark, "test-warehouse")
    inputs = W.Inputs.from_folder(spark, sf_small)
    W.refresh(inputs, wh, lake)
    return wh, lake, inputs


def _content(wh, table):
    return sorted(map(tuple, wh.table(table).collect()), key=repr)


def test_second_refresh_changes_nothing(refreshed):
    wh, lake, inputs = refreshed
    before = {t.name: _content(wh, t.name) for t in S.ALL_TABLES}
    W.refresh(inputs, wh, lake)
    after = {t.name: _content(wh, t.name) for t in S.ALL_TABLES}
    assert before == after


def test_flagship_counts_match_staging(refreshed):
    wh, _, _ = refreshed
    staged = wh.table("staging_immigrations")
    assert wh.table("immigrants").count() == staged.count() == wh.table("immigrants_facts").count()


def test_fact_keys_are_in_their_dimensions(refreshed):
    wh, _, _ = refreshed
    facts, visas, modes = wh.table("immigrants_facts"), wh.table("visa_types"), wh.table("transport_modes")
    assert facts.join(visas, facts.visa_code.eqNullSafe(visas.visa_code), "left_anti").count() == 0
    assert facts.join(modes, "mode", "left_anti").count() == 0
    assert facts.join(wh.table("immigrants"), "immigrant_id", "left_anti").count() == 0
    assert wh.table("us_geography").join(wh.table("us_cities"), "city_id", "left_anti").count() == 0


def test_layouts_match(refreshed):
    wh, _, _ = refreshed
    for layout in S.ALL_TABLES:
        assert wh.table(layout.name).columns == layout.names


def test_gate_fails_on_empty_table(spark, refreshed):
    wh, _, _ = refreshed
    wh.replace(S.US_STATES, spark.createDataFrame([], S.US_STATES.struct()))
    try:
        with pytest.raises(QualityCheckError, match="us_states"):
            W.quality_gate(wh)
    finally:
        W.build_dimension_tables(wh)


def test_gate_fails_on_null_in_required_column(spark, refreshed):
    wh, _, _ = refreshed
    row = wh.table("us_cities").first()
    broken = spark.createDataFrame([(row["city_id"], None, row["state_code"])], S.US_CITIES.struct())
    wh.replace(S.US_CITIES, broken)
    try:
        with pytest.raises(QualityCheckError, match="us_cities.city"):
            W.quality_gate(wh)
    finally:
        W.build_dimension_tables(wh)


def test_missing_table_fails(spark, sf_small):
    wh, _ = W.new_warehouse(spark, "test-missing")
    with pytest.raises(QualityCheckError, match="missing"):
        W.quality_gate(wh)


def test_load_with_wrong_column_count_fails(spark, refreshed):
    wh, lake, _ = refreshed
    with pytest.raises(LoadError):
        wh.append("staging_cities", spark.read.parquet(lake.path("staging_immigrations")))


def test_csv_load_fails_on_malformed_line(spark, refreshed, scratch):
    wh, _, _ = refreshed
    path = f"{scratch}/bad.csv"
    # Made-up text for the test: the second data line lacks a field.
    spark.createDataFrame([("state_code,state",), ("AA,Alpha",), ("BB",)], "value string").coalesce(1).write.text(path)
    wh.recreate(S.US_STATES)
    try:
        with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
            load_delimited_into(wh, "us_states", path, delimiter=",", ignore_headers=1)
    finally:
        W.build_dimension_tables(wh)


def test_csv_round_trip_skips_header(spark, refreshed, scratch):
    wh, _, _ = refreshed
    cities = wh.table("staging_cities")
    expected = sorted(map(tuple, cities.collect()), key=repr)
    path = f"{scratch}/cities"
    write_delimited(cities, path, sep=",", header=True)
    wh.recreate(S.STAGING_CITIES)
    load_delimited_into(wh, "staging_cities", path, delimiter=",", ignore_headers=1)
    assert sorted(map(tuple, wh.table("staging_cities").collect()), key=repr) == expected


def test_refresh_resumes_with_a_lost_catalog(spark, refreshed):
    from portolan.sources.tables import Warehouse
    from portolan.sources.workspace import new_name

    wh, lake, inputs = refreshed
    before = {t.name: _content(wh, t.name) for t in S.ALL_TABLES}
    fresh = Warehouse(spark, new_name("portolan"), wh.location)
    W.refresh(inputs, fresh, lake)
    assert {t.name: _content(fresh, t.name) for t in S.ALL_TABLES} == before


def test_staged_lake_ids_are_unique(spark, refreshed):
    _, lake, _ = refreshed
    for name, id_col in W.STAGING_IDS.items():
        frame = spark.read.parquet(lake.path(name))
        assert frame.select(id_col).distinct().count() == frame.count()


def test_unusable_staging_fails_before_the_star_is_touched(spark, refreshed):
    wh, lake, inputs = refreshed
    before = {t.name: _content(wh, t.name) for t in S.STAR_TABLES}
    empty = W.Inputs(inputs.arrivals.limit(0), inputs.cities, inputs.dictionaries)
    try:
        with pytest.raises(QualityCheckError, match="staging_immigrations is empty"):
            W.refresh(empty, wh, lake)
        assert {t.name: _content(wh, t.name) for t in S.STAR_TABLES} == before
    finally:
        W.refresh(inputs, wh, lake)


def test_reports_over_the_stored_warehouse_equal_the_raw_jobs(spark, sf_small, refreshed):
    from portolan.plans import reports

    wh, _, _ = refreshed
    stored = reports.over_warehouse(wh)
    for name, frame in stored.items():
        direct = getattr(reports, name)(spark, sf_small)
        assert frame.columns == direct.columns, name
        assert sorted(map(tuple, frame.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr), name
