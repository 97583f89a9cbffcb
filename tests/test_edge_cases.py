"""Per-field decoding and cleaning rules on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from portolan.operators.decoding import DictionaryError, UnknownCodeError, validate_dictionaries
from portolan.plans.arrivals import distinct_arrivals, stage_arrivals
from portolan.plans.cities import stage_cities
from tests import builders as B

NAN = float("nan")


def _stage_one(spark, change):
    rows = stage_arrivals(B.arrivals(spark, change), B.lookups(spark), check_ids=False).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "change,column,expected",
    [
        ({"i94res": 111.0}, "resident_country", "FRANCE"),
        ({"i94res": 0.0}, "resident_country", "INVALID: STATELESS"),
        ({"i94res": 1.0}, "resident_country", "invalid code 1"),
        ({"i94res": None}, "resident_country", "not provided"),
        ({"i94res": NAN}, "resident_country", "not provided"),
        ({"i94visa": 2.0}, "visa_type", "PLEASURE"),
        ({"i94visa": None}, "visa_type", "not provided"),
        ({"i94addr": "ny"}, "state_address", "NEW YORK"),
        ({"i94addr": "99"}, "state_address", "All Other Codes"),
        ({"i94addr": "Zz"}, "state_address", "invalid code Zz"),
        ({"i94addr": "NY "}, "state_address", "invalid code NY "),
        ({"i94addr": ""}, "state_address", "invalid code "),
        ({"i94addr": None}, "state_address", "not provided"),
        ({"i94mode": 1.0}, "transport_mode", "AIR"),
        ({"i94mode": 9.0}, "transport_mode", "invalid code 9"),
        ({"i94mode": 4.0}, "transport_mode", "not provided"),
        ({"i94mode": None}, "transport_mode", "not provided"),
        ({"i94mode": None}, "mode", "4"),
        ({"i94mode": 2.7}, "mode", "2"),
        ({"arrdate": 0.0}, "arrival_date", dt.date(1960, 1, 1)),
        ({"arrdate": 20513.0}, "arrival_date", dt.date(2016, 2, 29)),
        ({"arrdate": 20545.9}, "arrival_date", dt.date(2016, 4, 1)),
        ({"arrdate": -0.5}, "arrival_date", dt.date(1959, 12, 31)),
        ({"arrdate": None}, "arrival_date", None),
        ({"arrdate": NAN}, "arrival_date", None),
        ({"arrdate": 100000.5}, "arrival_date", None),
        ({"i94bir": 12.7}, "age", 12),
        ({"i94bir": -12.7}, "age", -12),
        ({"i94bir": 1e20}, "age", None),
        ({"gender": None}, "gender", "not provided"),
        ({"gender": ""}, "gender", ""),
        ({"airline": None}, "airline", "not provided"),
    ],
)
def test_field_rules(spark, change, column, expected):
    assert _stage_one(spark, change)[column] == expected


def test_address_is_never_changed(spark):
    row = _stage_one(spark, {"i94addr": "ny"})
    assert row["address"] == "ny" and row["state_address"] == "NEW YORK"


def test_label_trailing_blanks_are_removed(spark):
    assert _stage_one(spark, {"i94addr": "NY"})["state_address"] == "NEW YORK"


def test_rows_differing_in_dropped_columns_merge(spark):
    raw = B.arrivals(spark, {"i94port": "NYC"}, {"i94port": "LAX", "visatype": "WT"})
    assert distinct_arrivals(raw).count() == 1


def test_null_gender_merges_with_not_provided(spark):
    raw = B.arrivals(spark, {"gender": None}, {"gender": "not provided"})
    assert distinct_arrivals(raw).count() == 1


def test_null_mode_and_mode_four_stay_apart_with_different_ids(spark):
    raw = B.arrivals(spark, {"i94mode": None}, {"i94mode": 4.0})
    rows = stage_arrivals(raw, B.lookups(spark)).collect()
    assert len(rows) == 2
    assert {r["mode"] for r in rows} == {"4"}
    assert len({r["immigrant_id"] for r in rows}) == 2


def test_day_numbers_compare_raw(spark):
    raw = B.arrivals(spark, {"arrdate": 20545.0}, {"arrdate": 20545.9}, {"arrdate": NAN}, {"arrdate": NAN})
    rows = stage_arrivals(raw, B.lookups(spark)).collect()
    assert len(rows) == 3
    assert len({r["immigrant_id"] for r in rows}) == 3


def test_unknown_visa_code_fails_naming_it(spark):
    raw = B.arrivals(spark, {}, {"i94visa": 7.0})
    with pytest.raises(UnknownCodeError, match="visa code absent from visa_codes: 7"):
        stage_arrivals(raw, B.lookups(spark)).collect()


def test_unknown_visa_code_fails_reports_that_read_no_visa_label(spark):
    raw = B.arrivals(spark, {}, {"i94visa": 7.0})
    with pytest.raises(UnknownCodeError, match="visa code absent from visa_codes: 7"):
        stage_arrivals(raw, B.lookups(spark), check_ids=False).groupBy("gender").count().collect()


def test_visa_report_fails_naming_unknown_codes(spark, sf_small):
    from portolan.operators.decoding import require_known_visa_codes

    raw = B.arrivals(spark, {"i94visa": 7.0}, {"i94visa": 9.0})
    codes = raw.select(F.col("i94visa").cast("int").alias("visa_code"))
    with pytest.raises(UnknownCodeError, match="7, 9"):
        require_known_visa_codes(codes, B.lookups(spark))


def test_dictionary_keys_repeated_after_lower_casing_fail(spark):
    dicts = B.dictionaries(spark, state=B.STATE + [("ny", "ANOTHER NEW YORK")])
    with pytest.raises(DictionaryError, match="state_codes"):
        validate_dictionaries(dicts)


def test_dictionary_with_empty_label_fails(spark):
    dicts = B.dictionaries(spark, mode=B.MODE + [("9", "")])
    with pytest.raises(DictionaryError, match="mode_codes"):
        validate_dictionaries(dicts)


def test_city_with_two_race_rows_keeps_two_rows_and_ids(spark):
    base = ("Alpha", "Mimi", 30.5, 100, 110, 210, 5, 20, 2.5, "MI")
    raw = B.cities(spark, base + ("Group A", 10), base + ("Group A", 11), base + ("Group B", 12),
                   (None, None, None, None, None, 5, None, None, None, None, None, 1))
    rows = stage_cities(raw).collect()
    assert len(rows) == 3
    assert len({r["city_id"] for r in rows}) == 3
    filled = [r for r in rows if r["total_population"] == 5][0]
    assert (filled["city"], filled["state"], filled["state_code"], filled["race"]) == ("not provided",) * 4
    assert filled["median_age"] is None


def test_city_text_keeps_case_blanks_and_accents(spark):
    raw = B.cities(spark, ("Héights ", "mimi", 30.5, 1, 1, 2, 1, 1, 2.0, "MI", "Group A", 1))
    row = stage_cities(raw).collect()[0]
    assert (row["city"], row["state"]) == ("Héights ", "mimi")
    assert row["median_age"] == pytest.approx(30.5)


def test_staging_columns_and_types(spark):
    staged = stage_arrivals(B.arrivals(spark, {}), B.lookups(spark))
    assert [(f.name, f.dataType.simpleString()) for f in staged.schema.fields] == [
        ("year", "int"), ("month", "int"), ("resident_country_code", "int"), ("arrival_date", "date"),
        ("address", "string"), ("departure_date", "date"), ("age", "int"), ("visa_code", "int"),
        ("birth_year", "int"), ("gender", "string"), ("airline", "string"), ("mode", "string"),
        ("resident_country", "string"), ("visa_type", "string"), ("state_address", "string"),
        ("transport_mode", "string"), ("immigrant_id", "bigint"),
    ]


def test_numeric_nulls_stay_null_after_fill(spark):
    row = _stage_one(spark, {"i94bir": None, "biryear": NAN})
    assert row["age"] is None and row["birth_year"] is None


def test_month_slice_reads_only_that_month(spark):
    raw = B.arrivals(spark, {"i94mon": 7.0}, {"i94mon": 8.0}, {"i94yr": 2017.0, "i94mon": 7.0})
    wanted = raw.where((F.col("i94yr") >= 2016) & (F.col("i94yr") < 2017) & (F.col("i94mon") >= 7) & (F.col("i94mon") < 8))
    assert stage_arrivals(wanted, B.lookups(spark)).count() == 1
