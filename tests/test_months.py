"""Month-partitioned writes, and edge values of the monthly reports."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from portolan.operators import reports as R
from portolan.operators.decoding import UnknownCodeError, dictionary_report
from portolan.plans import reports
from portolan.plans.staging import staged_arrivals
from portolan.schemas import STAGING_IMMIGRATIONS
from portolan.sources.snapshots import read_months, replace_month, replace_months
from tests import builders as B


def test_files_follow_data_and_an_empty_month_loses_its_rows(spark, sf_small, scratch):
    staged = staged_arrivals(spark, sf_small).repartition(8)
    replace_months(staged, scratch)
    months = staged.select("year", "month").distinct().count()
    assert len(list(Path(scratch).rglob("*.parquet"))) == months
    replace_month(staged.where("false"), scratch, 2017, 3)
    left = read_months(spark, scratch, STAGING_IMMIGRATIONS.struct())
    assert left.where("year = 2017 and month = 3").isEmpty()
    assert left.count() == staged.where("not (year = 2017 and month = 3)").count()


def test_extreme_birth_year_does_not_overflow(spark):
    rows = spark.createDataFrame([("X", 2016, 30, -(2**31))], "resident_country string, year int, age int, birth_year int")
    assert R.age_birth_year_mismatch(rows).first()["mismatched"] == 1


def test_empty_dictionary_has_a_row(spark):
    assert dictionary_report(B.dictionaries(spark, visa=[])).where("dictionary = 'visa_codes'").first()["entries"] == 0


FILTERED = [
    "count_by_gender", "filter_known_genders", "age_band_by_gender", "stay_length_by_visa_type", "late_capture_records",
    "departure_before_arrival", "age_birth_year_mismatch", "approx_age_quantiles_by_visa", "approx_stay_length_quantiles_by_country",
    "approx_distinct_airlines_by_month", "top_airlines_by_state", "top_resident_countries_by_month", "duplicate_collapse_report",
    "stay_length_outliers",
]


@pytest.fixture(scope="module")
def folder_with_unknown_visa_code(spark, tmp_path_factory, data_root):
    """Tables whose only record with visa code 7 lacks what the reports look for; made up for the test."""
    root = tmp_path_factory.mktemp("tables")
    rare = {"i94visa": 7.0, "gender": "X", "arrdate": None, "depdate": None, "i94bir": None, "biryear": None, "airline": None, "i94res": None}
    B.arrivals(spark, {}, rare).write.parquet(f"{root}/arrival_records.parquet")
    for name in ("city_demographics", "visa_codes", "mode_codes", "state_codes", "country_codes"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", FILTERED)
def test_unknown_visa_code_fails_reports_that_filter_its_row(spark, folder_with_unknown_visa_code, name):
    with pytest.raises(UnknownCodeError, match="7"):
        getattr(reports, name)(spark, folder_with_unknown_visa_code).collect()


def test_unreadable_month_keeps_its_staged_rows(spark, folder_with_unknown_visa_code, tmp_path):
    for name in ("visa_codes", "mode_codes", "state_codes", "country_codes"):
        spark.read.parquet(f"{folder_with_unknown_visa_code}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    B.arrivals(spark, {"i94mon": float("nan")}, {"i94mon": float("nan")}).write.parquet(f"{tmp_path}/arrival_records.parquet")
    row = reports.duplicate_collapse_report(spark, str(tmp_path)).where(F.col("month").isNull()).first()
    assert (row["raw_rows"], row["staged_rows"]) == (2, 1)
