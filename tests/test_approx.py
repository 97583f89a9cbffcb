"""Sketch-based reports against exact brute-force answers over the same rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from portolan.operators import reports as R
from portolan.plans.staging import staged_arrivals


def _within_rank(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(slack * n, 1)


def test_age_quantiles_are_within_rank_error(spark, sf_mid):
    staging = staged_arrivals(spark, sf_mid)
    got = {r["visa_type"]: r for r in R.approx_age_quantiles_by_visa(staging).collect()}
    ages = defaultdict(list)
    for r in staging.where(F.col("age").isNotNull()).select("visa_type", "age").collect():
        ages[r[0]].append(r[1])
    assert set(got) == set(ages)
    for visa, values in ages.items():
        assert got[visa]["n"] == len(values)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            assert _within_rank(values, q, got[visa][name], 0.01), (visa, name)


def test_stay_quantiles_are_within_rank_error(spark, sf_mid):
    staging = staged_arrivals(spark, sf_mid)
    got = {r["resident_country"]: r for r in R.approx_stay_length_quantiles_by_country(staging).collect()}
    a, d = F.col("arrival_date"), F.col("departure_date")
    trips = staging.where(a.isNotNull() & d.isNotNull() & (d >= a)).select("resident_country", F.datediff(d, a))
    stays = defaultdict(list)
    for r in trips.collect():
        stays[r[0]].append(r[1])
    assert set(got) == set(stays)
    for country, values in stays.items():
        assert got[country]["trips"] == len(values)
        assert _within_rank(values, 0.5, got[country]["p50"], 0.01)
        assert _within_rank(values, 0.9, got[country]["p90"], 0.01)


def test_distinct_carriers_within_five_percent(spark, sf_mid):
    staging = staged_arrivals(spark, sf_mid)
    exact = staging.where(F.col("airline") != "not provided").groupBy("year", "month").agg(
        F.count_distinct("airline").alias("exact")
    )
    joined = R.approx_distinct_airlines_by_month(staging).join(exact, ["year", "month"])
    rows = joined.collect()
    assert len(rows) == exact.count()
    assert all(abs(r["carriers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_distinct_profiles_within_five_percent_nulls_equal(spark, sf_mid):
    staging = staged_arrivals(spark, sf_mid)
    cols = ["birth_year", "gender", "resident_country_code", "airline"]
    exact = staging.select("state_address", *cols).distinct().groupBy("state_address").agg(
        F.count(F.lit(1)).alias("exact")
    )
    rows_per_state = staging.groupBy("state_address").count()
    got = R.approx_distinct_travellers_by_state(staging).join(exact, "state_address").join(rows_per_state, "state_address")
    rows = got.collect()
    assert len(rows) == exact.count()
    assert all(abs(r["profiles"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert all(r["rows"] == r["count"] for r in rows)
