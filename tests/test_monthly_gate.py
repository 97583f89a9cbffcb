"""The gate on shifted months against a plain version."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from portolan.plans.monthly_gate import ATTRIBUTES, load_accepted_months
from portolan.plans.staging import staged_arrivals
from portolan.plans.warehouse import new_warehouse


def plain_report(rows) -> dict[tuple, tuple]:
    months = sorted({(r["year"], r["month"]) for r in rows})
    accepted, known, report = [], {name: [] for name in ATTRIBUTES}, {}
    for month in months:
        own, others = [r for r in rows if (r["year"], r["month"]) == month], [r for r in rows if (r["year"], r["month"]) in accepted]
        distance, ok = {}, True
        for name in ATTRIBUTES:
            a, b = Counter(r[name] for r in own), Counter(r[name] for r in others)
            distance[name] = sum(abs(a[v] / len(own) - b[v] / len(others)) for v in a | b) / 2 if others else None
            limit = 2 * max(known[name]) if len(known[name]) >= 3 else None
            passed = limit is None or distance[name] <= limit
            ok &= passed
            report[(*month, name)] = (distance[name], limit, passed)
        if ok:
            accepted.append(month)
            for name in ATTRIBUTES:
                known[name] += [distance[name]] if others else []
    return report


def test_a_shifted_month_is_held_back(spark, sf_small, scratch):
    shifted = (F.col("year") == 2017) & (F.col("month") == 3) & (F.col("gender") == "M")
    staging = staged_arrivals(spark, sf_small).withColumn("gender", F.when(shifted, "F").otherwise(F.col("gender")))
    warehouse, _ = new_warehouse(spark)
    report = {(r["year"], r["month"], r["attribute"]): tuple(r)[3:] for r in load_accepted_months(staging, warehouse, scratch).collect()}
    rows = staging.collect()
    want = plain_report(rows)
    assert report.keys() == want.keys()
    for key, (distance, limit, passed) in want.items():
        assert report[key] == (pytest.approx(distance), pytest.approx(limit), passed)
    assert not report[(2017, 3, "gender")][2]
    loaded, held = warehouse.table("staging_immigrations"), spark.read.parquet(scratch)
    assert loaded.where("year = 2017 and month = 3").isEmpty() and not held.where("year = 2017 and month = 3").isEmpty()
    assert loaded.count() + held.count() == len(rows)
