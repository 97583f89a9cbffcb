"""Properties of whole results, and the staging rules against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from portolan.plans import reports
from portolan.plans.arrivals import stage_arrivals
from portolan.schemas import RAW_ARRIVAL_SCHEMA
from tests import builders as B


@pytest.mark.parametrize("job", [reports.arrival_share_by_state, reports.arrivals_by_visa_and_mode])
def test_shares_total_one_hundred(spark, sf_small, job):
    total = job(spark, sf_small).agg(F.sum("pct")).first()[0]
    assert total == pytest.approx(100.0)


def test_gender_counts_never_exceed_travellers(spark, sf_small):
    counts = {r["gender"]: r["n"] for r in reports.count_by_gender(spark, sf_small).collect()}
    influx = reports.monthly_influx(spark, sf_small).agg(F.sum("n")).first()[0]
    assert set(counts) <= {"M", "F"} and sum(counts.values()) <= influx


# ---- brute-force model of the staging rules -------------------------------------------------

NP = "not provided"
LABELS = {
    "visa": dict(B.VISA),
    "mode": dict(B.MODE),
    "state": {k.lower(): v.rstrip(" ") for k, v in B.STATE},
    "country": dict(B.COUNTRY),
}


def _int(x):
    if x is None or math.isnan(x) or not (-(2**31) <= math.trunc(x) < 2**31):
        return None
    return math.trunc(x)


def _date(x):
    if x is None or math.isnan(x) or not (-100000 <= x <= 100000):
        return None
    return dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(x))


def _model(rows):
    """Staging rows (without ids) for raw rows, following the rules one by one."""
    seen = set()
    out = []
    for r in rows:
        key = (
            _int(r["i94yr"]), _int(r["i94mon"]), _int(r["i94res"]),
            "nan" if r["arrdate"] is not None and math.isnan(r["arrdate"]) else r["arrdate"],
            r["i94addr"] if r["i94addr"] is not None else NP,
            "nan" if r["depdate"] is not None and math.isnan(r["depdate"]) else r["depdate"],
            _int(r["i94bir"]), _int(r["i94visa"]), _int(r["biryear"]),
            r["gender"] if r["gender"] is not None else NP,
            r["airline"] if r["airline"] is not None else NP,
            _int(r["i94mode"]),
        )
        if key in seen:
            continue
        seen.add(key)
        year, month, res, _, address, _, age, visa, birth, gender, airline, mode = key
        mode_text = "4" if mode is None else str(mode)
        if res is None:
            country = NP
        else:
            country = LABELS["country"].get(str(res), f"invalid code {res}")
        visa_type = NP if visa is None else LABELS["visa"][str(visa)]
        if address == NP:
            state = NP
        else:
            state = LABELS["state"].get(address.lower(), f"invalid code {address}")
        transport = NP if mode_text == "4" else LABELS["mode"].get(mode_text, f"invalid code {mode_text}")
        out.append((year, month, res, _date(r["arrdate"]), address, _date(r["depdate"]), age, visa, birth,
                    gender, airline, mode_text, country, visa_type, state, transport))
    return out


def _random_rows(n, seed):
    """Made-up raw rows for the test, dense in odd values: NULL, NaN, fractions, stray codes."""
    rnd = random.Random(seed)

    def num(choices):
        return rnd.choice(choices)

    rows = []
    for i in range(n):
        row = dict(B.BASE, cicid=float(i), admnum=float(10_000 + i))
        row.update(
            i94yr=num([2016.0, 2017.0, 2016.5]),
            i94mon=num([1.0, 2.0, 12.0, 7.9]),
            i94res=num([111.0, 135.0, 0.0, 1.0, 996.0, None, float("nan"), 209.4, 3e10]),
            arrdate=num([20545.0, 20545.9, -0.5, 0.0, None, float("nan"), 100000.5, 20513.0]),
            i94addr=num(["NY", "ny", "NY ", "", "99", "Zz", None, "CA", "not provided"]),
            depdate=num([20550.0, 20540.25, None, float("nan")]),
            i94bir=num([30.0, 12.7, -1.0, None, 111.0]),
            i94visa=num([1.0, 2.0, 3.0, None, 2.9]),
            biryear=num([1986.0, None, float("nan"), 1900.0]),
            gender=num(["M", "F", "m", "F ", "X", None, "", NP]),
            airline=num(["AA", "A" * 300, None, ""]),
            i94mode=num([1.0, 2.0, 3.0, 4.0, 9.0, None, float("nan"), 1.5]),
        )
        rows.append(row)
    # Exact repeats and near repeats.
    rows += [dict(rows[i]) for i in range(0, n, 7)]
    return rows


def test_staging_matches_the_rule_model(spark):
    rows = _random_rows(400, seed=5)
    raw = spark.createDataFrame([tuple(r[f.name] for f in RAW_ARRIVAL_SCHEMA.fields) for r in rows], RAW_ARRIVAL_SCHEMA)
    staged = stage_arrivals(raw, B.lookups(spark), check_ids=True)
    got = staged.collect()
    assert len({r["immigrant_id"] for r in got}) == len(got)
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted(_model(rows), key=repr)
