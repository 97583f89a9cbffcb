"""Totals for spans of months against exact counts over all arrivals."""

from __future__ import annotations

from pyspark.sql import functions as F

from portolan.plans import spans
from portolan.plans.staging import staged_arrivals
from tests.oracle import connect

KEY = ["from_month", "to_month", "state_address"]


def by_key(rows) -> dict[tuple, tuple]:
    return {tuple(row)[:3]: tuple(row)[3:] for row in rows}


def test_every_span_equals_direct_counts(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        got = by_key(spans.arrivals_over_any_span(spark, folder).collect())
        want = by_key(connect(folder).sql(spans.ARRIVALS_OVER_ANY_SPAN_SQL).fetchall())
        assert got.keys() == want.keys() and all(got[key][:3] == want[key][:3] for key in want)
        assert sum(abs(got[key][3] - want[key][3]) <= 0.05 * want[key][3] for key in want) >= 0.95 * len(want)


def test_a_new_month_is_added_without_the_earlier_ones(spark, sf_small, scratch):
    staged = staged_arrivals(spark, sf_small)
    last = (F.col("year") == 2017) & (F.col("month") == 12)
    spans.store_month_totals(staged.where(~last), f"{scratch}/a")
    earlier = spans.read_month_totals(spark, f"{scratch}/a").inputFiles()
    spans.store_month_totals(staged.where(last), f"{scratch}/a")
    spans.store_month_totals(staged, f"{scratch}/b")
    totals = [spans.read_month_totals(spark, f"{scratch}/{name}") for name in "ab"]
    assert set(earlier) < set(totals[0].inputFiles())
    a, b = (by_key(spans.span_totals(t, spans.all_spans(t)).collect()) for t in totals)
    assert a == b
