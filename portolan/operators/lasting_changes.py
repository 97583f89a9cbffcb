"""Lasting changes in each state's share of all arrivals.

A state's monthly shares are split into runs of months with one level each. The best split has the
least squared distance from the levels, plus a price per run that grows with the state's ordinary
ups and downs, so that only changes that last are worth a new run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.ids import materialize

SHORTEST = 3
"""Months that a run has at least."""

PRICE = 3.0
"""Price of a run, as a multiple of ln(months) times the variance between neighbouring months."""


def _running(values: Column) -> Column:
    """Sums of the first 0, 1, 2, ... elements."""
    return F.aggregate(values, F.array(F.lit(0.0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def best_runs(months: int, sums: Column, squares: Column, variance: Column) -> Column:
    """The last month, counted from 1, of each run in the cheapest split of ``months`` months.

    The best split of the first j months follows from those of fewer months. Costs are in units
    of ``variance`` and equal if they agree to nine decimals; then fewer runs win, then earlier ends.
    """
    def split(best: Column, i: Column, j: Column) -> Column:
        total = sums[j] - sums[i]
        spread = (squares[j] - squares[i] - total * total / (j - i)) / variance
        return F.struct(
            F.round(best[i]["cost"] + spread + F.lit(PRICE) * F.log(F.lit(float(months))), 9).alias("cost"),
            (best[i]["runs"] + 1).alias("runs"), F.concat(best[i]["ends"], F.array(j)).alias("ends"),
        )

    def extend(best: Column, j: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), j - 1), lambda i: (i == 0) | i.between(SHORTEST, j - SHORTEST))
        return F.concat(best, F.array(F.array_min(F.transform(starts, lambda i: split(best, i, j)))))

    none = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("runs"), F.array().cast("array<int>").alias("ends")))
    return F.element_at(F.aggregate(F.sequence(F.lit(1), F.lit(months)), none, extend), -1)["ends"]


def lasting_share_changes(staging: DataFrame) -> DataFrame:
    """``(state_address, from_month, to_month, mean_pct)``: each state's runs of months with one level.

    Months are those with arrivals anywhere; a state without any in a month has a share of 0.
    Arrivals without a year and a month from 1 to 12 are left out. After the first count, the work
    is one row per state.
    """
    dated = staging.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    month = F.format_string("%04d-%02d", "year", "month")
    counts = materialize(dated.groupBy("state_address", "year", "month").agg(F.count(F.lit(1)).alias("n")))
    totals = [(r["m"], r["n"]) for r in counts.groupBy("year", "month", month.alias("m")).agg(F.sum("n").alias("n")).orderBy("year", "month").collect()]
    if not totals:
        return counts.select("state_address", month.alias("from_month"), month.alias("to_month"), F.lit(0.0).alias("mean_pct"))
    names, t = F.array(*[F.lit(m) for m, _ in totals]), len(totals)
    of_month = F.map_from_entries(F.collect_list(F.struct(month, "n")))
    states = counts.groupBy("state_address").agg(of_month.alias("n"))
    shares = F.array(*[F.lit(100.0) * F.coalesce(F.try_element_at("n", F.lit(m)), F.lit(0)) / F.lit(float(n)) for m, n in totals])
    x = materialize(states.select("state_address", shares.alias("x"))).withColumn("_from_first", F.transform("x", lambda v: v - F.col("x")[0]))
    steps = F.zip_with(F.slice("x", 2, t), F.slice("x", 1, t - 1), lambda b, a: (b - a) * (b - a)) if t > 1 else F.array(F.lit(0.0))
    variance = F.aggregate(steps, F.lit(0.0), lambda s, v: s + v) / (2.0 * max(t - 1, 1))
    levels = x.select(
        "state_address", "x", _running(F.col("_from_first")).alias("_sums"), _running(F.transform("_from_first", lambda v: v * v)).alias("_squares"),
        F.when(variance > 0, variance).otherwise(1.0).alias("_variance"),
    )
    ends = levels.select("state_address", "x", best_runs(t, F.col("_sums"), F.col("_squares"), F.col("_variance")).alias("ends"))
    starts = F.concat(F.array(F.lit(1)), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda e: e + 1))
    runs = ends.select("state_address", "x", F.inline(F.arrays_zip(starts.alias("first"), F.col("ends").alias("last"))))
    length = F.col("last") - F.col("first") + 1
    return runs.select(
        "state_address", names[F.col("first") - 1].alias("from_month"), names[F.col("last") - 1].alias("to_month"),
        (F.aggregate(F.slice("x", F.col("first"), length), F.lit(0.0), lambda s, v: s + v) / length).alias("mean_pct"),
    )
