"""Arrivals expected per state over the next months.

The level of a coming month is the same month a year earlier, scaled by how the latest months
grew over theirs. Each state gets its share of that level. Its share of the season a year earlier
counts for more the more arrivals that season had; where they are few, the state's share of the
latest year decides. All of this runs on counts per state and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.ids import materialize

AHEAD = 3
"""Months forecast at a time."""

SEASON_TRUST = 100_000
"""Arrivals of a season at which its shares count as much as those of the whole year."""


def _level(totals: dict[int, int], known: int, target: int) -> float:
    """Expected arrivals of all states in month ``target``, from the months up to ``known``."""
    pairs = [(totals.get(m, 0), totals[m - 12]) for m in range(known - 11, known + 1) if totals.get(m - 12)]
    if target - 12 in totals and pairs:
        return totals[target - 12] * sum(now for now, _ in pairs) / sum(before for _, before in pairs)
    return sum(totals.get(m, 0) for m in range(known - AHEAD + 1, known + 1)) / AHEAD


def _between(first: int, last: int) -> Column:
    return F.coalesce(F.sum(F.when(F.col("m").between(first, last), F.col("n"))), F.lit(0))


def forecast_by_state(staging: DataFrame) -> DataFrame:
    """Forecasts for the three latest months ('test') and the three after them ('outlook').

    A test forecast uses no record of the months it is tested on. States without arrivals in the
    months learned from have no row, and ``actual`` is NULL in the outlook.
    """
    dated = staging.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    month = F.col("year").cast("bigint") * 12 + F.col("month") - 1
    counts = materialize(dated.groupBy("state_address", month.alias("m")).agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg(F.max("m")).first()[0] or 0
    recent = counts.where(F.col("m") > latest - 3 * 12).groupBy("m").agg(F.sum("n").alias("n"))
    totals = {r["m"]: r["n"] for r in recent.collect()}

    forecasts = []
    for part, known in (("test", latest - AHEAD), ("outlook", latest)):
        year_total = sum(totals.get(m, 0) for m in range(known - 11, known + 1))
        for target in range(known + 1, known + AHEAD + 1):
            season = (target - 13, min(target - 11, known))
            season_total = sum(totals.get(m, 0) for m in range(season[0], season[1] + 1))
            year_share = _between(known - 11, known) / F.lit(float(max(year_total, 1)))
            share = (_between(*season) + SEASON_TRUST * year_share) / F.lit(float(season_total + SEASON_TRUST))
            forecasts.append(F.struct(
                F.lit(part).alias("part"), F.lit(target // 12).cast("int").alias("year"), F.lit(target % 12 + 1).cast("int").alias("month"),
                (_between(target, target) if part == "test" else F.lit(None)).cast("bigint").alias("actual"),
                (share * F.lit(float(_level(totals, known, target)))).alias("forecast"),
                (F.min("m") <= known).alias("learned"),
            ))
    rows = counts.groupBy("state_address").agg(F.array(*forecasts).alias("f")).select("state_address", F.inline("f"))
    return rows.where("learned").select("part", "state_address", "year", "month", "actual", "forecast")
