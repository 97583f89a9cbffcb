"""Load staged arrivals month by month, and hold back months whose make-up has shifted.

A month is compared with all earlier accepted months together, attribute by attribute. How far an
ordinary month may differ is learned from those months, so no limits need to be set by hand.
Only value counts per month are compared, and the driver sees one distance per attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan import schemas as S
from portolan.operators.ids import materialize
from portolan.sources.files import write_parquet
from portolan.sources.tables import Warehouse
from portolan.sources.workspace import passing_data

ATTRIBUTES = ("gender", "visa_type", "transport_mode", "resident_country", "state_address")
TOLERANCE = 2.0
"""A month may be so many times as far away as the farthest accepted one."""
LEARNED_FROM = 3
"""Accepted months with a distance that are needed before a month can fail."""
REPORT = "year int, month int, attribute string, distance double, max_distance double, passed boolean"


def value_counts(staging: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """``(_month, attribute, value, n)``, with months counted from year 0."""
    month = (F.col("year") * 12 + F.col("month") - 1).alias("_month")
    return staging.select(month, *attributes).unpivot("_month", list(attributes), "attribute", "value").groupBy("_month", "attribute", "value").agg(F.count("*").alias("n"))


def distances(counts: DataFrame, month: int, accepted: Sequence[int]) -> dict[str, float]:
    """Per attribute, the part of the month's rows that would need another value to match the accepted months."""
    own, others = (F.sum(F.when(which, F.col("n")).otherwise(0)) for which in (F.col("_month") == month, F.col("_month").isin(list(accepted))))
    sides = counts.groupBy("attribute", "value").agg(own.alias("own"), others.alias("others"))
    totals = sides.groupBy("attribute").agg(F.sum("own").alias("all_own"), F.sum("others").alias("all_others"))
    gap = F.abs(F.col("own") / F.col("all_own") - F.col("others") / F.col("all_others"))
    return {r["attribute"]: r["distance"] for r in sides.join(totals, "attribute").groupBy("attribute").agg((F.sum(gap) / 2).alias("distance")).collect()}


def load_accepted_months(staging: DataFrame, warehouse: Warehouse, held_back: str, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Fill staging_immigrations with the accepted months and the folder ``held_back`` with the others.

    Returns year, month, attribute, distance, max_distance and passed for every month and
    attribute, oldest month first. A month is accepted if all its attributes pass. Rows without
    a year and a month from 1 to 12 are not loaded.
    """
    report, accepted, known = [], [], {name: [] for name in attributes}
    with passing_data(warehouse.spark):
        rows = materialize(staging.where(F.col("year").isNotNull() & F.col("month").between(1, 12)))
        counts = materialize(value_counts(rows, attributes))
        for month in sorted(r["_month"] for r in counts.select("_month").distinct().collect()):
            found = distances(counts, month, accepted) if accepted else {}
            limits = {name: TOLERANCE * max(own) if len(own) >= LEARNED_FROM else None for name, own in known.items()}
            passed = {name: not (name in found and limits[name] is not None and found[name] > limits[name]) for name in attributes}
            report += [(month // 12, month % 12 + 1, name, found.get(name), limits[name], passed[name]) for name in attributes]
            if all(passed.values()):
                accepted.append(month)
                for name, distance in found.items():
                    known[name].append(distance)
        is_accepted = (F.col("year") * 12 + F.col("month") - 1).isin(accepted)
        warehouse.recreate(S.STAGING_IMMIGRATIONS)
        warehouse.append(S.STAGING_IMMIGRATIONS.name, rows.where(is_accepted))
        write_parquet(rows.where(~is_accepted), held_back)
    return warehouse.spark.createDataFrame(report, REPORT)
