"""Month-by-month updates of an existing warehouse, without redoing the earlier months."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators import star
from portolan.operators.decoding import Lookups
from portolan.operators.ids import avoid_ids, materialize
from portolan.plans.arrivals import ID_COLUMN, stage_arrivals
from portolan.plans.staging import month_slice
from portolan.plans.warehouse import checked_star
from portolan.sources.files import load_parquet_into
from portolan.sources.tables import Warehouse
from portolan.sources.workspace import passing_data


def _append_new(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Append the rows whose id ``table`` does not hold; only its id column is read."""
    present = warehouse.table(table).select(ID_COLUMN).join(rows.select(ID_COLUMN), ID_COLUMN, "left_semi")
    warehouse.append(table, rows.join(present, ID_COLUMN, "left_anti").select(rows.columns))


def add_month(warehouse: Warehouse, raw: DataFrame, year: int, month: int, lookups: Lookups) -> DataFrame:
    """Clean one capture month of ``raw`` and add it to staging and star; returns the checked star counts.

    Stored rows stay as they are and keep their ids. Every table takes only rows it lacks, so the same
    month can be added again, also after a stop halfway.
    """
    with passing_data(warehouse.spark):
        stored = warehouse.table("staging_immigrations")
        others = stored.where(~F.coalesce((F.col("year") == year) & (F.col("month") == month), F.lit(False)))
        staged = materialize(stage_arrivals(month_slice(raw, year, month), lookups))
        rows = materialize(avoid_ids(staged, others, ID_COLUMN))
        keyed = {
            "staging_immigrations": rows,
            "immigrants_facts": star.fact_immigrants(rows),
            "immigrants": star.dim_immigrants(rows),
            "travel_info": star.dim_travel_info(rows),
        }
        for table, frame in keyed.items():
            _append_new(warehouse, table, frame)
        for table, pairs in (("visa_types", star.dim_visa_types(rows)), ("transport_modes", star.dim_transport_modes(rows))):
            warehouse.append(table, pairs.subtract(warehouse.table(table)))
    return checked_star(warehouse)


def backfill(warehouse: Warehouse, table: str, template: str, runs: Iterable[Mapping[str, object]]) -> DataFrame:
    """Append, run by run, the one dataset that ``template`` names for each run's parameters."""
    for params in runs:
        load_parquet_into(warehouse, table, template, params)
    return warehouse.table(table)
