"""Rollback snapshots, month upserts and bulk appends of staging data.

Jobs taking ``(spark, data_dir)`` write under a fresh folder of the shared
work area and return what they read back, so each run proves its own round
trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas as S
from portolan.plans.arrivals import STAGED_ARRIVALS_SQL, stage_arrivals
from portolan.plans.cities import STAGED_CITIES_SQL
from portolan.plans.staging import lookups_for, month_slice, staged_arrivals, staged_cities
from portolan.plans.warehouse import Inputs, all_table_counts, new_warehouse, rebuild_star, stage_to_lake
from portolan.sources import snapshots as SN
from portolan.sources.files import load_parquet_into, write_parquet
from portolan.sources.inputs import read_arrivals
from portolan.sources.layouts import files_per_filter, write_for_filters
from portolan.sources.tables import Warehouse
from portolan.sources.workspace import new_run_folder, passing_data

SNAPSHOT_DATASETS = {"arrivals": S.STAGING_IMMIGRATIONS, "cities": S.STAGING_CITIES}


def snapshot_staging(staging_arrivals: DataFrame, staging_cities: DataFrame, root: str, month: str) -> None:
    """Store both staging datasets as the ``month`` snapshot, replacing only that month."""
    SN.write_snapshot(staging_arrivals, root, "arrivals", month)
    SN.write_snapshot(staging_cities, root, "cities", month)


def restore_arrivals(spark: SparkSession, root: str, month: str) -> DataFrame:
    """The arrivals snapshot of ``month``, exactly as written; other months are not read."""
    return SN.read_snapshot(spark, root, "arrivals", month, S.STAGING_IMMIGRATIONS.struct())


def back_up(warehouse: Warehouse, root: str, month: str) -> None:
    """Store the warehouse's staging tables as the ``month`` snapshot."""
    snapshot_staging(warehouse.table("staging_immigrations"), warehouse.table("staging_cities"), root, month)


def roll_back(warehouse: Warehouse, root: str, month: str) -> DataFrame:
    """Bring all ten tables back to the ``month`` snapshot, which stays as it is; returns their row counts.

    Star tables follow from staging alone, ids included, so the raw inputs are not needed.
    """
    for dataset, layout in SNAPSHOT_DATASETS.items():
        warehouse.replace(layout, SN.read_snapshot(warehouse.spark, root, dataset, month, layout.struct()))
    rebuild_star(warehouse)
    return all_table_counts(warehouse)


def _snapshots(spark: SparkSession, data_dir: str) -> str:
    root = new_run_folder(spark, "snapshots")
    arrivals = staged_arrivals(spark, data_dir, check_ids=True)
    cities = staged_cities(spark, data_dir, check_ids=True)
    for month in ("2017-11", "2017-12", "2017-12"):
        snapshot_staging(arrivals, cities, root, month)
    return root


def monthly_staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots for 2017-11, then twice for 2017-12; counts per stored snapshot."""
    root = _snapshots(spark, data_dir)
    return SN.snapshot_counts(spark, root, {n: t.struct() for n, t in SNAPSHOT_DATASETS.items()})


MONTHLY_STAGING_SNAPSHOT_SQL = f"""
WITH staging AS ({STAGED_ARRIVALS_SQL}), cities AS ({STAGED_CITIES_SQL})
SELECT m.snapshot_month, 'arrivals' AS dataset, (SELECT count(*) FROM staging) AS row_count
FROM (VALUES ('2017-11'), ('2017-12')) AS m(snapshot_month)
UNION ALL
SELECT m.snapshot_month, 'cities', (SELECT count(*) FROM cities)
FROM (VALUES ('2017-11'), ('2017-12')) AS m(snapshot_month)
"""


def restore_staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2017-12 arrivals snapshot read back for rollback."""
    return restore_arrivals(spark, _snapshots(spark, data_dir), "2017-12")


def month_partitioned_staging(spark: SparkSession, data_dir: str, path: str,
                              months: list[tuple[int, int]], lookups=None) -> None:
    """Clean each listed (year, month) of the raw arrivals and make it that month's content in ``path``."""
    raw = read_arrivals(spark, data_dir)
    lookups = lookups or lookups_for(spark, data_dir)
    for year, month in months:
        with passing_data(spark):
            SN.replace_month(stage_arrivals(month_slice(raw, year, month), lookups, check_ids=True), path, year, month)


def replace_staging_month(spark: SparkSession, data_dir: str, reload: tuple[int, int] = (2017, 3)) -> DataFrame:
    """Upsert every capture month into month-partitioned staging, then reload one month.

    Cleaning is independent per month (year and month are part of every
    row's identity), so all months are upserted by one job; the reload of
    ``reload`` then replaces that month's partition and nothing else.
    """
    path = f"{new_run_folder(spark, 'monthly-staging')}/staging_immigrations"
    lookups = lookups_for(spark, data_dir)
    with passing_data(spark):
        SN.replace_months(stage_arrivals(read_arrivals(spark, data_dir), lookups, check_ids=True), path)
    month_partitioned_staging(spark, data_dir, path, [reload], lookups)
    stored = SN.read_months(spark, path, S.STAGING_IMMIGRATIONS.struct())
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


REPLACE_STAGING_MONTH_SQL = f"""
WITH staging AS ({STAGED_ARRIVALS_SQL})
SELECT year, month, count(*) AS row_count FROM staging GROUP BY year, month
"""


FILTERS = ["capture_month", "state_address", "resident_country"]


def lay_out_staging_for_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staging arrivals for filters on month, state and country, and count the files that each filter reads.

    The month is stored as a further column, since files can't be ruled out by year and month apart.
    """
    path = f"{new_run_folder(spark, 'filter-layout')}/staging_immigrations"
    month = F.when(F.col("year").isNotNull() & F.col("month").between(1, 12), F.format_string("%04d-%02d", "year", "month"))
    write_for_filters(staged_arrivals(spark, data_dir, check_ids=True).withColumn("capture_month", month), path, FILTERS)
    return files_per_filter(spark.read.parquet(path), FILTERS)


def write_staging_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder``, replacing its contents, and read the folder back."""
    write_parquet(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_parquet_twice(warehouse: Warehouse, path: str) -> DataFrame:
    """Create empty staging_immigrations and bulk-append the dataset at ``path`` twice."""
    warehouse.recreate(S.STAGING_IMMIGRATIONS)
    for _ in range(2):
        load_parquet_into(warehouse, S.STAGING_IMMIGRATIONS.name, path)
    return warehouse.table(S.STAGING_IMMIGRATIONS.name)


def append_parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, lake = new_warehouse(spark)
    stage_to_lake(Inputs.from_folder(spark, data_dir), lake)
    return append_parquet_twice(warehouse, lake.path("staging_immigrations"))


def append_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty us_states and append the distinct state pairs of staging cities twice."""
    warehouse, _ = new_warehouse(spark)
    warehouse.recreate(S.US_STATES)
    pairs = staged_cities(spark, data_dir, check_ids=False).select("state_code", "state").distinct()
    for _ in range(2):
        warehouse.append(S.US_STATES.name, pairs)
    return warehouse.table(S.US_STATES.name)


APPEND_QUERY_RESULT_SQL = f"""
WITH cities AS ({STAGED_CITIES_SQL}), pairs AS (SELECT DISTINCT state_code, state FROM cities)
SELECT * FROM pairs UNION ALL SELECT * FROM pairs
"""
