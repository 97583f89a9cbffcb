"""The warehouse refresh: stage to the lake, load staging tables, rebuild the star, check.

Every step replaces what it writes, so a refresh that stopped midway is
resumed by running it again, and a second run with the same inputs leaves
every table as it was. Staging is written once and read back by all eight
star builders, and it is checked (non-empty, ids present and unique) before
any star table is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas as S
from portolan.operators import quality as Q
from portolan.operators import star
from portolan.operators.decoding import Lookups, validate_dictionaries
from portolan.operators.ids import repeated_ids
from portolan.plans.arrivals import STAGED_ARRIVALS_SQL, stage_arrivals
from portolan.plans.cities import STAGED_CITIES_SQL, stage_cities
from portolan.sources.files import load_parquet_into, write_parquet
from portolan.sources.inputs import (
    CodeDictionaries,
    read_arrivals,
    read_cities,
    read_city_text,
    read_dictionaries,
    scan_parquet,
)
from portolan.sources.releases import Releases
from portolan.sources.tables import Warehouse
from portolan.sources.workspace import new_name, new_run_folder, passing_data

STAGING_IDS = {"staging_immigrations": "immigrant_id", "staging_cities": "city_id"}


@dataclass
class Inputs:
    """The raw inputs of one refresh."""

    arrivals: DataFrame
    cities: DataFrame
    dictionaries: CodeDictionaries

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(read_arrivals(spark, data_dir), read_cities(spark, data_dir), read_dictionaries(spark, data_dir))

    @classmethod
    def from_source_files(cls, spark: SparkSession, arrivals: str, cities: str, dictionaries: str) -> "Inputs":
        """Inputs as the source delivers them: a pattern of arrival files and the ``;``-separated city file."""
        return cls(
            scan_parquet(spark, arrivals, S.RAW_ARRIVAL_SCHEMA), read_city_text(spark, cities),
            read_dictionaries(spark, dictionaries),
        )


@dataclass
class Lake:
    """Folder of the staged Parquet datasets."""

    root: str

    def path(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{dataset}"


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> tuple[Warehouse, Lake]:
    """A fresh warehouse database and lake folder under the shared folder."""
    root = new_run_folder(spark, purpose)
    return Warehouse(spark, new_name("portolan"), f"{root}/tables"), Lake(f"{root}/lake")


def stage_to_lake(inputs: Inputs, lake: Lake, lookups: Lookups | None = None) -> DataFrame:
    """Clean both inputs and write them as Parquet, replacing earlier contents.

    Ids are unique when this returns. Arrivals hardly ever share one, so they are written first and
    checked by the ids written; only if some clash are they written again with those replaced.
    Returns ``(dataset, row_count)`` read back from the written files.
    """
    if lookups is None:
        _, lookups = validate_dictionaries(inputs.dictionaries)
    spark, arrivals = inputs.arrivals.sparkSession, lake.path("staging_immigrations")
    with passing_data(spark):
        write_parquet(stage_arrivals(inputs.arrivals, lookups, check_ids=False), arrivals)
        if not repeated_ids(spark.read.parquet(arrivals), STAGING_IDS["staging_immigrations"]).isEmpty():
            write_parquet(stage_arrivals(inputs.arrivals, lookups, check_ids=True), arrivals)
        write_parquet(stage_cities(inputs.cities, check_ids=True), lake.path("staging_cities"))
    counts = Q.table_row_counts(
        {name: spark.read.parquet(lake.path(name)) for name in ("staging_immigrations", "staging_cities")}
    )
    return counts.withColumnRenamed("table_name", "dataset")


def load_staging_tables(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Drop, recreate and bulk-load both staging tables by column position."""
    for layout in S.STAGING_TABLES:
        warehouse.recreate(layout)
        load_parquet_into(warehouse, layout.name, lake.path(layout.name))
    return warehouse.row_counts([t.name for t in S.STAGING_TABLES])


def check_staging(warehouse: Warehouse) -> None:
    """Staging must be non-empty with ids present before the star is replaced.

    Id uniqueness was checked on the lake datasets these tables were loaded from.
    """
    tables = {name: warehouse.table(name) for name in STAGING_IDS}
    Q.check_non_empty(Q.non_empty_report(tables).collect())
    Q.check_not_null(Q.not_null_report(tables, list(STAGING_IDS.items())).collect())


def _replace_all(warehouse: Warehouse, frames: dict[str, DataFrame]) -> DataFrame:
    for name, frame in frames.items():
        warehouse.replace(S.LAYOUTS[name], frame)
    return warehouse.row_counts(list(frames))


def _star_frames(warehouse: Warehouse) -> dict[str, DataFrame]:
    return star.star_tables(
        warehouse.table("staging_immigrations"), warehouse.table("staging_cities"), ids_unique=True
    )


def build_fact_tables(warehouse: Warehouse) -> DataFrame:
    """Replace immigrants_facts and us_geography from the staging tables."""
    frames = _star_frames(warehouse)
    return _replace_all(warehouse, {t.name: frames[t.name] for t in S.FACT_TABLES})


def build_dimension_tables(warehouse: Warehouse) -> DataFrame:
    """Replace the six dimension tables from the staging tables."""
    frames = _star_frames(warehouse)
    return _replace_all(warehouse, {t.name: frames[t.name] for t in S.DIMENSION_TABLES})


def star_checks(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Non-empty report of the star tables and not-null report of required columns."""
    names = [t.name for t in S.STAR_TABLES]
    Q.require_tables(warehouse.spark, names, warehouse.name)
    tables = {t.name: warehouse.table(t.name) for t in S.ALL_TABLES}
    return Q.non_empty_report({n: tables[n] for n in names}), Q.not_null_report(tables, S.REQUIRED_COLUMNS)


def checked_star(warehouse: Warehouse) -> DataFrame:
    """``(table_name, row_count, passed)`` per star table; fails if one is empty or lacks a required value."""
    non_empty, not_null = star_checks(warehouse)
    rows = non_empty.collect()
    Q.check_non_empty(rows)
    Q.check_not_null(not_null.collect())
    return warehouse.spark.createDataFrame(rows, non_empty.schema)


def rebuild_star(warehouse: Warehouse) -> None:
    """Replace all eight star tables from the staging tables."""
    build_fact_tables(warehouse)
    build_dimension_tables(warehouse)


def refresh(inputs: Inputs, warehouse: Warehouse, lake: Lake) -> DataFrame:
    """The whole refresh; returns ``(table_name, row_count, passed)`` per star table.

    Fails if staging is unusable (before touching the star), if a star table
    is empty, or if a required column holds nulls.
    """
    _, lookups = validate_dictionaries(inputs.dictionaries)
    stage_to_lake(inputs, lake, lookups)
    load_staging_tables(warehouse, lake)
    check_staging(warehouse)
    rebuild_star(warehouse)
    return checked_star(warehouse)


def publish_refresh(inputs: Inputs, releases: Releases, lake: Lake) -> DataFrame:
    """Refresh into a new release and publish it once all checks have passed.

    If the refresh fails, readers keep what was published before.
    """
    warehouse = releases.prepare()
    try:
        report = refresh(inputs, warehouse, lake)
        releases.publish(warehouse)
    finally:
        releases.remove_unneeded()
    return report


def quality_gate(warehouse: Warehouse) -> DataFrame:
    """All sixteen checks of a refreshed warehouse in one report; fails after reporting."""
    names = [t.name for t in S.STAR_TABLES]
    Q.require_tables(warehouse.spark, names, warehouse.name)
    tables = {t.name: warehouse.table(t.name) for t in S.ALL_TABLES}
    return Q.gate(Q.quality_gate_report(tables, names, S.REQUIRED_COLUMNS))


def all_table_counts(warehouse: Warehouse) -> DataFrame:
    """Row counts of the ten warehouse tables, staging first."""
    return warehouse.row_counts([t.name for t in S.ALL_TABLES])


def _refreshed(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse, lake = new_warehouse(spark)
    refresh(Inputs.from_folder(spark, data_dir), warehouse, lake)
    return warehouse


# Jobs taking (spark, data_dir): each builds its own warehouse under the shared folder.

def stage_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lake = new_warehouse(spark, "lake")
    return stage_to_lake(Inputs.from_folder(spark, data_dir), lake)


def load_staging_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, lake = new_warehouse(spark)
    stage_to_lake(Inputs.from_folder(spark, data_dir), lake)
    return load_staging_tables(warehouse, lake)


def _staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse, lake = new_warehouse(spark)
    stage_to_lake(Inputs.from_folder(spark, data_dir), lake)
    load_staging_tables(warehouse, lake)
    check_staging(warehouse)
    return warehouse


def build_fact_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_tables(_staged_warehouse(spark, data_dir))


def build_dimension_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dimension_tables(_staged_warehouse(spark, data_dir))


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, lake = new_warehouse(spark)
    return refresh(Inputs.from_folder(spark, data_dir), warehouse, lake)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_table_counts(_refreshed(spark, data_dir))


def check_non_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    non_empty, _ = star_checks(_refreshed(spark, data_dir))
    return Q.gate(non_empty)


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, not_null = star_checks(_refreshed(spark, data_dir))
    return Q.gate(not_null)


def star_quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_gate(_refreshed(spark, data_dir))


def star_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts without a dimension row, and dimension keys that would multiply rows in a join."""
    warehouse = _refreshed(spark, data_dir)
    return Q.reference_report({t.name: warehouse.table(t.name) for t in S.STAR_TABLES}, S.STAR_REFERENCES)


def build_star_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Replace one star table from the staging tables and return its rows."""
    warehouse.replace(S.LAYOUTS[table], _star_frames(warehouse)[table])
    return warehouse.table(table)


def fact_immigrants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "immigrants_facts")


def fact_us_geography_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "us_geography")


def dim_immigrants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "immigrants")


def dim_travel_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "travel_info")


def dim_visa_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "visa_types")


def dim_transport_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "transport_modes")


def dim_us_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "us_cities")


def dim_us_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star_table(_staged_warehouse(spark, data_dir), "us_states")



# Reference SQL (DuckDB, over the raw tables registered as views under their names).
_BOTH = f"WITH staging AS ({STAGED_ARRIVALS_SQL}), cities AS ({STAGED_CITIES_SQL})"

DIM_VISA_TYPES_SQL = f"{_BOTH} SELECT DISTINCT visa_code, visa_type FROM staging"
DIM_TRANSPORT_MODES_SQL = f"{_BOTH} SELECT DISTINCT mode, transport_mode FROM staging"
DIM_US_STATES_SQL = f"{_BOTH} SELECT DISTINCT state_code, state FROM cities"

_COUNTS = f"""{_BOTH},
counts AS (
  SELECT 'staging_immigrations' AS table_name, count(*) AS row_count FROM staging
  UNION ALL SELECT 'staging_cities', count(*) FROM cities
  UNION ALL SELECT 'immigrants_facts', count(*) FROM staging
  UNION ALL SELECT 'us_geography', count(*) FROM cities
  UNION ALL SELECT 'immigrants', count(*) FROM staging
  UNION ALL SELECT 'travel_info', count(*) FROM staging
  UNION ALL SELECT 'visa_types', count(*) FROM (SELECT DISTINCT visa_code, visa_type FROM staging)
  UNION ALL SELECT 'transport_modes', count(*) FROM (SELECT DISTINCT mode, transport_mode FROM staging)
  UNION ALL SELECT 'us_cities', count(*) FROM cities
  UNION ALL SELECT 'us_states', count(*) FROM (SELECT DISTINCT state_code, state FROM cities))"""

_STAR_NAMES = "('immigrants_facts', 'us_geography', 'immigrants', 'travel_info', 'visa_types', 'transport_modes', 'us_cities', 'us_states')"

TABLE_ROW_COUNTS_SQL = f"{_COUNTS} SELECT table_name, row_count FROM counts"
STAGE_TO_LAKE_SQL = (
    f"{_COUNTS} SELECT table_name AS dataset, row_count FROM counts"
    " WHERE table_name IN ('staging_immigrations', 'staging_cities')"
)
LOAD_STAGING_TABLES_SQL = (
    f"{_COUNTS} SELECT table_name, row_count FROM counts"
    " WHERE table_name IN ('staging_immigrations', 'staging_cities')"
)
BUILD_FACT_TABLES_SQL = (
    f"{_COUNTS} SELECT table_name, row_count FROM counts WHERE table_name IN ('immigrants_facts', 'us_geography')"
)
BUILD_DIMENSION_TABLES_SQL = (
    f"{_COUNTS} SELECT table_name, row_count FROM counts WHERE table_name IN"
    " ('immigrants', 'travel_info', 'visa_types', 'transport_modes', 'us_cities', 'us_states')"
)
REFRESH_WAREHOUSE_SQL = (
    f"{_COUNTS} SELECT table_name, row_count, row_count > 0 AS passed FROM counts"
    f" WHERE table_name IN {_STAR_NAMES}"
)
CHECK_NON_EMPTY_SQL = REFRESH_WAREHOUSE_SQL
CHECK_NOT_NULL_SQL = """
SELECT * FROM (VALUES
  ('staging_immigrations', 'immigrant_id'), ('staging_cities', 'city_id'), ('us_cities', 'city_id'),
  ('us_cities', 'city'), ('us_cities', 'state_code'), ('us_states', 'state_code'), ('us_states', 'state'),
  ('us_geography', 'city_id')) AS t(table_name, column_name),
  (SELECT CAST(0 AS BIGINT) AS null_count, true AS passed)
"""
STAR_QUALITY_GATE_SQL = f"""{_COUNTS}
SELECT table_name, 'non_empty' AS check_name, '*' AS column_name, row_count AS value, row_count > 0 AS passed
FROM counts WHERE table_name IN {_STAR_NAMES}
UNION ALL
SELECT table_name, 'not_null', column_name, null_count, passed FROM ({CHECK_NOT_NULL_SQL})
"""

_NO_PARENT = "count(*) FILTER (WHERE {value} NOT IN (SELECT state_code FROM states))"
_REPEATED = "(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1))"
_REPEATED_STATES = _REPEATED.format(key="state_code", table="states")
STAR_REFERENCE_CHECK_SQL = f"""{_BOTH},
states AS (SELECT DISTINCT state_code, state FROM cities),
visas AS (SELECT DISTINCT visa_code, visa_type FROM staging),
modes AS (SELECT DISTINCT mode, transport_mode FROM staging)
SELECT 'immigrants_facts' AS child_table, 'immigrant_id' AS child_column, 'immigrants' AS parent_table,
  count(*) AS child_rows, 0 AS orphan_rows, 0 AS repeated_keys FROM staging
UNION ALL SELECT 'immigrants_facts', 'immigrant_id', 'travel_info', count(*), 0, 0 FROM staging
UNION ALL SELECT 'immigrants_facts', 'visa_code', 'visa_types', count(*), 0, {_REPEATED.format(key="visa_code", table="visas")} FROM staging
UNION ALL SELECT 'immigrants_facts', 'mode', 'transport_modes', count(*), 0, {_REPEATED.format(key="mode", table="modes")} FROM staging
UNION ALL SELECT 'us_geography', 'city_id', 'us_cities', count(*), 0, 0 FROM cities
UNION ALL SELECT 'us_cities', 'state_code', 'us_states', count(*), {_NO_PARENT.format(value="state_code")}, {_REPEATED_STATES} FROM cities
UNION ALL SELECT 'immigrants', 'address', 'us_states', count(*), {_NO_PARENT.format(value="upper(address)")}, {_REPEATED_STATES} FROM staging
"""
