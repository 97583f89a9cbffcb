"""Raw city demographics -> staging cities.

Rename to readable names, keep the eleven warehouse columns with their working
types (FLOAT ages and household sizes, BIGINT populations), fill missing text,
deduplicate and key. ``race`` is part of the row, so a city with several race
groups keeps several rows and ids, each repeating the city's measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portolan.operators.cleaning import distinct_rows, fill_missing_text, keep_and_cast, rename_columns
from portolan.operators.ids import assign_row_ids, with_unique_row_ids
from portolan.schemas import CITY_COLUMNS, CITY_RENAMES, CITY_TEXT_COLUMNS, CITY_WORKING_TYPES

ID_COLUMN = "city_id"


def typed_cities(raw: DataFrame) -> DataFrame:
    """The eleven warehouse columns with their working types, one row per raw row."""
    return keep_and_cast(rename_columns(raw, CITY_RENAMES), CITY_WORKING_TYPES)


def stage_cities(raw: DataFrame, check_ids: bool = True) -> DataFrame:
    """Raw extract -> staging cities, in the staging table's column order."""
    rows = distinct_rows(fill_missing_text(typed_cities(raw), CITY_TEXT_COLUMNS))
    if check_ids:
        return with_unique_row_ids(rows, CITY_COLUMNS, ID_COLUMN)
    return assign_row_ids(rows, CITY_COLUMNS, ID_COLUMN)


# Reference SQL (DuckDB, over the raw extract registered as a view under its
# name) for the typed city columns and for staging cities without ids.
TYPED_CITIES_SQL = """
SELECT city, state, CAST(median_age AS FLOAT) AS median_age,
  CAST(male_population AS BIGINT) AS male_population,
  CAST(female_population AS BIGINT) AS female_population,
  CAST(total_population AS BIGINT) AS total_population,
  CAST(number_of_veterans AS BIGINT) AS num_of_veterans,
  CAST(foreign_born AS BIGINT) AS no_of_immigrants,
  CAST(average_household_size AS FLOAT) AS avg_household_size,
  state_code, race
FROM city_demographics
"""

STAGED_CITIES_SQL = f"""
SELECT DISTINCT coalesce(city, 'not provided') AS city, coalesce(state, 'not provided') AS state,
  median_age, male_population, female_population, total_population, num_of_veterans,
  no_of_immigrants, avg_household_size,
  coalesce(state_code, 'not provided') AS state_code, coalesce(race, 'not provided') AS race
FROM ({TYPED_CITIES_SQL}) typed
"""
