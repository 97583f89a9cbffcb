"""Star-schema builders: two fact and six dimension tables from staging.

Each builder projects a staging table onto its table's columns. Builders keyed
by a checked-unique id (arrival facts, travellers, city facts, cities) are one
row per staging row, so their ``DISTINCT`` is a no-op; with ``ids_unique`` the
projection skips that shuffle. The code dimensions always deduplicate, with a
partial aggregate before the shuffle, so a handful of codes over billions of
rows costs one tiny exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portolan import schemas as S


def _project(staging: DataFrame, layout: S.TableLayout, distinct: bool) -> DataFrame:
    out = staging.select(layout.names)
    return out.distinct() if distinct else out


def fact_immigrants(staging_arrivals: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Arrival facts: immigrant_id, visa_code, mode, month, year per staging arrival."""
    return _project(staging_arrivals, S.IMMIGRANTS_FACTS, not ids_unique)


def fact_us_geography(staging_cities: DataFrame, ids_unique: bool = True) -> DataFrame:
    """City population measures per staging city id."""
    return _project(staging_cities, S.US_GEOGRAPHY, not ids_unique)


def dim_immigrants(staging_arrivals: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Traveller attributes per staging arrival; address is the raw filled code."""
    return _project(staging_arrivals, S.IMMIGRANTS, not ids_unique)


def dim_travel_info(staging_arrivals: DataFrame) -> DataFrame:
    """Trip attributes per staging arrival, never deduplicated."""
    return _project(staging_arrivals, S.TRAVEL_INFO, False)


def dim_visa_types(staging_arrivals: DataFrame) -> DataFrame:
    """Visa codes that occur in staging with their labels, NULL code included."""
    return _project(staging_arrivals, S.VISA_TYPES, True)


def dim_transport_modes(staging_arrivals: DataFrame) -> DataFrame:
    """Transport codes that occur in staging with their labels, invalid ones included."""
    return _project(staging_arrivals, S.TRANSPORT_MODES, True)


def dim_us_cities(staging_cities: DataFrame, ids_unique: bool = True) -> DataFrame:
    """City name and state code per staging city id."""
    return _project(staging_cities, S.US_CITIES, not ids_unique)


def dim_us_states(staging_cities: DataFrame) -> DataFrame:
    """State codes and names as found in the city data, exact text."""
    return _project(staging_cities, S.US_STATES, True)


def star_tables(staging_arrivals: DataFrame, staging_cities: DataFrame,
                ids_unique: bool = True) -> dict[str, DataFrame]:
    """All eight star tables by name, in warehouse order."""
    return {
        "immigrants_facts": fact_immigrants(staging_arrivals, ids_unique),
        "us_geography": fact_us_geography(staging_cities, ids_unique),
        "immigrants": dim_immigrants(staging_arrivals, ids_unique),
        "travel_info": dim_travel_info(staging_arrivals),
        "visa_types": dim_visa_types(staging_arrivals),
        "transport_modes": dim_transport_modes(staging_arrivals),
        "us_cities": dim_us_cities(staging_cities, ids_unique),
        "us_states": dim_us_states(staging_cities),
    }
