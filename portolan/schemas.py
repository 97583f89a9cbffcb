"""Column layouts of the raw inputs, the staging tables and the star schema.

Column order matters: tables are loaded by position, so every builder and
loader in the package takes its order from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

NOT_PROVIDED = "not provided"
"""Literal that stands for missing text everywhere in the warehouse."""

INVALID_PREFIX = "invalid code "
"""Prefix of the label given to a code that its dictionary does not know."""

DAY_ZERO = "1960-01-01"
"""Day numbers in the arrival records count days from this date."""

DAY_NUMBER_LIMIT = 100000
"""Day numbers beyond plus or minus this many days are treated as unusable."""

# Raw arrival column -> readable name.
ARRIVAL_RENAMES = {
    "i94yr": "year",
    "i94mon": "month",
    "i94res": "resident_country_code",
    "arrdate": "arrival_date",
    "i94mode": "mode",
    "i94addr": "address",
    "depdate": "departure_date",
    "i94bir": "age",
    "i94visa": "visa_code",
    "biryear": "birth_year",
}

# City extract column -> readable name. Covers both the snake-case extract and
# the original spaced CSV header, since names absent from an input are ignored.
CITY_RENAMES = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "num_of_veterans",
    "Foreign-born": "no_of_immigrants",
    "Average Household Size": "avg_household_size",
    "State Code": "state_code",
    "Race": "race",
    "number_of_veterans": "num_of_veterans",
    "foreign_born": "no_of_immigrants",
    "average_household_size": "avg_household_size",
}

RAW_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
    ]
)

RAW_CITY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("race_count", T.IntegerType()),
    ]
)

# Working types of the twelve arrival attributes, in staging order. Day numbers
# stay DOUBLE until they are decoded into dates.
ARRIVAL_WORKING_TYPES = [
    ("year", "int"),
    ("month", "int"),
    ("resident_country_code", "int"),
    ("arrival_date", "double"),
    ("address", "string"),
    ("departure_date", "double"),
    ("age", "int"),
    ("visa_code", "int"),
    ("birth_year", "int"),
    ("gender", "string"),
    ("airline", "string"),
    ("mode", "int"),
]
ARRIVAL_COLUMNS = [name for name, _ in ARRIVAL_WORKING_TYPES]
ARRIVAL_TEXT_COLUMNS = ["address", "gender", "airline"]

CITY_WORKING_TYPES = [
    ("city", "string"),
    ("state", "string"),
    ("median_age", "float"),
    ("male_population", "bigint"),
    ("female_population", "bigint"),
    ("total_population", "bigint"),
    ("num_of_veterans", "bigint"),
    ("no_of_immigrants", "bigint"),
    ("avg_household_size", "float"),
    ("state_code", "string"),
    ("race", "string"),
]
CITY_COLUMNS = [name for name, _ in CITY_WORKING_TYPES]
CITY_TEXT_COLUMNS = ["city", "state", "state_code", "race"]


_TYPES = {
    "int": T.IntegerType,
    "bigint": T.LongType,
    "float": T.FloatType,
    "double": T.DoubleType,
    "string": T.StringType,
    "date": T.DateType,
    "boolean": T.BooleanType,
}


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class TableLayout:
    """Name, ordered columns and required columns of one warehouse table."""

    name: str
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def ddl(self) -> str:
        parts = [f"`{c.name}` {c.type}" + (" NOT NULL" if c.required else "") for c in self.columns]
        return ", ".join(parts)

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.type]()) for c in self.columns])


def _layout(name: str, spec: str, required: tuple[str, ...] = ()) -> TableLayout:
    cols = []
    for item in spec.split(","):
        col_name, col_type = item.split()
        cols.append(Column(col_name, col_type, col_name in required))
    return TableLayout(name, tuple(cols))


STAGING_IMMIGRATIONS = _layout(
    "staging_immigrations",
    "year int, month int, resident_country_code int, arrival_date date, address string,"
    " departure_date date, age int, visa_code int, birth_year int, gender string, airline string,"
    " mode string, resident_country string, visa_type string, state_address string,"
    " transport_mode string, immigrant_id bigint",
    required=("immigrant_id",),
)
STAGING_CITIES = _layout(
    "staging_cities",
    "city string, state string, median_age float, male_population bigint,"
    " female_population bigint, total_population bigint, num_of_veterans bigint,"
    " no_of_immigrants bigint, avg_household_size float, state_code string, race string,"
    " city_id bigint",
    required=("city_id",),
)
IMMIGRANTS_FACTS = _layout(
    "immigrants_facts", "immigrant_id bigint, visa_code int, mode string, month int, year int"
)
US_GEOGRAPHY = _layout(
    "us_geography",
    "city_id bigint, male_population bigint, female_population bigint, total_population bigint,"
    " num_of_veterans bigint, no_of_immigrants bigint, avg_household_size float",
    required=("city_id",),
)
IMMIGRANTS = _layout(
    "immigrants",
    "immigrant_id bigint, age int, birth_year int, gender string, resident_country string,"
    " address string",
)
TRAVEL_INFO = _layout(
    "travel_info",
    "arrival_date date, departure_date date, airline string, immigrant_id bigint,"
    " visa_type string, mode string",
)
VISA_TYPES = _layout("visa_types", "visa_code int, visa_type string")
TRANSPORT_MODES = _layout("transport_modes", "mode string, transport_mode string")
US_CITIES = _layout(
    "us_cities", "city_id bigint, city string, state_code string",
    required=("city_id", "city", "state_code"),
)
US_STATES = _layout("us_states", "state_code string, state string", required=("state_code", "state"))

STAGING_TABLES = (STAGING_IMMIGRATIONS, STAGING_CITIES)
FACT_TABLES = (IMMIGRANTS_FACTS, US_GEOGRAPHY)
DIMENSION_TABLES = (IMMIGRANTS, TRAVEL_INFO, VISA_TYPES, TRANSPORT_MODES, US_CITIES, US_STATES)
STAR_TABLES = FACT_TABLES + DIMENSION_TABLES
ALL_TABLES = STAGING_TABLES + STAR_TABLES
LAYOUTS = {t.name: t for t in ALL_TABLES}

# Required columns in the order the not-null check reports them.
REQUIRED_COLUMNS = [
    ("staging_immigrations", "immigrant_id"),
    ("staging_cities", "city_id"),
    ("us_cities", "city_id"),
    ("us_cities", "city"),
    ("us_cities", "state_code"),
    ("us_states", "state_code"),
    ("us_states", "state"),
    ("us_geography", "city_id"),
]

# Child table, its column, parent table, the parent's column.
STAR_REFERENCES = [
    ("immigrants_facts", "immigrant_id", "immigrants", "immigrant_id"),
    ("immigrants_facts", "immigrant_id", "travel_info", "immigrant_id"),
    ("immigrants_facts", "visa_code", "visa_types", "visa_code"),
    ("immigrants_facts", "mode", "transport_modes", "mode"),
    ("us_geography", "city_id", "us_cities", "city_id"),
    ("us_cities", "state_code", "us_states", "state_code"),
    ("immigrants", "address", "us_states", "state_code"),
]
