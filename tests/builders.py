"""Small hand-built inputs for unit tests.

All rows and dictionary entries here are made up for the tests; they follow
the raw layouts but describe no real traveller, city or code list.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from portolan.operators.decoding import validate_dictionaries
from portolan.schemas import RAW_ARRIVAL_SCHEMA, RAW_CITY_SCHEMA
from portolan.sources.inputs import CodeDictionaries

VISA = [("1", "BUSINESS"), ("2", "PLEASURE"), ("3", "STUDENT")]
MODE = [("1", "AIR"), ("2", "SEA"), ("3", "LAND"), ("4", "NOT REPORTED")]
STATE = [("CA", "CALIFORNIA"), ("FL", "FLORIDA"), ("NY", "NEW YORK  "), ("TX", "TEXAS"), ("99", "All Other Codes")]
COUNTRY = [
    ("111", "FRANCE"), ("135", "UNITED KINGDOM"), ("209", "JAPAN"), ("245", "CHINA, PRC"),
    ("0", "INVALID: STATELESS"), ("996", "No Country Code (996)"),
]

BASE = {
    "cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94cit": 111.0, "i94res": 111.0, "i94port": "NYC",
    "arrdate": 20545.0, "i94mode": 1.0, "i94addr": "NY", "depdate": 20550.0, "i94bir": 30.0,
    "i94visa": 2.0, "dtadfile": "20160401", "visapost": None, "entdepa": "G", "entdepd": "O",
    "matflag": "M", "biryear": 1986.0, "dtaddto": "09302016", "gender": "F", "airline": "AA",
    "admnum": 1000.0, "fltno": "100", "visatype": "B2",
}


def dictionaries(spark: SparkSession, visa=VISA, mode=MODE, state=STATE, country=COUNTRY) -> CodeDictionaries:
    def frame(rows):
        return spark.createDataFrame(rows, "code string, label string")

    return CodeDictionaries(frame(visa), frame(mode), frame(state), frame(country))


def lookups(spark: SparkSession, **kwargs):
    return validate_dictionaries(dictionaries(spark, **kwargs))[1]


def arrivals(spark: SparkSession, *changes: dict):
    """One raw arrival row per ``changes`` item: the base row with those fields replaced."""
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, cicid=float(i + 1), admnum=float(1000 + i))
        row.update(change)
        rows.append(tuple(row[f.name] for f in RAW_ARRIVAL_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_ARRIVAL_SCHEMA)


def cities(spark: SparkSession, *rows: tuple):
    return spark.createDataFrame(list(rows), RAW_CITY_SCHEMA)
