"""Readers for the raw inputs: arrival records, city demographics, code dictionaries.

Inputs live in one folder as ``<name>.parquet`` datasets (a file or a folder of
files). Arrival records are read with their declared schema, so no footer
merging or type inference runs over thousands of files, and a file whose types
drifted fails the scan instead of silently changing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.schemas import RAW_ARRIVAL_SCHEMA, RAW_CITY_SCHEMA

ARRIVALS = "arrival_records"
CITIES = "city_demographics"
DICTIONARY_NAMES = ("visa_codes", "mode_codes", "state_codes", "country_codes")


def dataset_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every Parquet file under ``path`` (a file, folder or glob) as one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw arrival records with their 24 declared columns."""
    return scan_parquet(spark, dataset_path(folder, ARRIVALS), RAW_ARRIVAL_SCHEMA)


def read_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Raw city demographics extract with its declared columns."""
    return scan_parquet(spark, dataset_path(folder, CITIES), RAW_CITY_SCHEMA)


EMPTY_TEXT = "\u0001empty\u0001"
"""What the reader puts for a quoted empty field, to tell it from a missing one."""


def read_city_text(spark: SparkSession, path: str) -> DataFrame:
    """City extract as delivered: ``;`` between fields, the source's own headings, all values as text.

    An empty field is NULL and a quoted empty one is ''. Quoted values may hold line breaks, so
    each file is read by one task; a large extract should come as several files.
    """
    frame = (
        spark.read.option("sep", ";").option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("emptyValue", EMPTY_TEXT).option("mode", "FAILFAST")
        .csv(path)
    )
    return frame.select([F.when(F.col(f"`{c}`") != EMPTY_TEXT, F.col(f"`{c}`")).when(F.col(f"`{c}`").isNotNull(), "").alias(c) for c in frame.columns])


@dataclass
class CodeDictionaries:
    """The four code dictionaries, each a ``(code, label)`` table."""

    visa: DataFrame
    mode: DataFrame
    state: DataFrame
    country: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {
            "visa_codes": self.visa,
            "mode_codes": self.mode,
            "state_codes": self.state,
            "country_codes": self.country,
        }


def read_dictionaries(spark: SparkSession, folder: str) -> CodeDictionaries:
    frames = [
        spark.read.parquet(dataset_path(folder, n)).select(
            F.col("code").cast("string").alias("code"), F.col("label").cast("string").alias("label")
        )
        for n in DICTIONARY_NAMES
    ]
    return CodeDictionaries(*frames)


MONTHLY_LAYOUT = "i94yr={year:.1f}/i94mon={month:.1f}"
"""Folder of one capture month when arrival files are delivered partitioned by year and month."""


def read_arrivals_slice(spark: SparkSession, root: str, params: dict, template: str = MONTHLY_LAYOUT) -> DataFrame:
    """Raw arrival records of the one slice that ``template`` names for the run ``params``.

    Only the files under the rendered folder are listed and read; ``basePath``
    restores the partition columns from the folder names.
    """
    path = f"{root.rstrip('/')}/{template.format(**params)}"
    frame = spark.read.schema(RAW_ARRIVAL_SCHEMA).option("basePath", root).parquet(path)
    return frame.select(RAW_ARRIVAL_SCHEMA.fieldNames())
