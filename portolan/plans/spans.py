"""Arrivals and travellers for any span of months, from stored monthly totals.

Each capture month is stored once, as counts and a sketch of its distinct traveller profiles per
state. Counts of several months add up and sketches merge, so a traveller profile that is seen
in many months counts once. A span of any length reads a few thousand rows, never the arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.keys import row_key
from portolan.operators.reports import SKETCH_LG_K, SKETCH_SALTS
from portolan.plans.arrivals import STAGED_ARRIVALS_SQL
from portolan.plans.staging import staged_arrivals
from portolan.sources.snapshots import replace_months
from portolan.sources.workspace import new_run_folder

COUNTS = ["n", "male", "female"]
TOTALS = T.StructType(
    [T.StructField("state_address", T.StringType()), *[T.StructField(name, T.LongType()) for name in COUNTS],
     T.StructField("profiles", T.BinaryType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
PROFILE = ("birth_year", "gender", "resident_country_code", "airline")


def month_totals(staging: DataFrame) -> DataFrame:
    """Counts and a profile sketch per capture month and state; rows without a month from 1 to 12 are left out.

    Sketches are built in salted tasks first, so a state with most of the arrivals is no bottleneck.
    """
    group = ["year", "month", "state_address"]
    dated = staging.where(F.col("year").isNotNull() & F.col("month").between(1, 12)).withColumn("_salt", F.spark_partition_id() % SKETCH_SALTS)
    parts = dated.groupBy(*group, "_salt").agg(
        F.count("*").alias("n"), F.count_if(F.col("gender") == "M").alias("male"), F.count_if(F.col("gender") == "F").alias("female"),
        F.hll_sketch_agg(row_key(*PROFILE), SKETCH_LG_K).alias("profiles"),
    )
    return parts.groupBy(*group).agg(*[F.sum(name).alias(name) for name in COUNTS], F.hll_union_agg("profiles").alias("profiles"))


def store_month_totals(staging: DataFrame, folder: str) -> None:
    """Store the totals of the months present in ``staging``; other months in the folder stay as they are."""
    replace_months(month_totals(staging).select(TOTALS.names), folder)


def read_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(folder)


def span_totals(totals: DataFrame, spans: DataFrame) -> DataFrame:
    """Totals per span and state for spans (from_month, to_month), 'yyyy-MM', both included."""
    month = F.format_string("%04d-%02d", "year", "month")
    inside = totals.withColumn("_month", month).join(F.broadcast(spans), F.col("_month").between(F.col("from_month"), F.col("to_month")))
    return inside.groupBy("from_month", "to_month", "state_address").agg(
        *[F.sum(name).alias(name) for name in COUNTS], F.hll_sketch_estimate(F.hll_union_agg("profiles")).alias("profiles")
    )


def all_spans(totals: DataFrame) -> DataFrame:
    """Every span between two stored months. Their number follows from the calendar, not from the arrivals."""
    months = totals.select(F.format_string("%04d-%02d", "year", "month").alias("month")).distinct()
    later = F.explode(F.filter("months", lambda to: to >= F.col("from_month")))
    listed = months.agg(F.sort_array(F.collect_list("month")).alias("months"))
    return listed.select("months", F.explode("months").alias("from_month")).select("from_month", later.alias("to_month"))


def arrivals_over_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the totals of all capture months, then answers every span from them."""
    folder = f"{new_run_folder(spark, 'month-totals')}/arrivals"
    store_month_totals(staged_arrivals(spark, data_dir), folder)
    totals = read_month_totals(spark, folder)
    return span_totals(totals, all_spans(totals))


# Reference SQL (DuckDB, over the raw tables registered as views under their names), with exact numbers of profiles.
ARRIVALS_OVER_ANY_SPAN_SQL = f"""
WITH staging AS (
  SELECT *, format('{{:04d}}-{{:02d}}', year, month) AS captured FROM ({STAGED_ARRIVALS_SQL}) WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL),
months AS (SELECT DISTINCT captured FROM staging)
SELECT a.captured AS from_month, b.captured AS to_month, state_address, count(*) AS n,
  count(*) FILTER (WHERE gender = 'M') AS male, count(*) FILTER (WHERE gender = 'F') AS female,
  count(DISTINCT (birth_year, gender, resident_country_code, airline)) AS profiles
FROM months a JOIN months b ON a.captured <= b.captured JOIN staging s ON s.captured BETWEEN a.captured AND b.captured
GROUP BY ALL
"""
