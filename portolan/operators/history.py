"""Code labels with the time they were valid, kept as editions of a dictionary come and go."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "code string, label string, valid_from date, valid_to date"


def no_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY)


def add_edition(history: DataFrame, edition: DataFrame, valid_from: date | None = None) -> DataFrame:
    """The history after a new edition (code, label) that holds from a day on; None: from the start.

    Days are inclusive, and a null end means that a label still holds. Entries that stay as they
    were keep their row. Those that changed or are missing end on the day before, and a label
    that comes back later starts a new row. Trailing blanks of labels don't count.
    """
    open_rows, closed = history.where("valid_to is null"), history.where("valid_to is not null")
    new = edition.select("code", F.rtrim("label").alias("new_label"))
    both = open_rows.join(new, "code", "full")
    same = F.col("label").eqNullSafe(F.col("new_label"))
    day = F.lit(valid_from).cast("date")
    kept = both.where(same).select(history.columns)
    ended = both.where(~same & F.col("label").isNotNull()).select("code", "label", "valid_from", F.date_sub(day, 1).alias("valid_to"))
    begun = both.where(~same & F.col("new_label").isNotNull()).select(
        "code", F.col("new_label").alias("label"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(begun)


def arrivals_by_label(staging: DataFrame, history: DataFrame) -> DataFrame:
    """``history`` with ``n``, the arrivals from each country on the days when its label was valid.

    Arrivals are counted per code and day before they meet the history, which has few rows per
    code, so no arrival is compared with the labels of other countries.
    """
    days = staging.where("arrival_date is not null").groupBy(F.col("resident_country_code").cast("string").alias("_code"), "arrival_date").count()
    valid = (F.lower("code") == F.col("_code")) & (
        (F.col("valid_from").isNull() | (F.col("arrival_date") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("arrival_date") <= F.col("valid_to")))
    )
    return history.join(days, valid, "left").groupBy(history.columns).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))
