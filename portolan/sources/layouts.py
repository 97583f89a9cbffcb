"""Files laid out so that filters on any of several columns skip most of them.

Each column's values are put in order and cut into ranges of about as many rows. A row's place
is the number that results from taking the bits of its ranges in turn (a Z-order curve). Rows
with near places go to the same file, so each file spans a small range of every column, and the
smallest and largest values that Parquet keeps for a file rule it out for most filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.ids import materialize
from portolan.sources.workspace import passing_data


def _ranges(df: DataFrame, column: str, bits: int) -> DataFrame:
    """The range of each value, from 0 to 2^bits - 1; it works on one row per distinct value."""
    counts = df.groupBy(column).count()
    before = F.sum("count").over(Window.orderBy(F.col(column).asc_nulls_first())) - F.col("count") / 2
    share = before / F.sum("count").over(Window.partitionBy())
    return counts.select(F.col(column).alias("_value"), F.floor(share * (1 << bits)).cast("int").alias(f"_{column}_range"))


def write_for_filters(df: DataFrame, path: str, columns: Sequence[str], bits: int = 2) -> None:
    """Replace ``path`` by ``df`` in at most ``2 ** (bits * len(columns))`` files for filters on ``columns``.

    Large tables take more bits, so that files stay at a good size. Nulls come before all values.
    """
    with passing_data(df.sparkSession):
        rows = materialize(df)
        placed, place = rows, F.lit(0)
        for column in columns:
            ranges = _ranges(rows, column, bits)
            placed = placed.join(ranges, placed[column].eqNullSafe(ranges["_value"])).drop("_value")
        for bit in reversed(range(bits)):
            for column in columns:
                place = place * 2 + F.shiftright(f"_{column}_range", bit).bitwiseAND(1)
        files = 2 ** (bits * len(columns))
        dealt = placed.withColumn("_place", place).repartitionByRange(files, "_place").sortWithinPartitions("_place", *columns)
        dealt.select(df.columns).write.mode("overwrite").parquet(path)


def files_per_filter(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(filter_column, value, row_count, files_read, files)`` for a filter on each value that occurs.

    ``files_read`` counts the files whose smallest and largest values enclose the value.
    """
    named = stored.select(*columns, F.col("_metadata.file_path").alias("_file"))
    long = named.unpivot("_file", list(columns), "filter_column", "value").where("value is not null")
    per_file = long.groupBy("filter_column", "value", "_file").count()
    ranges = per_file.groupBy("filter_column", "_file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    values = per_file.groupBy("filter_column", "value").agg(F.sum("count").alias("row_count"))
    read = values.join(ranges, "filter_column").where("value between low and high")
    total = named.select("_file").distinct().count()
    return read.groupBy("filter_column", "value", "row_count").agg(F.count("*").alias("files_read")).withColumn("files", F.lit(total).cast("bigint"))
