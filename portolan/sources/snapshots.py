"""Month-partitioned copies of staging data: snapshots for rollback and month upserts.

A write of many months uses dynamic partition overwrite, which replaces only the
partitions present in the rows. Rows are first brought together by partition, so
the number of files follows the size of the data. Reads
filter on the partition column, so only the requested month's files are
listed and scanned (``PartitionFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_COLUMN = "snapshot_month"


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    spread = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_snapshot(df: DataFrame, root: str, dataset: str, month: str) -> None:
    """Make ``df``, even without rows, the ``month`` ('yyyy-MM') snapshot of ``dataset`` under ``root``."""
    df.write.mode("overwrite").parquet(f"{root}/{dataset}/{SNAPSHOT_COLUMN}={month}")


def read_snapshot(spark: SparkSession, root: str, dataset: str, month: str,
                  schema: T.StructType) -> DataFrame:
    """The ``month`` snapshot of ``dataset``, columns as written, reading only that month."""
    full = T.StructType(list(schema.fields) + [T.StructField(SNAPSHOT_COLUMN, T.StringType())])
    frame = spark.read.schema(full).parquet(f"{root}/{dataset}")
    return frame.where(F.col(SNAPSHOT_COLUMN) == month).select(schema.fieldNames())


def snapshot_counts(spark: SparkSession, root: str, datasets: dict[str, T.StructType]) -> DataFrame:
    """``(snapshot_month, dataset, row_count)`` for every stored snapshot."""
    parts = []
    for name, schema in datasets.items():
        full = T.StructType(list(schema.fields) + [T.StructField(SNAPSHOT_COLUMN, T.StringType())])
        frame = spark.read.schema(full).parquet(f"{root}/{name}")
        parts.append(
            frame.groupBy(SNAPSHOT_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
            .select(SNAPSHOT_COLUMN, F.lit(name).alias("dataset"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_months(df: DataFrame, path: str, month_columns: tuple[str, str] = ("year", "month")) -> None:
    """Upsert the (year, month) partitions present in ``df``; other months stay as stored."""
    _dynamic_overwrite(df, path, list(month_columns))


def replace_month(df: DataFrame, path: str, year: int, month: int) -> None:
    """Make ``df`` the whole content of one stored month; without rows the month ends up empty."""
    df.drop("year", "month").write.mode("overwrite").parquet(f"{path}/year={year}/month={month}")


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A month-partitioned staging table with the given column layout."""
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())
