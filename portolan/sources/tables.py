"""Warehouse tables in the Spark catalog, stored as Parquet under one folder.

A ``Warehouse`` is a catalog database whose location is a folder of the
caller's choosing. Tables are created from the fixed layouts in
``portolan.schemas`` and loaded by column position, as bulk loads do: a source
with the wrong number of columns is rejected before anything is written, and
values are cast to the table's types by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.quality import table_row_counts
from portolan.schemas import LAYOUTS, Column, TableLayout


class LoadError(ValueError):
    """A source does not fit the table it is loaded into."""


def cast_by_position(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Rename and cast ``df``'s columns to ``layout`` by position."""
    if len(df.columns) != len(layout.columns):
        raise LoadError(
            f"{layout.name} has {len(layout.columns)} columns but the source has {len(df.columns)}"
        )
    return df.select(
        [F.col(f"`{src}`").cast(col.type).alias(col.name) for src, col in zip(df.columns, layout.columns)]
    )


class Warehouse:
    """A catalog database of warehouse tables, each a Parquet folder under ``location``.

    Each table lives at a fixed folder, ``<location>/<table>``, and the catalog
    only points at it. A session that lost its catalog (a restarted driver)
    re-registers the same folders and carries on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """The table's current rows; its file listing is refreshed first.

        Another session (a restarted driver, a concurrent refresh) may have
        rewritten the folder since this session last listed it.
        """
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def _register(self, layout: TableLayout) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layout.name)} ({layout.ddl()})"
            f" USING parquet LOCATION '{self.folder(layout.name)}'"
        )

    def recreate(self, layout: TableLayout) -> None:
        """Drop the table if present and create it empty with its fixed layout."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layout.name)}")
        self._register(layout)
        self.insert(layout.name, self.spark.createDataFrame([], layout.struct()), overwrite=True)

    def create_if_missing(self, layout: TableLayout) -> None:
        """Register the table over its folder, keeping any rows the folder holds."""
        self._register(layout)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` by column position, keeping the rows already present."""
        self.insert(table, df, overwrite=False)

    def insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        layout = LAYOUTS.get(table) or self._layout_of(table)
        cast_by_position(df, layout).write.insertInto(self.name(table), overwrite=overwrite)

    def replace(self, layout: TableLayout, df: DataFrame) -> None:
        """Replace the table's rows with ``df``, creating the table if needed."""
        self.create_if_missing(layout)
        self.insert(layout.name, df, overwrite=True)

    def _layout_of(self, table: str) -> TableLayout:
        fields = self.table(table).schema.fields
        return TableLayout(table, tuple(Column(f.name, f.dataType.simpleString()) for f in fields))

    def row_counts(self, tables) -> DataFrame:
        return table_row_counts({t: self.table(t) for t in tables})
