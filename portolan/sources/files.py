"""File sources and sinks: Parquet datasets, delimited text, templated paths.

Writes go out in parallel, one file per task; nothing is funnelled through a
single writer. Overwrites use Spark's own ``overwrite`` save mode, which
replaces what the target folder held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.tables import LoadError, Warehouse, cast_by_position
from portolan.schemas import LAYOUTS


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                   infer_schema: bool = True, schema=None) -> DataFrame:
    """Delimited text with a header line; types are inferred unless ``schema`` is given.

    Inference costs an extra pass over the files; pass ``schema`` for large
    extracts. Empty fields read as NULL; quoted values keep their blanks.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing whatever the folder held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as delimited text, quoting where needed and leaving NULLs empty."""
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def render_path(template: str, params: Mapping[str, object]) -> str:
    """Fill ``{placeholders}`` of a path template from run parameters; a missing one fails by name."""
    try:
        return template.format(**params)
    except KeyError as missing:
        raise LoadError(f"{template} needs the run parameter {missing}") from missing


def load_parquet_into(warehouse: Warehouse, table: str, path: str,
                      params: Mapping[str, object] | None = None) -> None:
    """Append the Parquet dataset at ``path`` to ``table`` by column position.

    With ``params``, ``path`` is a template and each ``{placeholder}`` takes the run's value.
    """
    path = path if params is None else render_path(path, params)
    warehouse.append(table, warehouse.spark.read.parquet(path))


def load_delimited_into(warehouse: Warehouse, table: str, path: str, delimiter: str = ",",
                        ignore_headers: int = 1, params: Mapping[str, object] | None = None) -> None:
    """Append delimited text to ``table`` by column position.

    The text is parsed with the table's own schema in fail-fast mode, so a
    line with the wrong number of fields, or a value that does not parse as
    its column's type, fails the load before anything is written. Spark can
    skip at most one header line. ``params`` fill the placeholders of ``path``, as above.
    """
    path = path if params is None else render_path(path, params)
    if ignore_headers not in (0, 1):
        raise ValueError("only zero or one header line can be skipped")
    layout = LAYOUTS.get(table) or warehouse._layout_of(table)
    frame = (
        warehouse.spark.read.schema(layout.struct())
        .option("sep", delimiter)
        .option("header", ignore_headers == 1)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    warehouse.append(table, cast_by_position(frame, layout))
