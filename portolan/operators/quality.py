"""Data-quality reports and gates over warehouse tables.

Each report is a small DataFrame (one row per table or per checked column)
built from one aggregate per table, so a check reads every table once. Gates
collect those few rows and raise, after the report is complete, when a check
fails.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class QualityCheckError(RuntimeError):
    """A warehouse table failed a data-quality check."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, in the given order."""
    return _union(
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    )


def non_empty_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return table_row_counts(tables).withColumn("passed", F.col("row_count") > 0)


def not_null_report(tables: Mapping[str, DataFrame], required: Sequence[tuple[str, str]]) -> DataFrame:
    """``(table_name, column_name, null_count, passed)`` per required column.

    Columns of one table are counted in a single aggregate.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in required:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"),
            )
        )
    report = _union(parts).withColumn("null_count", F.col("null_count").cast("bigint"))
    return report.withColumn("passed", F.col("null_count") == 0)


def reference_report(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Whether child tables find their parents, one row per (child, column, parent, parent column).

    ``orphan_rows`` are child rows whose value no parent row has; ``repeated_keys`` are parent values
    on several parent rows, which a join would multiply. NULL equals NULL. The ``address`` column is
    compared in upper case. Both sides are counted per value in one grouping, so nothing is joined
    and a value shared by a third of the rows is summed before the shuffle.
    """
    parts = []
    for child, column, parent, parent_column in references:
        value = F.upper(column) if column == "address" else F.col(column)
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        children = tables[child].select(value.alias("value"), one.alias("c"), none.alias("p"))
        parents = tables[parent].select(F.col(parent_column).alias("value"), none.alias("c"), one.alias("p"))
        values = children.unionAll(parents).groupBy("value").agg(F.sum("c").alias("c"), F.sum("p").alias("p"))
        parts.append(values.agg(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum("c"), none).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("p") == 0, F.col("c"))), none).alias("orphan_rows"),
            F.count_if(F.col("p") > 1).alias("repeated_keys"),
        ))
    return _union(parts)


def require_tables(spark: SparkSession, names: Sequence[str], qualify=lambda n: n) -> None:
    """Fail, naming it, at the first listed table the catalog does not have."""
    for name in names:
        if not spark.catalog.tableExists(qualify(name)):
            raise QualityCheckError(f"table {name} is missing")


def check_non_empty(report_rows: Sequence) -> None:
    """Raise at the first listed table with zero rows; log counts otherwise."""
    for row in report_rows:
        if not row["passed"]:
            raise QualityCheckError(f"table {row['table_name']} is empty")


def check_not_null(report_rows: Sequence) -> None:
    bad = [f"{r['table_name']}.{r['column_name']} ({r['null_count']} nulls)" for r in report_rows if not r["passed"]]
    if bad:
        raise QualityCheckError("required columns hold nulls: " + ", ".join(bad))


def _describe(row) -> str:
    d = row.asDict()
    where = ".".join(str(d[k]) for k in ("table_name", "column_name") if d.get(k) not in (None, "*"))
    rest = ", ".join(f"{k}={v}" for k, v in d.items() if k not in ("table_name", "column_name", "passed"))
    return f"{where} ({rest})" if where else rest


def gate(report: DataFrame, passed: str = "passed") -> DataFrame:
    """Collect a small report, raise if any row failed, and return it as a DataFrame.

    The returned frame is built from the collected rows, so the checks are not
    recomputed when the caller reads it.
    """
    rows = report.collect()
    failed = [r for r in rows if not r[passed]]
    if failed:
        raise QualityCheckError("quality checks failed: " + "; ".join(_describe(r) for r in failed))
    return report.sparkSession.createDataFrame(rows, report.schema)


def quality_gate_report(tables: Mapping[str, DataFrame], star: Sequence[str],
                        required: Sequence[tuple[str, str]]) -> DataFrame:
    """Non-empty checks for ``star`` tables and not-null checks for ``required`` columns.

    Columns: table_name, check_name, column_name, value, passed.
    """
    non_empty = non_empty_report({n: tables[n] for n in star}).select(
        "table_name",
        F.lit("non_empty").alias("check_name"),
        F.lit("*").alias("column_name"),
        F.col("row_count").alias("value"),
        "passed",
    )
    not_null = not_null_report(tables, required).select(
        "table_name",
        F.lit("not_null").alias("check_name"),
        "column_name",
        F.col("null_count").alias("value"),
        "passed",
    )
    return non_empty.unionByName(not_null)
