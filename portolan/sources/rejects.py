"""Bulk loads of delimited text that set bad lines aside instead of failing.

A line is bad if it has too few or too many fields, or a value that doesn't fit its column's
type. Bad lines go to a reject table with their reason. If there are more than allowed, nothing
is loaded. The files are parsed twice, so that no copy of the good lines is needed in between.
A further load of the same files, with another limit say, can take over the bad lines found before.

Large files are shared out among tasks. Only a file in which a quoted field holds a line break is
read by one task, as its records don't end where its lines do: deliver such text as many files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.schemas import LAYOUTS, TableLayout
from portolan.sources.tables import LoadError, Warehouse

FIELD_COUNT, NOT_A_NUMBER, NOT_A_DATE = "wrong field count", "not a number", "not a date"
WHOLE_LINE, FILE = "_line", "_file"
#: What the parser puts for a field without quotes or text. Anything a field can hold would make '' null too.
NO_TEXT = "\0"


class TooManyRejects(LoadError):
    """More lines are bad than the load allows; nothing was loaded."""


def _text_options(delimiter: str) -> dict[str, str]:
    return {
        "sep": delimiter, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


def files_to_read_whole(spark: SparkSession, path: str, delimiter: str = ",") -> list[str]:
    """The files in which some record may not be exactly one line.

    These have a quote that isn't closed on its line, a carriage return that doesn't end every line,
    or a line of blanks, which counts as a record only where a file is read whole.
    """
    line, sep = F.col("value"), re.escape(delimiter)
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), f'(^|{sep})"[^"]*"(?={sep}|$)', "")
    unclear = (line.contains('"') & unquoted.contains('"')) | (line.contains("\r") & line.rlike(r"(?s)\r.")) | line.rlike(r"^[\x00-\x20]+$")
    files = spark.read.text(path, lineSep="\n").groupBy(F.col("_metadata.file_path").alias(FILE)).agg(
        F.max(unclear).alias("unclear"), F.min(line.endswith("\r")).alias("all_returns"), F.max(line.endswith("\r")).alias("any_return")
    )
    return [r[FILE] for r in files.where("unclear or all_returns <> any_return").collect()]


def _parsed(warehouse: Warehouse, layout: TableLayout, path: str, delimiter: str, header: bool) -> DataFrame:
    """All fields as text, and the whole line where their number is wrong."""
    fields = ", ".join(f"`{name}` string" for name in layout.names)
    # Every line is split in full: with columns left out, a missing field would go unnoticed.
    options = _text_options(delimiter) | {
        "nullValue": NO_TEXT, "emptyValue": "", "header": str(header), "enforceSchema": "true", "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": WHOLE_LINE, "columnPruning": "false",
    }
    reader = warehouse.spark.read.schema(f"{fields}, {WHOLE_LINE} string").options(**options)
    by_line = reader.csv(path).withColumn(FILE, F.col("_metadata.file_path"))
    whole = files_to_read_whole(warehouse.spark, path, delimiter)
    if not whole:
        return by_line
    by_file = reader.option("multiLine", True).csv(path).withColumn(FILE, F.col("_metadata.file_path"))
    return by_line.where(~F.col(FILE).isin(whole)).unionByName(by_file.where(F.col(FILE).isin(whole)))


def _reason(layout: TableLayout) -> Column:
    """Why a line is bad; null for a good one."""
    reason = F.when(F.col(WHOLE_LINE).isNotNull(), FIELD_COUNT)
    for column in layout.columns:
        if column.type != "string":
            unfit = F.col(f"`{column.name}`").isNotNull() & F.col(f"`{column.name}`").try_cast(column.type).isNull()
            reason = reason.when(unfit, NOT_A_DATE if column.type in ("date", "timestamp") else NOT_A_NUMBER)
    return reason


def rejected_lines(warehouse: Warehouse, rejects: str) -> DataFrame:
    """``(file, line, reason)`` of the lines that a load set aside in the folder ``rejects``."""
    return warehouse.spark.read.schema("file string, line string, reason string").parquet(rejects)


def _with_reasons(warehouse: Warehouse, layout: TableLayout, path: str, delimiter: str, header: bool) -> DataFrame:
    return _parsed(warehouse, layout, path, delimiter, header).withColumn("reason", _reason(layout))


def load_with_rejects(warehouse: Warehouse, table: str, path: str, rejects: str, delimiter: str = ",",
                      header: bool = True, allowed: int | None = None, known: str | None = None) -> None:
    """Append the good lines of the text at ``path`` to ``table``, by column position.

    Bad lines replace what the folder ``rejects`` held, with their text and reason. If there are more than
    ``allowed`` (None: any number), the table stays as it is and ``TooManyRejects`` is raised.

    ``known`` is another folder, with the rejects of an earlier load of the same text into the same columns.
    They are copied from there, so the text is parsed only if its good lines are loaded.
    """
    layout = LAYOUTS.get(table) or warehouse._layout_of(table)
    if known is None:
        lines = _with_reasons(warehouse, layout, path, delimiter, header)
        text = F.coalesce(WHOLE_LINE, F.to_csv(F.struct(*[f"`{name}`" for name in layout.names]), _text_options(delimiter)))
        bad = lines.where("reason is not null").select(F.col(FILE).alias("file"), text.alias("line"), "reason")
    else:
        bad = rejected_lines(warehouse, known)
    bad.write.mode("overwrite").parquet(rejects)
    if allowed is not None and (found := rejected_lines(warehouse, rejects).count()) > allowed:
        raise TooManyRejects(f"{found} bad lines in {path}, {allowed} allowed")
    if known is not None:
        lines = _with_reasons(warehouse, layout, path, delimiter, header)
    warehouse.append(table, lines.where("reason is null").select(*[f"`{name}`" for name in layout.names]))
