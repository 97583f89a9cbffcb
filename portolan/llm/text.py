"""Column expressions over document text, and small helpers that several corpus jobs share.

A word is a run of characters other than the space and the control characters
tab to carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.sources.workspace import new_run_folder

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def whole(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """How often the pattern occurs, as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def word_count(text: str) -> Column:
    return matches(whole(text), WORD)


def word_list(text: Column) -> Column:
    """The words in order; an empty array for a text without words."""
    return F.array_remove(F.split(text, SPACE), "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared work folder and read back, which cuts the lineage."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
