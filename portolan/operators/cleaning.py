"""Generic cleaning steps: rename, keep-and-cast, fill missing text, deduplicate.

Each step is a ``DataFrame -> DataFrame`` function built from native
expressions, so the whole cleaning chain compiles into a few code-generated
stages with a single shuffle (the deduplication).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.casting import to_type
from portolan.schemas import NOT_PROVIDED


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping and keep all other columns; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def keep_and_cast(df: DataFrame, working_types: Iterable[tuple[str, str]]) -> DataFrame:
    """Keep the named columns, in order, each cast leniently to its working type."""
    return df.select([to_type(F.col(name), t).alias(name) for name, t in working_types])


def fill_missing_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL with 'not provided' in text columns; numbers and '' stay as they are."""
    subset = list(columns) if columns is not None else None
    return df.na.fill(NOT_PROVIDED, subset=subset)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication with NULLs equal.

    Planned as a partial aggregate before the shuffle and a final one after,
    so a value repeated millions of times is collapsed on the map side and
    never lands whole in one task.
    """
    return df.distinct()
