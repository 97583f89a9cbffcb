"""Repeatable unique row ids.

An id is a 64-bit hash of the row's values (``portolan.functions.row_key``), so
it is the same on every rerun, whatever the file order, partitioning or month
slice a row was loaded with. Hashes can collide, and at a hundred billion rows
some will. The rows are therefore written once, with the id and a second hash of
the same values. The ids that repeat are found from the id column alone, and the
few rows that hold them get a new id derived from their second hash while the
rows are read. Where none repeat, the written rows are used as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.keys import row_fingerprint, row_key
from portolan.sources.workspace import intermediate_folder

SECOND_KEY, NEW_ID = "_second_key", "_new_id"
OFFERS = 4
"""New ids that a clashing row can choose from; it takes the first that no other row has."""


class DuplicateIdError(RuntimeError):
    """Ids still repeat after re-keying, because the rows themselves repeat."""


def assign_row_ids(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Append ``id_col``: the repeatable hash of ``columns``. Lazy and unchecked."""
    return df.withColumn(id_col, row_key(*columns))


def repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Ids that occur more than once, with their counts."""
    return df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it from there.

    Cuts the lineage, and lets later steps read only the columns they need.
    """
    path = intermediate_folder(df.sparkSession, "keyed-rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_ids(keyed: DataFrame, repeated: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, second key, new id)`` for the rows of ``keyed`` whose id is among the ``repeated`` ones."""
    clashing = keyed.select(id_col, SECOND_KEY).join(repeated, id_col, "left_semi")
    choices = F.array(*[F.xxhash64(F.lit(k), F.col(id_col), F.col(SECOND_KEY)) for k in range(OFFERS)])
    offers = materialize(clashing.select(id_col, SECOND_KEY, F.posexplode(choices).alias("_k", NEW_ID)))
    taken = keyed.select(F.col(id_col).alias(NEW_ID)).join(offers.select(NEW_ID).distinct(), NEW_ID, "left_semi").distinct()
    found = materialize(
        offers.join(taken, NEW_ID, "left_anti").groupBy(id_col, SECOND_KEY).agg(
            F.min_by(NEW_ID, "_k").alias(NEW_ID), F.count(F.lit(1)).alias("_offers")
        )
    )
    if not repeated_ids(found, NEW_ID).isEmpty() or not found.where(F.col("_offers") > OFFERS).isEmpty():
        raise DuplicateIdError(f"ids in {id_col} repeat because whole rows repeat")
    return found.drop("_offers")


def ensure_unique_ids(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Write ``df`` once and make ``id_col`` unique, re-keying clashing rows only.

    ``df`` must hold distinct rows of ``columns``; repeated rows raise
    ``DuplicateIdError``.
    """
    keyed = materialize(df.withColumn(SECOND_KEY, row_fingerprint(*columns)[1]))
    repeated = materialize(repeated_ids(keyed, id_col).select(id_col))
    if repeated.isEmpty():
        return keyed.select(df.columns)
    return (
        keyed.join(new_ids(keyed, repeated, id_col), [id_col, SECOND_KEY], "left")
        .withColumn(id_col, F.coalesce(NEW_ID, id_col)).select(df.columns)
    )


def avoid_ids(rows: DataFrame, earlier: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with a new, repeatable id wherever ``earlier`` rows already use theirs."""
    ids = earlier.select(id_col)
    taken = materialize(
        ids.join(rows.select(id_col), id_col, "left_semi").distinct().withColumn(NEW_ID, F.xxhash64(F.lit("again"), id_col))
    )
    offered = taken.select(F.col(NEW_ID).alias(id_col))
    used = ids.unionByName(rows.select(id_col)).join(offered, id_col, "left_semi")
    if not used.isEmpty() or not repeated_ids(offered, id_col).isEmpty():
        raise DuplicateIdError(f"no free id in {id_col} for rows whose id is taken")
    return rows.join(taken, id_col, "left").withColumn(id_col, F.coalesce(NEW_ID, id_col)).select(rows.columns)


def with_unique_row_ids(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Assign repeatable ids to distinct rows and check them before returning."""
    return ensure_unique_ids(assign_row_ids(df, columns, id_col), columns, id_col)
