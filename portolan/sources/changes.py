"""Backups of a table as changes: the first in full, each later one only what differs.

Rows are told apart by a 128-bit fingerprint of all their values. A backup stores the rows that
the state before lacks, and the fingerprints of those that are gone. A state is put together
again from all rows added up to its month, without those removed since. Storage grows with the
changed rows, and comparing two states reads fingerprints only.

A log names the backups that are finished, and nothing else is ever read. What a stopped run
leaves behind therefore changes no state, and a month can be backed up anew while its earlier
backup still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.keys import row_fingerprint
from portolan.sources.folders import Folder
from portolan.sources.tables import LoadError

BACKUP = "backup"
SINCE, UNTIL = "since", "until"
PRINT = T.StructType([T.StructField("_fp_a", T.LongType()), T.StructField("_fp_b", T.LongType())])
LOG = "snapshot_month string, attempt int, row_count bigint, added bigint, removed bigint"


def _name(entry: Row) -> str:
    """The name of a backup's folders. Names sort by month; every second attempt fills the same folders again."""
    return f"{entry['snapshot_month']}.{entry['attempt'] % 2}"


def _finished(spark: SparkSession, root: str) -> list[Row]:
    """The log's latest entry for each month, oldest month first."""
    if not Folder(spark, f"{root}/log").names():
        return []
    entries = sorted(spark.read.schema(LOG).parquet(f"{root}/log").collect(), key=lambda e: e["attempt"])
    latest = {e["snapshot_month"]: e for e in entries}
    return [latest[month] for month in sorted(latest)]


def _enter(spark: SparkSession, root: str, *entries: tuple) -> None:
    """Adds finished backups to the log."""
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def _read(spark: SparkSession, root: str, part: str, schema: T.StructType, backups: list[Row]) -> DataFrame:
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(BACKUP, T.StringType())])).parquet(f"{root}/{part}")
    return stored.where(F.col(BACKUP).isin([_name(b) for b in backups]))


def _state(spark: SparkSession, root: str, backups: list[Row], schema: T.StructType) -> DataFrame:
    """Rows and fingerprints of the state that the last of ``backups`` holds, given all up to it."""
    added = _read(spark, root, "added", T.StructType([*schema.fields, *PRINT.fields]), backups)
    removed = _read(spark, root, "removed", PRINT, backups).withColumnRenamed(BACKUP, "_gone")
    # A row can come back later, so only a later removal counts.
    gone = (added["_fp_a"] == removed["_fp_a"]) & (added["_fp_b"] == removed["_fp_b"]) & (removed["_gone"] > added[BACKUP])
    return added.join(removed, gone, "left_anti").drop(BACKUP)


def _up_to(spark: SparkSession, root: str, month: str) -> list[Row]:
    backups = [b for b in _finished(spark, root) if b["snapshot_month"] <= month]
    if not backups or backups[-1]["snapshot_month"] != month:
        raise LoadError(f"there is no backup for {month}")
    return backups


def backed_up_months(spark: SparkSession, root: str) -> list[str]:
    """Months with a finished backup, oldest first."""
    return [b["snapshot_month"] for b in _finished(spark, root)]


def back_up_changes(df: DataFrame, root: str, month: str, *later: str) -> None:
    """Back up ``df``, whose rows are all different, as the state of ``month`` ('yyyy-MM').

    Months come in order. The latest one can be backed up again: an equal state stores nothing,
    another one takes the place of the first. A run that stopped midway is simply run again, or
    left out. Only one backup may run at a time.

    With ``later`` months, ``df`` holds the rows of all their states once. ``since`` is the position
    of the first month that has the row, ``until`` that of the next one without it, or the number of
    months. A row that comes back is given again, with a gap between. This stores what backing up
    the states in turn would, but each row is handled once and not for every month that has it.
    """
    if later:
        back_up_changes(df.where(F.col(SINCE) == 0).drop(SINCE, UNTIL), root, month)
        _back_up_later(df, root, [month, *later])
        return
    spark, none = df.sparkSession, T.StructType([])
    backups, keyed, attempt = _finished(spark, root), df.select("*", *row_fingerprint(*df.columns)), 0
    if backups and backups[-1]["snapshot_month"] > month:
        raise LoadError(f"{month} can't be backed up after {backups[-1]['snapshot_month']}")
    if backups and backups[-1]["snapshot_month"] == month:
        same_size = df.count() == backups[-1]["row_count"]
        if same_size and keyed.join(_state(spark, root, backups, none), PRINT.names, "left_anti").isEmpty():
            return
        attempt = backups.pop()["attempt"] + 1
    if backups:
        before, known = _state(spark, root, backups, none), backups[-1]["row_count"]
        added, removed = keyed.join(before, PRINT.names, "left_anti"), before.join(keyed, PRINT.names, "left_anti")
    else:
        added, removed, known = keyed, spark.createDataFrame([], PRINT), 0
    folder, counts = _name(Row(snapshot_month=month, attempt=attempt)), []
    for part, rows in (("added", added.select(keyed.columns)), ("removed", removed.select(PRINT.names))):
        path = f"{root}/{part}/{BACKUP}={folder}"
        rows.write.mode("overwrite").parquet(path)
        counts.append(spark.read.schema(rows.schema).parquet(path).count())
    _enter(spark, root, (month, attempt, known + counts[0] - counts[1], *counts))


def _back_up_later(df: DataFrame, root: str, months: list[str]) -> None:
    """Back up the states of all ``months`` but the first, which is the latest backup."""
    if months != sorted(set(months)):
        raise LoadError(f"months are not in order: {', '.join(months)}")
    spark, names = df.sparkSession, [_name(Row(snapshot_month=m, attempt=0)) for m in months]
    values = [c for c in df.columns if c not in (SINCE, UNTIL)]
    keyed, counts = df.select("*", *row_fingerprint(*values)), []
    for part, change, columns in (("added", SINCE, [*values, *PRINT.names]), ("removed", UNTIL, PRINT.names)):
        path, folder = f"{root}/{part}", F.element_at(F.array(*map(F.lit, names)), F.col(change) + 1)
        rows = keyed.where(F.col(change).between(1, len(months) - 1)).select(*columns, folder.alias(BACKUP))
        for left in {f"{BACKUP}={name}" for name in names[1:]}.intersection(Folder(spark, path).names()):
            # A stopped run has left rows that don't count.
            spark.createDataFrame([], rows.drop(BACKUP).schema).write.mode("overwrite").parquet(f"{path}/{left}")
        rows.write.mode("append").partitionBy(BACKUP).parquet(path)
        written = spark.read.schema(rows.schema).parquet(path).where(F.col(BACKUP).isin(names[1:]))
        counts.append({r[BACKUP]: r["count"] for r in written.groupBy(BACKUP).count().collect()})
    known, entries = _finished(spark, root)[-1]["row_count"], []
    for month, name in zip(months[1:], names[1:]):
        added, removed = (found.get(name, 0) for found in counts)
        known += added - removed
        entries.append((month, 0, known, added, removed))
    _enter(spark, root, *entries)


def restore_state(spark: SparkSession, root: str, month: str, schema: T.StructType) -> DataFrame:
    """The rows of ``month`` exactly as they were backed up."""
    return _state(spark, root, _up_to(spark, root, month), schema).select(schema.names)


def changes_between(spark: SparkSession, root: str, earlier: str, later: str, schema: T.StructType) -> DataFrame:
    """The rows in which two backed-up months differ, with ``change``: 'added' or 'removed'.

    Rows that went and came back in between don't differ. Only the changes since the earlier
    month are compared, never the two states.
    """
    known, backups = _up_to(spark, root, earlier), _up_to(spark, root, later)
    since = backups[len(known):]
    steps = _read(spark, root, "added", PRINT, since).withColumn("step", F.lit(1)).unionByName(
        _read(spark, root, "removed", PRINT, since).withColumn("step", F.lit(-1))
    )
    differing = steps.groupBy(*PRINT.names).agg(F.sum("step").alias("step")).where("step != 0")
    # A row that came back is stored once for each time.
    rows = _read(spark, root, "added", T.StructType([*schema.fields, *PRINT.fields]), backups).join(differing, PRINT.names)
    change = F.when(F.col("step") > 0, "added").otherwise("removed").alias("change")
    return rows.dropDuplicates(PRINT.names).select(*schema.names, change)


def backup_summary(spark: SparkSession, root: str) -> DataFrame:
    """``(snapshot_month, row_count, added, removed)`` per backup."""
    return spark.createDataFrame(_finished(spark, root), LOG).drop("attempt")
