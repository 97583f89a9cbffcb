"""Backups as changes: exact restores, and storage that grows with changed rows only."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from portolan.sources import changes
from portolan.sources.changes import back_up_changes, backup_summary, changes_between, restore_state
from portolan.sources.tables import LoadError

SCHEMA = "id bigint, label string, value double"
STATES = {
    "2020-11": [(1, "a", 1.0), (2, None, float("nan")), (3, "", None)],
    "2020-12": [(1, "a", 1.0), (3, None, None), (4, "b", 0.5)],
    "2021-01": [],
    "2021-02": [(1, "a", 1.0), (3, "", None), (2, None, float("nan"))],
    "2021-03": [(1, "a", 1.0), (3, "", None), (2, None, float("nan"))],
}


def test_every_month_is_restored_exactly(spark, scratch):
    for month, rows in STATES.items():
        for _ in range(2):  # a second run for the same month changes nothing
            back_up_changes(spark.createDataFrame(rows, SCHEMA), scratch, month)
    schema = spark.createDataFrame([], SCHEMA).schema
    for month, rows in STATES.items():
        assert Counter(map(str, restore_state(spark, scratch, month, schema).collect())) == Counter(map(str, spark.createDataFrame(rows, SCHEMA).collect()))
    got = sorted(map(tuple, backup_summary(spark, scratch).collect()))
    assert got == [("2020-11", 3, 3, 0), ("2020-12", 3, 2, 2), ("2021-01", 0, 0, 3), ("2021-02", 3, 3, 0), ("2021-03", 3, 0, 0)]
    assert spark.read.parquet(f"{scratch}/added").count() == 8


def test_months_come_in_order(spark, scratch):
    rows = spark.createDataFrame(STATES["2020-11"], SCHEMA)
    back_up_changes(rows, scratch, "2020-11")
    with pytest.raises(LoadError):
        back_up_changes(rows, scratch, "2020-10")
    with pytest.raises(LoadError):
        restore_state(spark, scratch, "2020-10", rows.schema)


def restored(spark, root, month):
    return sorted(r["id"] for r in restore_state(spark, root, month, spark.createDataFrame([], SCHEMA).schema).collect())


def numbers(spark, *ids):
    return spark.createDataFrame([(i, "x", None) for i in ids], SCHEMA)


def test_a_stopped_backup_changes_no_state(spark, scratch, monkeypatch):
    def back_up_and_stop(df, month):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(changes, "_enter", stop)
            back_up_changes(df, scratch, month)

    def stop(*_):
        raise InterruptedError

    back_up_changes(numbers(spark, 1, 2), scratch, "2020-01")
    back_up_and_stop(numbers(spark, 2, 3, 4), "2020-02")
    assert restored(spark, scratch, "2020-01") == [1, 2]
    back_up_changes(numbers(spark, 1, 5), scratch, "2020-03")  # the stopped month is left out
    assert restored(spark, scratch, "2020-03") == [1, 5]
    back_up_and_stop(numbers(spark, 1, 6), "2020-03")
    assert restored(spark, scratch, "2020-03") == [1, 5]
    for ids in ([1, 6], [1, 7], [1, 7, 8]):
        back_up_changes(numbers(spark, *ids), scratch, "2020-03")
        assert restored(spark, scratch, "2020-03") == ids
    assert [tuple(r) for r in backup_summary(spark, scratch).collect()] == [("2020-01", 2, 2, 0), ("2020-03", 3, 2, 1)]


def test_changes_between_months_leave_out_rows_that_came_back(spark, scratch):
    for month, rows in STATES.items():
        back_up_changes(spark.createDataFrame(rows, SCHEMA), scratch, month)
    schema = spark.createDataFrame([], SCHEMA).schema
    for earlier, later in [("2020-11", "2021-03"), ("2020-11", "2020-12"), ("2020-12", "2021-02"), ("2020-12", "2021-01"), ("2021-02", "2021-02")]:
        before, after = (Counter(map(str, spark.createDataFrame(STATES[m], SCHEMA).collect())) for m in (earlier, later))
        found = changes_between(spark, scratch, earlier, later, schema)
        for change, expected in (("added", after - before), ("removed", before - after)):
            assert Counter(map(str, found.where(F.col("change") == change).drop("change").collect())) == expected, (earlier, later, change)


def test_states_backed_up_at_once_are_stored_as_in_turn(spark, scratch):
    for month, rows in STATES.items():
        back_up_changes(spark.createDataFrame(rows, SCHEMA), f"{scratch}/turn", month)
    periods = [
        (1, "a", 1.0, 0, 2), (1, "a", 1.0, 3, 5), (2, None, float("nan"), 0, 1), (2, None, float("nan"), 3, 5),
        (3, "", None, 0, 1), (3, "", None, 3, 5), (3, None, None, 1, 2), (4, "b", 0.5, 1, 2),
    ]
    once = f"{scratch}/once"
    numbers(spark, 7).write.parquet(f"{once}/added/backup=2021-01.0")  # made up: left by a stopped run
    back_up_changes(spark.createDataFrame(periods, f"{SCHEMA}, since int, until int"), once, *STATES)
    assert backup_summary(spark, once).collect() == backup_summary(spark, f"{scratch}/turn").collect()
    schema = spark.createDataFrame([], SCHEMA).schema
    for month, rows in STATES.items():
        assert Counter(map(str, restore_state(spark, once, month, schema).collect())) == Counter(map(str, spark.createDataFrame(rows, SCHEMA).collect()))
    assert spark.read.parquet(f"{once}/added").count() == 8
