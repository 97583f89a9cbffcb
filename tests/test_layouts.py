"""The filter layout keeps every row and lets each filter skip files."""

from __future__ import annotations

from collections import Counter, defaultdict

from portolan.plans.snapshots import FILTERS, lay_out_staging_for_filters
from portolan.plans.staging import staged_arrivals
from portolan.sources.layouts import write_for_filters


def test_filters_skip_files_and_rows_stay(spark, sf_mid):
    rows, files, read = Counter(), set(), defaultdict(list)
    for r in lay_out_staging_for_filters(spark, sf_mid).collect():
        rows[r["filter_column"]] += r["row_count"]
        files.add(r["files"])
        read[r["filter_column"]].append(r["files_read"])
    assert set(rows.values()) == {staged_arrivals(spark, sf_mid).count()} and set(rows) == set(FILTERS)
    assert len(files) == 1 and 8 < (total := files.pop()) <= 64
    assert all(sum(own) / len(own) <= 0.6 * total for own in read.values())


def test_nulls_and_repeated_rows_are_stored(spark, scratch):
    df = spark.createDataFrame([(None, "a"), (None, None), ("x", "a"), ("x", "a")], "p string, q string")
    write_for_filters(df, scratch, ["p", "q"])
    assert Counter(map(tuple, spark.read.parquet(scratch).collect())) == Counter(map(tuple, df.collect()))
