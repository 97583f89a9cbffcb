"""Loads that set bad lines aside."""

from __future__ import annotations

import pytest

from portolan.plans.warehouse import new_warehouse
from portolan.schemas import Column, TableLayout
from portolan.sources import rejects
from portolan.sources.rejects import TooManyRejects, files_to_read_whole, load_with_rejects, rejected_lines

LAYOUT = TableLayout("visits", (Column("id", "bigint"), Column("note", "string"), Column("day", "date"), Column("score", "double")))
#: Made up: good lines with quotes, line breaks and blanks, then one of each fault.
GOOD = ['1,"a ""b"", c",2020-01-01,1.5', '2,"two\nlines",,NaN', '3,"",,', "4, x ,2020-02-29,-0.25", '4, x ,2020-02-29,-0.25']
BAD = {"5,short,2020-01-01": "wrong field count", "6,long,,1,2": "wrong field count", "seven,x,,": "not a number", "8,x,,n/a": "not a number", "9,x,2020-02-30,1": "not a date"}


@pytest.fixture()
def visits(spark, tmp_path):
    for i, lines in enumerate((GOOD[:2] + list(BAD), GOOD[2:])):
        (tmp_path / f"part{i}.csv").write_text("\n".join(["id,note,day,score", *lines]) + "\n")
    warehouse, _ = new_warehouse(spark)
    warehouse.recreate(LAYOUT)
    return warehouse, str(tmp_path / "part*.csv")


def test_good_lines_are_loaded_and_bad_ones_kept_with_their_reason(visits, scratch):
    warehouse, path = visits
    load_with_rejects(warehouse, "visits", path, scratch, allowed=len(BAD))
    rows = sorted(warehouse.table("visits").collect(), key=lambda r: r["id"])
    assert [r["note"] for r in rows] == ['a "b", c', "two\nlines", "", " x ", " x "]
    assert [str(r["day"]) for r in rows] == ["2020-01-01", "None", "None", "2020-02-29", "2020-02-29"]
    assert [str(r["score"]) for r in rows] == ["1.5", "nan", "None", "-0.25", "-0.25"]
    found = rejected_lines(warehouse, scratch).collect()
    assert {r["line"]: r["reason"] for r in found} == BAD and all(r["file"].endswith("part0.csv") for r in found)


def test_too_many_bad_lines_load_nothing(visits, scratch):
    warehouse, path = visits
    with pytest.raises(TooManyRejects):
        load_with_rejects(warehouse, "visits", path, scratch, allowed=len(BAD) - 1)
    assert warehouse.table("visits").isEmpty() and rejected_lines(warehouse, scratch).count() == len(BAD)


@pytest.mark.parametrize("allowed", [len(BAD) - 1, len(BAD)])
def test_a_further_load_takes_over_known_rejects_without_searching_the_text(visits, scratch, monkeypatch, allowed):
    warehouse, path = visits
    load_with_rejects(warehouse, "visits", path, f"{scratch}/first")
    first = sorted(map(str, warehouse.table("visits").collect()))
    warehouse.recreate(LAYOUT)
    parsed = []
    monkeypatch.setattr(rejects, "_parsed", lambda *a, f=rejects._parsed: parsed.append(a) or f(*a))
    try:
        load_with_rejects(warehouse, "visits", path, f"{scratch}/second", allowed=allowed, known=f"{scratch}/first")
    except TooManyRejects:
        assert not parsed
    assert sorted(map(str, warehouse.table("visits").collect())) == (first if allowed == len(BAD) else [])
    for folder in ("first", "second"):
        assert {r["line"]: r["reason"] for r in rejected_lines(warehouse, f"{scratch}/{folder}").collect()} == BAD


def test_a_large_file_is_shared_out_among_tasks(spark, scratch, tmp_path):
    # Made up: quotes, but no line breaks within them.
    lines = [f'{i},"a ""{i}"", c",2020-01-01,{"n/a" if i % 10 == 0 else i}' for i in range(1000)]
    (tmp_path / "large.csv").write_text("\n".join(["id,note,day,score", *lines]) + "\n")
    warehouse, _ = new_warehouse(spark)
    warehouse.recreate(LAYOUT)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        load_with_rejects(warehouse, "visits", str(tmp_path), scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    loaded = warehouse.table("visits")
    assert {r["id"]: r["note"] for r in loaded.collect()} == {i: f'a "{i}", c' for i in range(1000) if i % 10}
    assert loaded.count() == 900 and rejected_lines(warehouse, scratch).count() == 100
    assert loaded.select("_metadata.file_path").distinct().count() >= 4


@pytest.mark.parametrize("text, whole", [
    ('1,"a ""b"", c",""\n2,"""x""",y\n', False), ("1,a\r\n2,b\r\n", False), ('1,"a\nb"\n', True), ('1,x"y,"a\nb"\n', True),
    ("1,a\rb\n", True), ("1,a\r\n2,b\n", True), ("1,a\n  \n", True),
])
def test_files_whose_records_may_span_lines_are_found(spark, tmp_path, text, whole):
    # Made-up text with every kind of line end.
    (tmp_path / "part.csv").write_bytes(text.encode())
    assert bool(files_to_read_whole(spark, str(tmp_path))) == whole
