"""Readers beside a refresh see one whole release; jobs leave no intermediate data behind."""

from __future__ import annotations

import threading
from dataclasses import replace

import pytest

from portolan import schemas as S
from portolan.operators.quality import QualityCheckError
from portolan.plans import warehouse as W
from portolan.sources.folders import Folder
from portolan.sources.releases import Releases
from portolan.sources.tables import LoadError
from portolan.sources.workspace import shared_folder
from tests import builders as B


def inputs(spark, rows: int) -> W.Inputs:
    arrivals = B.arrivals(spark, *[{"arrdate": 20545.0 + i} for i in range(rows)])
    city = ("Springfield", "Ohio", 35.0, 10, 12, 22, 1, 2, 2.5, "OH", "White", 20)
    return W.Inputs(arrivals, B.cities(spark, city), B.dictionaries(spark))


def counts(warehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in W.all_table_counts(warehouse).collect()}


def test_readers_see_the_old_release_or_the_new_one(spark, scratch):
    releases, lake = Releases(spark, scratch), W.Lake(f"{scratch}/lake")
    with pytest.raises(LoadError), releases.reader():
        pass
    W.publish_refresh(inputs(spark, 2), releases, lake)
    seen, stop = [], threading.Event()

    def watch():
        while not stop.is_set():
            with releases.reader() as warehouse:
                found = counts(warehouse)
                seen.append((found["staging_immigrations"], found["immigrants_facts"], found["travel_info"]))

    watcher = threading.Thread(target=watch)
    watcher.start()
    with releases.reader() as opened:
        before = counts(opened)
        W.publish_refresh(inputs(spark, 5), releases, lake)
        with pytest.raises(QualityCheckError):
            W.publish_refresh(replace(inputs(spark, 9), cities=B.cities(spark)), releases, lake)
        assert counts(opened) == before
    stop.set()
    watcher.join()
    with releases.reader() as warehouse:
        assert counts(warehouse)["immigrants"] == 5
    assert set(seen) <= {(2, 2, 2), (5, 5, 5)} and (2, 2, 2) in seen


def test_folders_of_old_releases_are_used_again(spark, scratch):
    for rows in range(1, 5):
        releases = Releases(spark, scratch)  # as a new session each day would
        W.publish_refresh(inputs(spark, rows), releases, W.Lake(f"{scratch}/lake"))
    assert len([name for name in Folder(spark, scratch).names() if name.startswith("release")]) == 2
    with releases.reader() as warehouse:
        assert counts(warehouse)["immigrants"] == 4
    assert Folder(spark, f"{scratch}/readers").names() == []


def test_incomplete_release_is_not_published(spark, scratch):
    releases = Releases(spark, scratch)
    warehouse = releases.prepare()
    warehouse.recreate(S.US_STATES)
    with pytest.raises(LoadError):
        releases.publish(warehouse)


def test_refreshes_leave_only_warehouse_and_lake(spark):
    work = Folder(spark, f"{shared_folder(spark)}/portolan")
    warehouse, lake = W.new_warehouse(spark, "lasting")
    before = set(work.names())
    for rows in (2, 3):
        W.refresh(inputs(spark, rows), warehouse, lake)
    assert set(work.names()) - before == {lake.root.split("/")[-2]} - before
