"""Releases of a warehouse: readers see one whole refresh, never a mixture of two.

Each refresh fills a folder of its own, while readers stay on the one published last. Creating
one empty file in ``published`` switches all tables at once. A reader keeps the release it has
opened for as long as it likes. Folders that neither the publication nor a reader needs are
filled again by later refreshes, so storage does not grow with their number.

Refreshes run one after another; readers may come and go at any time, from any session.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from portolan.schemas import ALL_TABLES
from portolan.sources.folders import Folder
from portolan.sources.tables import LoadError, Warehouse
from portolan.sources.workspace import new_name

READER_HOURS = 24
"""A reader that has not closed its release after so long counts as gone."""


class Releases:
    """The releases under ``root``, which holds their folders and a log of publications."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._published = Folder(spark, f"{self.root}/published")
        self._readers = Folder(spark, f"{self.root}/readers")
        self._filled: set[str] = set()

    def _current(self) -> tuple[int, str | None]:
        """Number and folder of the latest publication."""
        names = self._published.names()
        if not names:
            return 0, None
        number, folder = names[-1].split("-")
        return int(number), folder

    def _needed(self) -> set[str]:
        """Folders that are published or open."""
        readers = self._readers.names(younger_than=READER_HOURS * 3600)
        return {name.split("-")[0] for name in readers} | {self._current()[1] or ""}

    def prepare(self) -> Warehouse:
        """A warehouse for the next refresh, in a folder that nobody reads."""
        needed = self._needed()
        folder = next(name for name in (f"release{i}" for i in range(len(needed) + 1)) if name not in needed)
        self._filled.add(folder)
        return Warehouse(self.spark, new_name("release"), f"{self.root}/{folder}")

    def publish(self, warehouse: Warehouse) -> None:
        """Make a warehouse from ``prepare``, filled and checked, the one that readers open from now on."""
        missing = [t.name for t in ALL_TABLES if not warehouse.exists(t.name)]
        if missing:
            raise LoadError(f"not published, for lack of the tables {', '.join(missing)}")
        self._published.mark(f"{self._current()[0] + 1:012d}-{warehouse.location.rsplit('/', 1)[1]}")

    @contextmanager
    def reader(self) -> Iterator[Warehouse]:
        """The published warehouse. It stays as it is until the block ends, whatever is published meanwhile."""
        while True:
            number, folder = self._current()
            if folder is None:
                raise LoadError("nothing is published yet")
            claim = new_name(f"{folder}-reader")
            self._readers.mark(claim)
            # A publication since then may have freed the folder before the claim was seen.
            if self._current()[0] == number:
                break
            self._readers.unmark(claim)
        try:
            warehouse = Warehouse(self.spark, new_name("reader"), f"{self.root}/{folder}")
            for layout in ALL_TABLES:
                warehouse.create_if_missing(layout)
            yield warehouse
        finally:
            self._readers.unmark(claim)

    def remove_unneeded(self) -> None:
        """Remove what this object has filled and nobody needs any more; older folders wait for their next use."""
        for folder in self._filled - self._needed():
            Folder(self.spark, f"{self.root}/{folder}").remove()
            self._filled.remove(folder)
