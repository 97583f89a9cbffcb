"""Where jobs put the data they write: a folder every executor can reach.

Jobs write staging datasets, warehouse tables, snapshots and checkpoints under
the folder the cluster names in ``spark.checkpoint.dir``. Each run takes a new
sub-folder, so runs never overwrite one another's files. Intermediate data of a
job that stores its result goes when the job ends: see ``passing_data``. A machine-local
temporary folder is used only when the session runs in local mode and names no
checkpoint folder, as in tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from portolan.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for the session if needed.

    Raises if a cluster session names no folder: a local folder would not be
    visible to other executors.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; name a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="portolan-")
        spark.conf.set(CHECKPOINT_SETTING, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path for one run of one job, under the shared folder."""
    return f"{shared_folder(spark)}/portolan/{purpose}-{uuid.uuid4().hex[:12]}"


def intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for data that a job reads again itself; see ``passing_data``."""
    folder = new_run_folder(spark, purpose)
    made = _passing.get()
    if made is not None:
        made.append(folder)
    return folder


@contextmanager
def passing_data(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate folders that are made within the block when it ends.

    For jobs that store their result within the block. A DataFrame that is returned unread
    still needs its intermediate data, so jobs that return one don't use this.
    """
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for folder in made:
            Folder(spark, folder).remove()


def new_name(prefix: str) -> str:
    """A catalog-safe unique name, e.g. for a run's warehouse database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
