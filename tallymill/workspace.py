"""Storage for intermediate data that must survive executor loss.

All data is written under the shared folder configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.filesystem import glob, hadoop_path, join_path, make_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_FINISHED_MARKER = "_FINISHED"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "tallymill", f"{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit."""
    folder = new_folder(spark, label)
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def list_unfinished_folders(spark: SparkSession, work: str) -> list[str]:
    """List the `resumable_folder` run folders under `work` that have no completion marker."""
    return [
        folder
        for folder in glob(spark, join_path(work, "run-*"))
        if not glob(spark, join_path(folder, _FINISHED_MARKER))
    ]


@contextmanager
def resumable_folder(spark: SparkSession, work: str) -> Iterator[str]:
    """Yield a run folder under `work` that is retained on failure so the next run can resume from it.

    On success, a newly created folder is deleted, while a resumed folder is only marked as finished.
    """
    unfinished_folders = list_unfinished_folders(spark, work)
    folder = (
        unfinished_folders[0]
        if unfinished_folders
        else make_folder(spark, join_path(work, f"run-{uuid.uuid4().hex}"))
    )
    yield folder
    make_folder(spark, join_path(folder, _FINISHED_MARKER))
    if not unfinished_folders:
        filesystem, path = hadoop_path(spark, folder)
        filesystem.delete(path, True)
