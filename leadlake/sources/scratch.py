"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leadlake.session import is_local
from leadlake.sources.files import resolve_hadoop_path

# Randomly named folders created by this process. Cleanup never deletes anything else.
_owned_folders: set[str] = set()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadlake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path and register it for cleanup."""
    folder = f"{_get_scratch_root(spark)}/leadlake-{purpose}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives downstream steps
    column pruning and accurate size statistics for choosing a join strategy.
    """
    folder = new_scratch_folder(rows.sparkSession, "staged")
    staged_df = _written(rows, folder)
    _staged_paths[staged_df] = folder
    return staged_df


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. They cannot be read afterwards."""
    for df in staged_dfs:
        _delete_owned_folder(df.sparkSession, _staged_paths.pop(df))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so Spark can delete unused shuffle files before the next large step.

    Spark detects unused shuffles only during JVM garbage collection, which it otherwise requests
    every 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a folder from ``new_scratch_folder`` and delete it on exit."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_owned_folder(spark, folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame and delete its files on exit, so streams do not leak files per batch."""
    with temporary_folder(rows.sparkSession, "staged") as folder:
        yield _written(rows, folder)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, all scratch folders that any thread created while the context was active.

    Wrap the whole job and write its results inside the block, since they may read staged tables.
    """
    existing_folders = set(_owned_folders)
    try:
        yield
    finally:
        for folder in _owned_folders - existing_folders:
            _delete_owned_folder(spark, folder)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_owned_folder(spark: SparkSession, folder: str) -> None:
    _owned_folders.discard(folder)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
