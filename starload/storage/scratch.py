"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starload.errors import SettingsError
from starload.storage.folder import Folder, TemporaryFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by `spark.checkpoint.dir`."""
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise SettingsError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="starload-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/starload/{prefix}-{uuid.uuid4().hex}"


@cache
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, to limit disk usage in long-running jobs."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _temporary_location(spark: SparkSession) -> str:
    folder = _scoped_folder.get() or _application_folder(spark, shared_folder(spark))
    return f"{folder.location}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to the shared folder and read it back to truncate its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate sizes.
    The files are kept until the application or the enclosing `scratch_scope` exits.
    """
    location = _temporary_location(frame.sparkSession)
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def materialize_parts(
    frame: DataFrame, partition_col: str, n_partitions: int
) -> list[DataFrame]:
    """Like `materialize`, but return one DataFrame per zero-based index in `partition_col`."""
    spark = frame.sparkSession
    location = _temporary_location(frame.sparkSession)
    frame.write.partitionBy(partition_col).parquet(location)
    written = Folder(spark, location).names()
    empty_df = frame.drop(partition_col).limit(0)
    reader = spark.read.schema(empty_df.schema)
    names = [f"{partition_col}={i}" for i in range(n_partitions)]
    return [
        reader.parquet(f"{location}/{name}") if name in written else empty_df
        for name in names
    ]
