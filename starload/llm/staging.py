"""Helpers to cap an operator's disk usage at that of its largest step and limit Arrow batches."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starload.storage.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BATCH_BYTES = 3 << 20


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as a query finishes, without waiting for garbage collection."""
    return _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about `BATCH_BYTES`. Rows are never split.

    By default, a batch of texts takes tens of megabytes, and an executor holds several copies of it
    in off-heap memory.
    """
    return _override_setting(spark, _ARROW_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialize its result to shared storage and free intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        caller_context = copy_context()
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper
