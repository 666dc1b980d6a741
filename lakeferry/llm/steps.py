"""Helpers that bound memory and disk usage in long jobs and checkpoint against executor loss."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.scratch import materialize_measured, scratch_scope

ARROW_BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: Counter = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}
_lock = threading.Lock()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    Spark's default suits narrow rows. Each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, which Spark otherwise defers until a GC runs."""
    with _lock:
        if not _active_writers[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _previous_cleanup_settings.pop(spark)
                )


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute aggregate metrics in the same pass."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize_measured(df, label, **metrics)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table under ``spark.checkpoint.dir``, which outlives lost executors."""
    return materialize_with_metrics(df, label)[0]


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized tables are deleted on exit.

    Yields a function that materializes results that must outlive the scope.
    """
    with scratch_scope(spark) as retain:

        def materialize_result(df: DataFrame) -> DataFrame:
            with _eager_shuffle_cleanup(spark):
                return retain(df)

        yield materialize_result
