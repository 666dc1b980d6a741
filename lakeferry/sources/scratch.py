"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.filesystem import create_temporary_folder, temporary_folder
from lakeferry.sources.writing import save, save_with_metrics

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    with _lock:
        if scratch_root not in _application_folders:
            _application_folders[scratch_root] = create_temporary_folder(
                spark, scratch_root
            )
        return _application_folders[scratch_root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the scope or application exits."""
    return f"{_scope.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch data created within the context on exit, even after an exception.

    Yields a function that materializes a DataFrame outside the scope so that it survives cleanup.
    """
    retained_path = new_scratch_path(spark, "kept")
    with temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield lambda rows: save(rows, f"{retained_path}/{uuid.uuid4().hex[:12]}")
        finally:
            _scope.reset(token)


def materialize_measured(
    rows: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    return save_with_metrics(
        rows, new_scratch_path(rows.sparkSession, label), **metrics
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    The written table survives executor loss, supports column pruning, and gives the optimizer
    accurate size statistics.
    """
    return save(rows, new_scratch_path(rows.sparkSession, label))
