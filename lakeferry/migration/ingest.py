"""Check that legacy exports exist and have enough rows, then copy them to the lake's raw zone."""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import Schema
from lakeferry.operators.gates import GateFailed, require_columns
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import TRAVEL_TABLES
from lakeferry.session import run_concurrently
from lakeferry.sources.exports import resolve_export_path, scan_parquet
from lakeferry.sources.filesystem import is_within
from lakeferry.sources.lake import Lake
from lakeferry.sources.writing import TABLE_CODEC

log = logging.getLogger(__name__)

MIN_ROWS_PER_FILE = 30_000

# Ingest status for the errors Spark raises on a missing path or a folder without data files.
_STATUS_BY_ERROR = {"PATH_NOT_FOUND": "MISSING", "UNABLE_TO_INFER_SCHEMA": "EMPTY"}


@dataclass
class IngestResult:
    """The outcome of ingesting one export: COPIED, MISSING, EMPTY, TOO_FEW or NOT_RUN."""

    table_name: str
    min_rows: int
    source_rows: int | None = None
    status: str = "NOT_RUN"
    copied_rows: int = 0


class IngestFailed(GateFailed):
    """Raised when an export fails validation. ``results`` holds the outcome for every table."""

    def __init__(self, failed: IngestResult, results: list[IngestResult]):
        super().__init__(
            f"The export of {failed.table_name} is {failed.status}: "
            f"{failed.source_rows or 0} rows where at least {failed.min_rows} are expected"
        )
        self.results = results


def read_export(
    spark: SparkSession, source: str, table: str, schema_hints: Schema = {}
) -> DataFrame:
    """Read a raw export with the merged schema of its files and any Hive partition columns."""
    return scan_parquet(spark, resolve_export_path(spark, source, table), schema_hints)


def copy_to_raw(export: DataFrame, row_count: int, lake: Lake, table: str) -> int:
    """Overwrite a table's raw folder with the export and return the row count read back from it.

    A single large export file is split into one file per core on write, without a shuffle, so
    that downstream steps can use the whole cluster.
    """
    spark = export.sparkSession
    start_time = time.monotonic()
    target_path = lake.raw.folder(table)
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    writer = export.write.option(
        "maxRecordsPerFile", max(rows_per_core, MIN_ROWS_PER_FILE)
    )
    writer.mode("overwrite").parquet(target_path, compression=TABLE_CODEC)
    copied_rows = spark.read.schema(export.schema).parquet(target_path).count()
    elapsed_seconds = time.monotonic() - start_time
    log.info(
        "%s: copied %d rows to %s in %.2f s",
        table,
        copied_rows,
        target_path,
        elapsed_seconds,
    )
    return copied_rows


def _gate(
    spark: SparkSession, source: str, spec: TableSpec, result: IngestResult
) -> DataFrame | None:
    """Validate an export, record the outcome in ``result`` and return the export if it passed."""
    try:
        export = read_export(spark, source, spec.name, spec.columns)
    except AnalysisException as error:
        if error.getCondition() not in _STATUS_BY_ERROR:
            raise
        result.status = _STATUS_BY_ERROR[error.getCondition()]
        result.source_rows = 0 if result.status == "EMPTY" else None
        return None
    result.source_rows = export.count()
    if result.source_rows >= max(result.min_rows, 1):
        return export
    result.status = "TOO_FEW" if result.source_rows else "EMPTY"
    return None


def ingest(
    spark: SparkSession,
    source: str,
    lake: Lake,
    specs: Sequence[TableSpec] = TRAVEL_TABLES,
    check_columns: bool = False,
) -> list[IngestResult]:
    """Copy the exports under ``source`` that meet their spec's ``min_rows`` to the raw zone.

    Exports are validated in order using only Parquet footers. On the first failure, that table
    and all later ones are left untouched, and ``IngestFailed`` is raised after the earlier tables
    are copied. Nothing is copied if an export's files have conflicting column types.

    Args:
        check_columns: also fail before copying anything if a spec's column is missing from both
            the export's files and its partition columns.
    """
    if is_within(spark, source, lake.raw.url):
        raise ValueError(
            f"Copying from {source} would overwrite it: it is in the raw zone"
        )
    results = [IngestResult(spec.name, spec.min_rows) for spec in specs]
    copy_tasks = []
    for spec, result in zip(specs, results):
        export = _gate(spark, source, spec, result)
        if export is None:
            break
        if check_columns:
            require_columns(export, spec.name, spec.columns)
        copy_tasks.append(
            partial(copy_to_raw, export, result.source_rows, lake, result.table_name)
        )
    for result, copied_rows in zip(results, run_concurrently(spark, copy_tasks)):
        result.status, result.copied_rows = "COPIED", copied_rows
    if len(copy_tasks) < len(results):
        raise IngestFailed(results[len(copy_tasks)], results)
    return results
