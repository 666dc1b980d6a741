"""Split a raw table into the lake's clean and error folders."""

import logging
import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from lakeferry.functions.sql import alias_exprs, quote
from lakeferry.operators import routing
from lakeferry.operators.gates import MissingColumns
from lakeferry.plans.spec import TableSpec
from lakeferry.session import run_concurrently
from lakeferry.sources.exports import scan_parquet
from lakeferry.sources.folders import Folder
from lakeferry.sources.lake import Lake, Stage
from lakeferry.sources.writing import TABLE_CODEC, write_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformResult:
    """Metrics for a transform run. One rejected row may produce multiple error rows."""

    table_name: str
    null_counts: dict[str, int]
    input_rows: int
    clean_rows: int
    error_rows: int
    rejected_rows: int
    unrouted_rows: int
    seconds: float


def _read_footer_null_counts(folder: Folder) -> dict[str, int | None]:
    """Map each column present in all files to its null count, or None if any footer omits it."""
    footers = folder.footers().filter("file_size > 0")
    # Append one null entry per file so that the null-name group holds the total file count.
    columns = footers.selectExpr(
        "inline(array_append(coalesce(columns, array()), NULL))"
    )
    aggs = alias_exprs(
        files="count(*)", nulls="if(count(nulls) = count(*), sum(nulls), NULL)"
    )
    stats = {row.name: row for row in columns.groupBy("name").agg(*aggs).collect()}
    return {
        name: row.nulls for name, row in stats.items() if row.files == stats[None].files
    }


def _read_validated(
    spark: SparkSession, stage: Stage, spec: TableSpec
) -> tuple[DataFrame, dict]:
    """Return the raw rows and footer null counts; raise if any file lacks an expected column."""
    folder = Folder(spark, stage.locate(spark, spec.name))
    raw_df, null_counts = run_concurrently(
        spark,
        [
            lambda: scan_parquet(spark, folder.path, spec.columns),
            lambda: _read_footer_null_counts(folder),
        ],
    )
    missing_from_files = [name for name in spec.columns if name not in null_counts]
    if missing := [
        name for name in missing_from_files if name not in folder.partitioning
    ]:
        raise MissingColumns(spec.name, missing)
    return raw_df, null_counts


def _count_nulls(df: DataFrame, footer_counts: dict[str, int | None]) -> dict[str, int]:
    """Return null counts per column, scanning only columns without footer statistics."""
    aggs = {
        n: f"count_if({quote(n)} IS NULL)"
        for n in df.columns
        if footer_counts.get(n) is None
    }
    scanned_counts = df.agg(*alias_exprs(**aggs)).first().asDict() if aggs else {}
    return {name: (footer_counts | scanned_counts)[name] for name in df.columns}


def transform(
    spark: SparkSession,
    spec: TableSpec,
    lake: Lake,
    run_at: datetime | None = None,
    source: Stage | None = None,
) -> TransformResult:
    """Validate each raw file's columns, log null counts, then overwrite both output folders.

    Validation uses the Parquet footers. The rows are scanned twice and never shuffled, and
    routing counts are observed during the clean write.

    Args:
        run_at: the timestamp set on every error row; defaults to the current time.
        source: the stage holding the raw files; defaults to the lake's raw zone.
    """
    start_time = time.monotonic()
    raw_df, footer_counts = _read_validated(spark, source or lake.raw, spec)
    null_counts = _count_nulls(raw_df, footer_counts)
    log.info("%s: nulls per raw column %s", spec.name, null_counts)

    aggs = alias_exprs(**routing.route_count_aggregates(spec))
    observation = Observation()
    clean_df = routing.clean_rows(raw_df.observe(observation, *aggs), spec)
    errors_df = routing.error_rows(raw_df, spec, run_at or datetime.now(UTC))
    write_options = {"mode": "overwrite", "compression": TABLE_CODEC}
    run_concurrently(
        spark,
        [
            lambda: clean_df.write.parquet(
                lake.staging.folder(spec.name), **write_options
            ),
            lambda: errors_df.write.parquet(
                lake.errors.folder(spec.name), **write_options
            ),
        ],
    )

    counts = observation.get
    result = TransformResult(
        spec.name, null_counts, **counts, seconds=time.monotonic() - start_time
    )
    log.info("%s: %s in %.2f s", spec.name, counts, result.seconds)
    return result


def quarantine_unrouted(
    spark: SparkSession, spec: TableSpec, lake: Lake, source: Stage | None = None
) -> int:
    """Quarantine the rows that ``transform`` routes to neither output and return their count."""
    raw_df, _ = _read_validated(spark, source or lake.raw, spec)
    unrouted_df = routing.unrouted_rows(raw_df, spec)
    folder = lake.quarantine.folder(spec.name)
    metrics = write_with_metrics(
        unrouted_df, folder, replace=True, row_count="count(*)"
    )
    log.info(
        "%s: %d unrouted rows saved to %s", spec.name, metrics["row_count"], folder
    )
    return metrics["row_count"]
