"""Reconcile row counts across the loaded layers and evaluate each table against its SLO."""

import logging
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from lakeferry.functions.sql import alias_exprs
from lakeferry.migration.enrich import WIDE_TABLE
from lakeferry.migration.journal import Journal
from lakeferry.migration.layers import error_table, get_layer_tables, count_rows
from lakeferry.monitoring.audit import (
    save_counts,
    save_dashboard_series,
    save_gate_records,
)
from lakeferry.operators.gates import (
    ERROR_RATE,
    ROW_RATIO,
    build_gate_records,
    slo_verdict_sql,
)
from lakeferry.plans.spec import TableSpec, Thresholds
from lakeferry.plans.travel import TRAVEL_TABLES
from lakeferry.session import run_concurrently
from lakeferry.sources import schemas
from lakeferry.sources.filesystem import write_text
from lakeferry.sources.frames import from_records
from lakeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Format of the run's UTC start time in the report title and file name.
RUN_STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"


def get_layer_counts(
    warehouse: Warehouse, specs: Sequence[TableSpec], journal: Journal, feed_id: int = 0
) -> DataFrame:
    """Return the run's source, staging and error row counts per table, plus ``analytics_rows``."""
    row_counts = count_rows(warehouse, [*get_layer_tables(specs), WIDE_TABLE])
    # IDs increase over time, so reconciling a run again supersedes its earlier counts.
    first_count_id = time.time_ns() // 1000
    records = [
        {
            "count_id": first_count_id + index,
            "run_id": journal.run_id,
            "feed_id": feed_id,
            "run_at": journal.run_at,
            "table_name": spec.name,
            "source_rows": row_counts["raw", spec.name],
            "staging_rows": row_counts["staging", spec.name],
            "error_rows": row_counts["errors", error_table(spec).name],
            "analytics_rows": row_counts[WIDE_TABLE.layer, WIDE_TABLE.name],
        }
        for index, spec in enumerate(specs)
    ]
    schema = {**schemas.RUN_COUNTS, "analytics_rows": "bigint"}
    return from_records(warehouse.spark, records, schema)


def render_report(
    report: Sequence[Row],
    timestamp: str,
    thresholds: Thresholds,
    durations: Mapping[str, float],
) -> str:
    """Render the report as human-readable text. Rates are rounded only for display."""
    row_format = "{:<16}{:>16}{:>16}{:>16}{:>11}{:>12}  {}"
    lines = [
        f"Migration report {timestamp} UTC",
        row_format.format(
            "table", "source", "staging", "errors", "row ratio", "error rate", "verdict"
        ),
    ]
    for row in report:
        counts = (
            f"{count:,}"
            for count in (row.source_rows, row.staging_rows, row.error_rows)
        )
        rates = (f"{rate:.2f}" for rate in (row.row_ratio, row.error_rate))
        lines.append(row_format.format(row.table_name, *counts, *rates, row.slo))
    lines.append(
        f"A table passes with a row ratio of at least {thresholds.min_row_ratio} "
        f"and an error rate of at most {thresholds.max_error_rate}."
    )
    lines.append(f"Rows in {WIDE_TABLE.name}: {report[0].analytics_rows:,}")
    lines += [
        f"Step {step:<27}{seconds:>10.1f} s" for step, seconds in durations.items()
    ]
    return "\n".join(lines) + "\n"


def reconcile(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = TRAVEL_TABLES,
    thresholds: Thresholds = Thresholds(),
    journal: Journal | None = None,
    feed_id: int = 0,
) -> DataFrame:
    """Reconcile layer row counts and return one SLO result per table. A failed SLO does not raise.

    The counts, the results of both quality gates, the dashboard series and a text report are saved
    to the audit layer under the run's UTC timestamp.

    Args:
        journal: the journal of the run to reconcile. If omitted, the report gets a new run ID.
        feed_id: distinguishes this source's runs when audit tables are queried together.
    """
    journal = journal or Journal(warehouse)
    counts_df = get_layer_counts(warehouse, specs, journal, feed_id)
    run_concurrently(
        warehouse.spark,
        [
            lambda: save_counts(warehouse, counts_df.coalesce(1)),
            lambda: save_gate_records(warehouse, counts_df.coalesce(1), thresholds),
            lambda: save_dashboard_series(
                warehouse, counts_df, journal.attempts(), thresholds
            ),
        ],
    )
    for record in build_gate_records(counts_df, thresholds).collect():
        level = logging.INFO if record.status == "PASSED" else logging.WARNING
        log.log(
            level,
            "%s %s %s: %s",
            record.table_name,
            record.status,
            record.gate,
            record.message,
        )

    report_df = counts_df.select(
        "table_name",
        "source_rows",
        "staging_rows",
        "error_rows",
        *alias_exprs(
            row_ratio=f"coalesce({ROW_RATIO}, 0)",
            error_rate=f"coalesce({ERROR_RATE}, 0)",
            slo=slo_verdict_sql(thresholds),
        ),
        "analytics_rows",
        "run_at",
    )
    timestamp = journal.run_at.strftime(RUN_STAMP_FORMAT)
    text = render_report(
        report_df.collect(), timestamp, thresholds, journal.durations()
    )
    write_text(
        warehouse.spark, f"{warehouse.folder('audit', 'reports')}/{timestamp}.txt", text
    )
    log.info("%s", text)
    return report_df
