"""Command-line interface. Each command runs one schedulable job and exits with 1 on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeferry.catalog import AREAS, get_all_queries, get_area_queries
from lakeferry.cutover import repair, snapshots
from lakeferry.cutover.hotels import get_current_hotels, propagate_snapshot
from lakeferry.cutover.increments import BookingLayers
from lakeferry.cutover.tables import (
    MONTH_COLUMN,
    bookings_by_month,
    staging_by_month,
    wide_by_month,
)
from lakeferry.cutover.verdict import evaluate_cutover_readiness
from lakeferry.functions.sql import literal
from lakeferry.landing.deliveries import migrate_deliveries
from lakeferry.landing.salvage import salvage_files
from lakeferry.migration import layers
from lakeferry.migration.enrich import build_wide_table
from lakeferry.migration.ingest import ingest, read_export
from lakeferry.migration.report import reconcile
from lakeferry.migration.run import Migration, StepFailed
from lakeferry.migration.star import build_star
from lakeferry.migration.trace import trace_ids
from lakeferry.migration.transform import quarantine_unrouted, transform
from lakeferry.models.rules import suggest_spec
from lakeferry.operators.gates import GateFailed
from lakeferry.plans.spec import TableSpec, Thresholds
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS, TRAVEL_TABLES
from lakeferry.rehearsal.subset import write_subset
from lakeferry.rehearsal.synthetic import write_exports
from lakeferry.session import build_session
from lakeferry.sources.exports import read_table
from lakeferry.sources.lake import Lake
from lakeferry.sources.warehouse import Warehouse
from lakeferry.streaming.base import stream_table
from lakeferry.streaming.changes import (
    EnrichNewBookings,
    ErrorRateGate,
    MergeChanges,
    PendingTimeouts,
)
from lakeferry.streaming.loads import LoadFiles, Transform

log = logging.getLogger("lakeferry")


@dataclass
class CommandContext:
    """A command's parsed arguments and the resources lazily built from them."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.args.lake)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.prefix)

    @cached_property
    def thresholds(self) -> Thresholds:
        return Thresholds(self.args.min_row_ratio, self.args.max_error_rate)

    @cached_property
    def specs(self) -> list[TableSpec]:
        custom_specs = [
            TableSpec.from_json(path.read_text("utf-8")) for path in self.args.spec
        ]
        specs = {spec.name: spec for spec in custom_specs or TRAVEL_TABLES}
        min_rows = dict(getattr(self.args, "min_rows", []))
        unknown_tables = {*self.args.table, *min_rows} - set(specs)
        if unknown_tables:
            raise SystemExit(
                f"No specification for {', '.join(sorted(unknown_tables))}"
            )
        selected = (specs[name] for name in self.args.table or specs)
        return [
            replace(spec, min_rows=min_rows.get(spec.name, spec.min_rows))
            for spec in selected
        ]

    def source(self, table: str) -> DataFrame:
        return read_table(self.spark, self.args.source, table)

    def staged(self, spec: TableSpec) -> DataFrame:
        return layers.staging_table(spec).open(self.warehouse).read()

    def clean_dimensions(self) -> list[DataFrame]:
        return [self.staged(CUSTOMERS), get_current_hotels(self.warehouse)]

    def booking_layers(self) -> BookingLayers:
        return BookingLayers(self.warehouse, *self.clean_dimensions(), self.thresholds)


# Maps each stream name to its (input table, job factory).
STREAMING_JOBS = {
    "load-files": ("booking_files", lambda ctx: LoadFiles(ctx.warehouse)),
    "transform-bookings": ("bookings", lambda ctx: Transform(ctx.warehouse)),
    "merge-changes": ("booking_changes", lambda ctx: MergeChanges(ctx.warehouse)),
    "error-rate-gate": ("booking_changes", lambda ctx: ErrorRateGate(ctx.warehouse)),
    "pending-timeouts": ("booking_changes", lambda ctx: PendingTimeouts(ctx.warehouse)),
    "enrich-new-bookings": (
        "booking_changes",
        lambda ctx: EnrichNewBookings(ctx.warehouse, *ctx.clean_dimensions()),
    ),
}


def _parse_location(text: str) -> str:
    """Return a URI or absolute path, since the catalog resolves relative paths differently."""
    return text.rstrip("/") if ":/" in text else str(Path(text).absolute())


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_min_rows(text: str) -> tuple[str, int]:
    table, min_rows = text.split("=")
    return table, int(min_rows)


_REPEATABLE_ARG = {"action": "append", "default": []}
OPTIONS = {
    "--source": {
        "type": _parse_location,
        "required": True,
        "help": "folder of input tables",
    },
    "--target": {
        "type": _parse_location,
        "required": True,
        "help": "folder to write exports to",
    },
    "--lake": {"type": _parse_location, "required": True, "help": "root of the lake"},
    "--warehouse": {
        "type": _parse_location,
        "required": True,
        "help": "root of the warehouse",
    },
    "--prefix": {"default": "", "help": "start of the warehouse's database names"},
    "--spec": {
        **_REPEATABLE_ARG,
        "type": Path,
        "help": "a table's JSON file; default: the travel tables",
    },
    "--table": {**_REPEATABLE_ARG, "help": "work on this table only"},
    "--min-rows": {**_REPEATABLE_ARG, "type": _parse_min_rows, "metavar": "TABLE=ROWS"},
    "--min-row-ratio": {"type": float, "default": Thresholds.min_row_ratio},
    "--max-error-rate": {"type": float, "default": Thresholds.max_error_rate},
    "--resume": {"action": "store_true", "help": "continue the latest run"},
    "--stop-after": {"metavar": "STEP", "help": "halt after this step"},
    "--retry-seconds": {
        "type": float,
        "default": 120,
        "help": "pause before a step's retry",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the tables instead of appending",
    },
    "--check-columns": {
        "action": "store_true",
        "help": "fail if an export lacks a column",
    },
    "--at": {
        "type": _parse_timestamp,
        "required": True,
        "help": "when to switch; UTC unless it says",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {
        "type": _parse_location,
        "help": "new Parquet folder; default: show the first rows",
    },
    "--share": {"type": float, "default": 0.05, "help": "share of customers to keep"},
    "--seed": {"type": int, "default": 42},
    "--hotels": {"type": int, "default": 50},
    "--customers": {"type": int, "default": 200},
    "--bookings": {"type": int, "default": 500},
    "first_month": {"help": "yyyy-MM"},
    "last_month": {"help": "yyyy-MM"},
    "export": {"help": "name of a table under the source"},
    "stream": {"choices": STREAMING_JOBS},
    "query": {"help": "a name that the list command shows"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--prefix")
_TABLE_OPTIONS = ("--spec", "--table")
_THRESHOLD_OPTIONS = ("--min-row-ratio", "--max-error-rate")

COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[str]]] = {}


def _register_command(name: str, *options: str):
    def decorator(handler: Callable[[CommandContext], None]):
        COMMANDS[name] = (handler, options)
        return handler

    return decorator


@_register_command(
    "migrate",
    *(
        "--source",
        "--lake",
        *_WAREHOUSE_OPTIONS,
        *_TABLE_OPTIONS,
        "--min-rows",
        *_THRESHOLD_OPTIONS,
    ),
    *("--resume", "--stop-after", "--retry-seconds"),
)
def _migrate(ctx: CommandContext) -> None:
    """Ingest, transform, load all layers, build the wide table and reconcile."""
    migration = Migration(
        ctx.args.source,
        ctx.lake,
        ctx.warehouse,
        ctx.specs,
        ctx.thresholds,
        retry_seconds=ctx.args.retry_seconds,
    )
    (migration.resume if ctx.args.resume else migration.run)(ctx.args.stop_after)


@_register_command(
    "ingest", "--source", "--lake", *_TABLE_OPTIONS, "--min-rows", "--check-columns"
)
def _ingest(ctx: CommandContext) -> None:
    """Validate the exports and copy them into the raw zone."""
    ingest(ctx.spark, ctx.args.source, ctx.lake, ctx.specs, ctx.args.check_columns)


@_register_command("transform", "--lake", *_TABLE_OPTIONS)
def _transform(ctx: CommandContext) -> None:
    """Split the raw zone into clean, rejected and unrouted rows."""
    for spec in ctx.specs:
        transform(ctx.spark, spec, ctx.lake)
        quarantine_unrouted(ctx.spark, spec, ctx.lake)


@_register_command("trace", "--lake", *_TABLE_OPTIONS)
def _trace(ctx: CommandContext) -> None:
    """Count staged, partially staged, rejected and lost ids before loading."""
    for spec in ctx.specs:
        trace_ids(ctx.spark, ctx.lake, spec).groupBy(
            "table_name", "fate"
        ).count().show()


@_register_command(
    "load-raw", "--lake", *_WAREHOUSE_OPTIONS, *_TABLE_OPTIONS, "--replace"
)
def _load_raw(ctx: CommandContext) -> None:
    """Load new files from the raw zone; a bad file aborts its table's load."""
    for spec in ctx.specs:
        result = layers.load_raw(ctx.warehouse, ctx.lake.raw, spec, ctx.args.replace)
        result.files.show(truncate=False)


@_register_command(
    "load-staging", "--lake", *_WAREHOUSE_OPTIONS, *_TABLE_OPTIONS, "--replace"
)
def _load_staging(ctx: CommandContext) -> None:
    """Load new files into the staging and error tables, skipping bad files."""
    for spec in ctx.specs:
        for load in (layers.load_staging, layers.load_errors):
            load(ctx.warehouse, ctx.lake, spec, ctx.args.replace).files.show(
                truncate=False
            )


@_register_command("build-wide", *_WAREHOUSE_OPTIONS)
def _build_wide(ctx: CommandContext) -> None:
    """Rebuild the wide table from staging."""
    build_wide_table(ctx.warehouse)


@_register_command("build-star", *_WAREHOUSE_OPTIONS)
def _build_star(ctx: CommandContext) -> None:
    """Update the star schema from staging, preserving existing surrogate keys."""
    build_star(ctx.warehouse, *map(ctx.staged, (BOOKINGS, CUSTOMERS, HOTELS)))


@_register_command(
    "migrate-deliveries", "--source", *_WAREHOUSE_OPTIONS, *_THRESHOLD_OPTIONS
)
def _migrate_deliveries(ctx: CommandContext) -> None:
    """Validate the rows in new booking file deliveries and stage the deliveries that pass."""
    files = ctx.source("booking_files")
    gate_results = migrate_deliveries(ctx.warehouse, files, thresholds=ctx.thresholds)
    gate_results.groupBy("failed_gates").count().show()


@_register_command("salvage", "--source", *_WAREHOUSE_OPTIONS)
def _salvage(ctx: CommandContext) -> None:
    """Recover readable rows from bad booking files into the raw layer."""
    salvage_files(ctx.warehouse, ctx.source("booking_files")).groupBy(
        "fault"
    ).count().show()


@_register_command(
    "reconcile", *_WAREHOUSE_OPTIONS, *_TABLE_OPTIONS, *_THRESHOLD_OPTIONS
)
def _reconcile(ctx: CommandContext) -> None:
    """Reconcile row counts across the loaded layers and report each table's status."""
    reconcile(ctx.warehouse, ctx.specs, ctx.thresholds)


@_register_command("dedupe", *_WAREHOUSE_OPTIONS, *_TABLE_OPTIONS)
def _dedupe(ctx: CommandContext) -> None:
    """Deduplicate staging rows by id and quarantine conflicting versions."""
    for spec in ctx.specs:
        repair.dedupe_staging(ctx.warehouse, spec)


@_register_command("replay-customers", *_WAREHOUSE_OPTIONS)
def _replay_customers(ctx: CommandContext) -> None:
    """Move rejected customers with a recoverable signup date into staging."""
    repair.replay_rejected_customers(ctx.warehouse).groupBy("outcome").count().show()


@_register_command("begin-cutover", *_WAREHOUSE_OPTIONS, *_THRESHOLD_OPTIONS)
def _begin_cutover(ctx: CommandContext) -> None:
    """Load migrated bookings into four month-partitioned layers for incremental updates."""
    ctx.booking_layers().store(layers.raw_table(BOOKINGS).open(ctx.warehouse).read())


@_register_command(
    "apply-changes", "--source", *_WAREHOUSE_OPTIONS, *_THRESHOLD_OPTIONS
)
def _apply_changes(ctx: CommandContext) -> None:
    """Apply a full or partial change log to all four layers and reconcile them."""
    booking_layers = ctx.booking_layers()
    booking_layers.apply(ctx.source("booking_changes"))
    booking_layers.reports.read().orderBy("load_round", ascending=False).show()


@_register_command("apply-hotels", "--source", *_WAREHOUSE_OPTIONS)
def _apply_hotels(ctx: CommandContext) -> None:
    """Propagate new hotel snapshots to the cutover wide table."""
    exports = ctx.source("hotel_snapshots")
    bookings = staging_by_month(ctx.warehouse).read()
    for snapshot_date in snapshots.get_snapshot_dates(exports):
        hotels = exports.filter(f"snapshot_date = {literal(snapshot_date)}")
        propagate_snapshot(
            ctx.warehouse, snapshot_date, hotels, bookings, ctx.staged(CUSTOMERS)
        )


@_register_command("verdict", "--at", "--source", *_WAREHOUSE_OPTIONS)
def _check_cutover_readiness(ctx: CommandContext) -> None:
    """Report cutover readiness per month by comparing the cutover bookings to a fresh export."""
    target = bookings_by_month(ctx.warehouse).read().drop(MONTH_COLUMN)
    source = ctx.source("bookings")
    changes = ctx.source("booking_changes")
    evaluate_cutover_readiness(ctx.warehouse, source, target, changes, ctx.args.at)


@_register_command("repair", "--source", *_WAREHOUSE_OPTIONS)
def _repair(ctx: CommandContext) -> None:
    """Rewrite the monthly partitions where the cutover bookings differ from the export."""
    report = repair.repair_months(
        bookings_by_month(ctx.warehouse), ctx.source("bookings")
    )
    report.groupBy("repair_action").count().show()


@_register_command(
    "backfill", "first_month", "last_month", "--source", *_WAREHOUSE_OPTIONS
)
def _backfill(ctx: CommandContext) -> None:
    """Backfill a range of months in the cutover wide table from the export."""
    months = (ctx.args.first_month, ctx.args.last_month)
    wide = wide_by_month(ctx.warehouse)
    repair.backfill_wide_table(
        wide, *months, ctx.source("bookings"), *ctx.clean_dimensions()
    )


@_register_command("apply-snapshots", "--source", *_WAREHOUSE_OPTIONS)
def _apply_snapshots(ctx: CommandContext) -> None:
    """Apply new snapshots to the SCD Type 2 hotel dimension."""
    snapshots.apply_snapshots(
        snapshots.history_table(ctx.warehouse), ctx.source("hotel_snapshots")
    )


@_register_command("stream", "stream", "--source", *_WAREHOUSE_OPTIONS, "--every")
def _run_stream(ctx: CommandContext) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    table, job_factory = STREAMING_JOBS[ctx.args.stream]
    stream_df = stream_table(ctx.spark, ctx.args.source, table)
    job_factory(ctx).start(stream_df, ctx.args.every).awaitTermination()


@_register_command(
    "generate", "--target", "--hotels", "--customers", "--bookings", "--seed"
)
def _generate(ctx: CommandContext) -> None:
    """Write synthetic exports with known defects."""
    args = ctx.args
    write_exports(
        ctx.spark, args.target, args.hotels, args.customers, args.bookings, args.seed
    )


@_register_command("subset", "--source", "--target", "--share", "--seed")
def _subset(ctx: CommandContext) -> None:
    """Write a sample of the exports for a trial migration."""
    write_subset(
        ctx.spark, ctx.args.source, ctx.args.target, ctx.args.share, ctx.args.seed
    )


@_register_command("suggest-spec", "export", "--source")
def _suggest_spec(ctx: CommandContext) -> None:
    """Print a draft table spec inferred from an export, for use with --spec."""
    draft = suggest_spec(
        read_export(ctx.spark, ctx.args.source, ctx.args.export), ctx.args.export
    )
    log.info("Suggested %s", draft.thresholds)
    print(draft.spec.to_json())


@_register_command("query", "query", "--source", "--output")
def _run_query(ctx: CommandContext) -> None:
    """Run a built-in query on a directory of input tables."""
    if ctx.args.query not in get_all_queries():
        raise SystemExit(f"There is no query named {ctx.args.query}")
    result = get_all_queries()[ctx.args.query](ctx.spark, ctx.args.source)
    if ctx.args.output:
        result.write.parquet(ctx.args.output)
    else:
        result.show(truncate=60)


@_register_command("list")
def _list_queries(_: CommandContext) -> None:
    """List the built-in queries."""
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:<28}{query.__doc__}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="lakeferry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        COMMANDS[args.command][0](CommandContext(args))
    except (GateFailed, StepFailed) as exc:
        log.error("%s", exc)
        return 1
    return 0
