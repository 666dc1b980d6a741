"""Orchestrate the full migration as a single restartable job."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from lakeferry.migration import layers
from lakeferry.migration.enrich import build_wide_table
from lakeferry.migration.ingest import ingest
from lakeferry.migration.journal import Journal
from lakeferry.migration.report import reconcile
from lakeferry.migration.transform import transform
from lakeferry.plans.spec import TableSpec, Thresholds
from lakeferry.plans.travel import TRAVEL_TABLES
from lakeferry.session import run_concurrently
from lakeferry.sources.lake import Lake
from lakeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Steps = dict[str, Callable[[], object]]


class StepFailed(Exception):
    """Raised when a step exhausts its retries. Downstream steps are not run."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"Step {step} failed: {cause}")
        self.step = step


@dataclass(frozen=True)
class Migration:
    """Migrates the exports under ``source`` through the lake into the warehouse.

    Every step overwrites its output, so rerunning a step or the full migration is idempotent.

    Attributes:
        specs: the table specs, including validation rules and minimum row counts.
        thresholds: the SLO thresholds that the final report checks each table against.
        retries: the maximum number of retries for a failed step, ``retry_seconds`` apart.
        feed_id: identifies this source in the audit tables.
    """

    source: str
    lake: Lake
    warehouse: Warehouse
    specs: Sequence[TableSpec] = TRAVEL_TABLES
    thresholds: Thresholds = Thresholds()
    retries: int = 1
    retry_seconds: float = 0
    feed_id: int = 0

    def run(self, stop_after: str | None = None) -> Journal:
        """Start a new run, optionally stopping after a named step, e.g. to inspect its output."""
        return self._proceed(Journal(self.warehouse), stop_after)

    def resume(self, stop_after: str | None = None) -> Journal:
        """Resume the latest run, skipping completed steps, or start a new run if none exists."""
        journal = Journal.latest(self.warehouse) or Journal(self.warehouse)
        return self._proceed(journal, stop_after)

    def _phases(self, journal: Journal) -> list[Steps]:
        """Return the phases in execution order. Steps within a phase are independent."""
        warehouse = self.warehouse
        lake = self.lake
        spark = self.warehouse.spark

        def build_steps(prefix: str, job: Callable[[TableSpec], object]) -> Steps:
            return {f"{prefix}_{spec.name}": partial(job, spec) for spec in self.specs}

        has_travel_tables = {spec.name for spec in TRAVEL_TABLES} <= {
            spec.name for spec in self.specs
        }
        report = partial(
            reconcile, warehouse, self.specs, self.thresholds, journal, self.feed_id
        )
        return [
            {"ingest": partial(ingest, spark, self.source, lake, self.specs)},
            build_steps(
                "transform", partial(transform, spark, lake=lake, run_at=journal.run_at)
            ),
            build_steps(
                "load_raw", partial(layers.load_raw, warehouse, lake.raw, replace=True)
            ),
            build_steps(
                "load_staging",
                partial(layers.load_staging, warehouse, lake, replace=True),
            )
            | build_steps(
                "load_errors",
                partial(layers.load_errors, warehouse, lake, replace=True),
            ),
            (
                {"build_analytics": partial(build_wide_table, warehouse)}
                if has_travel_tables
                else {}
            ),
            {"final_report": report},
        ]

    def _proceed(self, journal: Journal, stop_after: str | None) -> Journal:
        phases = self._phases(journal)
        finished_steps = journal.finished_steps()
        if stop_after and not any(stop_after in phase for phase in phases):
            raise ValueError(f"There is no step named {stop_after}")
        journal.begin()
        layers.create_layers(self.warehouse, self.specs)
        for phase in phases:
            step_names = list(phase)
            if stop_after in phase:
                step_names = step_names[: step_names.index(stop_after) + 1]
            jobs = [
                partial(self._attempt, journal, name, phase[name])
                for name in step_names
                if name not in finished_steps
            ]
            run_concurrently(self.warehouse.spark, jobs)
            if stop_after in phase:
                log.info("Run %d halted after %s", journal.run_id, stop_after)
                break
        return journal

    def _attempt(self, journal: Journal, name: str, step: Callable[[], object]) -> None:
        for retries_left in range(self.retries, -1, -1):
            started_at = datetime.now(UTC)
            try:
                step()
            except Exception as error:
                journal.record(name, started_at, "failed")
                if not retries_left:
                    raise StepFailed(name, error) from error
                log.warning("Step %s failed and will be tried again: %s", name, error)
                time.sleep(self.retry_seconds)
            else:
                journal.record(name, started_at, "success")
                return
