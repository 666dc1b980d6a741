"""Persistent log of step attempts, used to resume a run after a restart."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lakeferry.functions.sql import to_ddl
from lakeferry.sources import schemas
from lakeferry.sources.filesystem import (
    exists,
    list_names,
    write_text_atomically,
    read_text,
    write_text,
)
from lakeferry.sources.frames import from_records
from lakeferry.sources.warehouse import Warehouse

# A run ID is the UTC start time to the millisecond, so IDs sort chronologically without a counter.
_RUN_ID_FORMAT = "%Y%m%d%H%M%S%f"


def _get_runs_folder(warehouse: Warehouse) -> str:
    return warehouse.folder("audit", "run_steps")


def _read_attempts(warehouse: Warehouse, folder: str) -> DataFrame:
    if not exists(warehouse.spark, folder):
        return from_records(warehouse.spark, [], schemas.RUN_STEPS)
    reader = warehouse.spark.read.schema(to_ddl(schemas.RUN_STEPS))
    return reader.json(folder, recursiveFileLookup=True)


def read_all_attempts(warehouse: Warehouse) -> DataFrame:
    """Read the step attempts of all runs, using the schema the monitoring jobs expect."""
    return _read_attempts(warehouse, _get_runs_folder(warehouse))


class Journal:
    """Log of one run's step attempts, each written to a small JSON file as soon as it ends."""

    def __init__(self, warehouse: Warehouse, run_id: int | None = None):
        self.warehouse = warehouse
        self.run_id = run_id or int(datetime.now(UTC).strftime(_RUN_ID_FORMAT)[:-3])
        self.folder = f"{_get_runs_folder(warehouse)}/{self.run_id}"

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "Journal | None":
        """Return the journal of the latest run, complete or not, or None if there are no runs."""
        run_ids = list_names(warehouse.spark, _get_runs_folder(warehouse))
        return cls(warehouse, int(run_ids[-1])) if run_ids else None

    @property
    def run_at(self) -> datetime:
        """The run's start time, preserved across restarts."""
        return datetime.strptime(str(self.run_id), _RUN_ID_FORMAT).replace(tzinfo=UTC)

    def begin(self) -> None:
        """Write the start marker so that a restart resumes this run."""
        write_text(self.warehouse.spark, f"{self.folder}/_started", "")

    def _entries(self) -> list[list[str]]:
        return [
            name.rsplit(".", 3)
            for name in list_names(self.warehouse.spark, self.folder)
        ]

    def finished_steps(self) -> set[str]:
        """Return the names of the steps that have succeeded."""
        return {step for step, _, outcome, _ in self._entries() if outcome == "success"}

    def durations(self) -> dict[str, float]:
        """Return the duration in seconds of each step's successful attempt, in start order."""
        paths = (
            f"{self.folder}/{'.'.join(e)}" for e in self._entries() if e[2] == "success"
        )
        attempts = [json.loads(read_text(self.warehouse.spark, path)) for path in paths]
        durations = {}
        for attempt in sorted(attempts, key=lambda attempt: attempt["started_at"]):
            start, end = (
                datetime.fromisoformat(attempt[key])
                for key in ("started_at", "ended_at")
            )
            durations[attempt["step_name"]] = (end - start).total_seconds()
        return durations

    def record(self, step: str, started_at: datetime, outcome: str) -> None:
        """Record an attempt that has just ended, with outcome ``success`` or ``failed``."""
        attempt_number = 1 + sum(entry[0] == step for entry in self._entries())
        entry = {
            "attempt_id": uuid.uuid4().int >> 65,
            "run_id": self.run_id,
            "step_name": step,
            "attempt": attempt_number,
            "started_at": started_at.isoformat(),
            "ended_at": datetime.now(UTC).isoformat(),
            "outcome": outcome,
        }
        path = f"{self.folder}/{step}.{attempt_number}.{outcome}.json"
        write_text_atomically(self.warehouse.spark, path, json.dumps(entry))

    def attempts(self) -> DataFrame:
        """Return the attempts recorded for this run so far."""
        return _read_attempts(self.warehouse, self.folder)
