"""Parquet tables with atomic, crash-safe writes, committed one batch partition at a time.

Rows are written to ``batch_id=N`` and become visible only once a commit marker for N exists. A
job that fails before committing leaves the table unchanged, and its retry overwrites the same
partition. Each table supports a single writer at a time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import Schema, to_ddl, alias_exprs, quote
from lakeferry.sources.frames import from_records
from lakeferry.sources.markers import CommitLog, count_while
from lakeferry.sources.writing import TABLE_CODEC, write_with_metrics


class BatchTable:
    """A table whose rows are appended or replaced in atomic batches.

    A write may record its input offset, as in ``append(rows, stream_batch=7)``. The offset is
    stored in the batch's commit marker, which makes appends idempotent across restarts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._markers = CommitLog(spark, path)

    def batches(self) -> range:
        """Return the active batch ids: the last replacement and all batches appended since."""
        last_commit = self._markers.last()
        return (
            range(last_commit["first"], self._markers.count())
            if last_commit
            else range(0)
        )

    def batches_with_history(self) -> list[int]:
        """Return the ids of active batches that were committed with a file history."""
        history_ranges = self._markers.last().get("with_history", [])
        return [
            batch_id
            for first, last in history_ranges
            for batch_id in range(first, last + 1)
        ]

    def batches_since(self, name: str, min_offset: int) -> range:
        """Return the active batch ids whose monotonic offset ``name`` is at least ``min_offset``."""
        batch_ids = self.batches()

        def has_reached_offset(lookback: int) -> bool:
            return (
                lookback < len(batch_ids)
                and self._markers.read(batch_ids[-1 - lookback])["progress"][name]
                >= min_offset
            )

        return batch_ids[len(batch_ids) - count_while(has_reached_offset) :]

    def next_batch(self) -> int:
        """Return the batch id for the next write."""
        return self._markers.count()

    def progress(self, name: str, default: int = -1) -> int:
        """Return the last progress value committed under ``name``."""
        return self._markers.last().get("progress", {}).get(name, default)

    def folder(self, batch_id: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.path}/batch_id={batch_id}"

    def retired_folders(self) -> list[str]:
        """Return the paths of replaced batches, for a retention job to delete once readers finish."""
        return [self.folder(batch_id) for batch_id in range(self.batches().start)]

    def stage(self, rows: DataFrame, batch_id: int, **metric_exprs: str) -> dict:
        """Write a batch without committing it, and return metrics for validating it."""
        columns = [
            f"CAST({quote(n)} AS {dtype}) AS {quote(n)}"
            for n, dtype in self.schema.items()
        ]
        typed_df = rows.selectExpr(*columns)
        folder = self.folder(batch_id)
        return write_with_metrics(
            typed_df, folder, replace=True, codec=TABLE_CODEC, **metric_exprs
        )

    def publish(
        self,
        batch_id: int,
        *,
        replace: bool = False,
        has_history: bool = False,
        **progress: int,
    ) -> None:
        """Commit a staged batch, either appending to or replacing the earlier batches."""
        last_commit = self._markers.last()
        ranges = [] if replace else list(last_commit.get("with_history", []))
        if has_history:
            ranges.append(
                [
                    (
                        ranges.pop()[0]
                        if ranges and ranges[-1][1] == batch_id - 1
                        else batch_id
                    ),
                    batch_id,
                ]
            )
        commit_metadata = {
            "first": batch_id if replace or not last_commit else last_commit["first"],
            "with_history": ranges,
            "progress": last_commit.get("progress", {}) | progress,
        }
        self._markers.add(batch_id, commit_metadata)

    def append(
        self, rows: DataFrame, notes: Mapping[str, int] = {}, **progress: int
    ) -> None:
        """Append rows unless a ``progress`` offset was already reached; ``notes`` need not increase."""
        if all(offset > self.progress(name) for name, offset in progress.items()):
            batch_id = self.next_batch()
            self.stage(rows, batch_id)
            self.publish(batch_id, **notes, **progress)

    def replace(self, rows: DataFrame, **progress: int) -> int:
        """Overwrite the table with ``rows``, which may be derived from it, and return their count."""
        batch_id = self.next_batch()
        metrics = self.stage(rows, batch_id, row_count="count(*)")
        self.publish(batch_id, replace=True, **progress)
        return metrics["row_count"]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = {**self.schema, "batch_id": "bigint"}
        if not batch_ids:
            return from_records(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table; later writes don't change the result."""
        return self.read_batches(self.batches()).drop("batch_id")

    def count(self) -> int:
        """Return the row count from the Parquet footers."""
        return self.read().count()


class KeyedTable:
    """A merge-on-read table in which upserted rows replace all earlier rows with the same key.

    An upsert writes only its own rows, and reads filter out superseded ones. Batches are compacted
    into one when their count exceeds both ``max_batches`` and the number compacted so far, so
    compaction costs no more than the upserts did. Keys must be non-null and have few rows each.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        max_batches: int = 16,
    ):
        self.revisions = BatchTable(spark, path, schema)
        self.key = key
        self.max_batches = max_batches

    def upsert(
        self, rows: DataFrame, notes: Mapping[str, int] = {}, **progress: int
    ) -> None:
        """Upsert rows by key, unless a ``progress`` offset was already reached."""
        self.revisions.append(rows, notes, **progress)
        batch_ids = self.revisions.batches()
        if len(batch_ids) > max(self.max_batches, batch_ids.start):
            self.revisions.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        batch_ids = self.revisions.batches()
        if len(batch_ids) <= 1:
            return self.revisions.read()
        base = self.revisions.read_batches(batch_ids[:1])
        updates = self.revisions.read_batches(batch_ids[1:])
        latest_batch_per_key = updates.groupBy(self.key).agg(
            *alias_exprs(batch_id="max(batch_id)")
        )
        unchanged = base.join(latest_batch_per_key, self.key, "left_anti")
        latest_updates = updates.join(
            latest_batch_per_key, [self.key, "batch_id"], "left_semi"
        )
        return unchanged.unionByName(latest_updates).select(*self.revisions.schema)
