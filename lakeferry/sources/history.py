"""Persistent history of the source files loaded into a table."""

from pyspark.sql import DataFrame

from lakeferry.functions.sql import Schema
from lakeferry.sources.batches import BatchTable


class LoadHistory:
    """Per-file load results, stored alongside a table's batches.

    The history has no commit log of its own. Results are committed together with their data
    batch, so the two stay consistent if a job is interrupted.
    """

    def __init__(self, table: BatchTable, schema: Schema):
        self._table = table
        self._results = BatchTable(table.spark, f"{table.path}_history", schema)

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's load results."""
        return self._results.folder(batch_id)

    def stage(self, results_df: DataFrame, batch_id: int, **metrics: str) -> dict:
        """Stage the load results for a batch that the table has not yet published."""
        return self._results.stage(results_df, batch_id, **metrics)

    def publish(self, batch_id: int, replace: bool = False) -> None:
        """Atomically commit a staged batch and its load results."""
        self._table.publish(batch_id, replace=replace, has_history=True)

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read load results, with batch IDs, for the given batches (default: all current ones)."""
        if batch_ids is None:
            batch_ids = self._table.batches_with_history()
        return self._results.read_batches(batch_ids)

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite the table, preserving its load history so that files aren't reloaded."""
        if not self._table.batches_with_history():
            self._table.replace(df)
            return
        batch_id = self._table.next_batch()
        self.stage(self.read(), batch_id)
        self._table.stage(df, batch_id)
        self.publish(batch_id, replace=True)
