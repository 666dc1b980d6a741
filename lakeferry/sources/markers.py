"""Marker files that record which of a table's batches are committed."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from lakeferry.sources.filesystem import exists, write_text_atomically, read_text


def count_while(predicate: Callable[[int], bool]) -> int:
    """Count consecutive integers from 0 that satisfy ``predicate``, using exponential search."""
    count, step = 0, 1
    while predicate(count + step - 1):
        count, step = count + step, step * 2
    while step := step // 2:
        count += step * predicate(count + step - 1)
    return count


class CommitLog:
    """One JSON file per committed batch, numbered from 0. The latest holds the table's state.

    Files are probed by name rather than listed, so lookups stay cheap as the log grows.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = f"{table_path}/_markers"
        self._count, self._last = 0, {}

    def count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        start = self._count
        if new_count := count_while(
            lambda offset: exists(self._spark, self._path(start + offset))
        ):
            self._last, self._count = (
                self.read(start + new_count - 1),
                start + new_count,
            )
        return start + new_count

    def read(self, batch_id: int) -> dict:
        """Read a batch's commit metadata."""
        return json.loads(read_text(self._spark, self._path(batch_id)))

    def last(self) -> dict:
        """Return the latest commit metadata, or an empty dict for a new table."""
        self.count()
        return self._last

    def add(self, batch_id: int, description: dict) -> None:
        """Commit a batch, raising ``FileExistsError`` if another writer already committed it."""
        write_text_atomically(
            self._spark, self._path(batch_id), json.dumps(description)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id:012d}.json"
