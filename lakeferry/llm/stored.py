"""Persist the output table of each completed stage so that an interrupted job can resume."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.steps import working_space
from lakeferry.sources.filesystem import (
    exists,
    write_text_atomically,
    qualify_uri,
    read_text,
)
from lakeferry.sources.writing import write_with_metrics


class StageStore:
    """Checkpoint store for pipeline stages.

    A stage is complete once its ``<name>.json`` marker records its table, source and row count.
    Every attempt writes a new table, so nothing is overwritten and partial output is never read.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir.rstrip("/")

    def _marker(self, name: str) -> str:
        return f"{self._folder}/{name}.json"

    def record(self, name: str) -> dict:
        """Return the ``table``, ``source`` and ``row_count`` metadata of a completed stage."""
        return json.loads(read_text(self._spark, self._marker(name)))

    def read(self, name: str) -> DataFrame:
        """Read the output of a completed stage."""
        return self._spark.read.parquet(f"{self._folder}/{self.record(name)['table']}")

    def finish(
        self, name: str, source: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Compute and persist a stage unless it is already complete, then return its output.

        Raises:
            ValueError: the stored stage was computed from a different source.
        """
        source = qualify_uri(self._spark, source)
        if not exists(self._spark, self._marker(name)):
            table = f"{name}-{uuid.uuid4().hex[:12]}"
            with working_space(self._spark):
                metrics = write_with_metrics(
                    compute(), f"{self._folder}/{table}", row_count="count(*)"
                )
            metadata = {"table": table, "source": source, **metrics}
            write_text_atomically(self._spark, self._marker(name), json.dumps(metadata))
        elif (stored_source := self.record(name)["source"]) != source:
            raise ValueError(
                f"{self._folder} holds the stages of {stored_source}, not of {source}"
            )
        return self.read(name)
