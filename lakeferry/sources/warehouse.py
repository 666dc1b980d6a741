"""The warehouse: one catalog database per layer, holding typed Parquet tables."""

import threading
import uuid

from pyspark.sql import SparkSession

from lakeferry.functions.sql import Schema, literal, quote
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.external import (
    add_partition,
    create_external_table,
    set_partitions,
)
from lakeferry.sources.monthly import MonthlyTable
from lakeferry.sources.scratch import new_scratch_path


class CatalogTable(BatchTable):
    """A batch table registered in the catalog, with one partition per published batch."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, name: str):
        super().__init__(spark, path, schema)
        self.name = name
        create_external_table(spark, name, path, schema, {"batch_id": "bigint"})
        self._show_batches()

    def publish(self, batch_id: int, **kwargs) -> None:
        super().publish(batch_id, **kwargs)
        if kwargs.get("replace") and batch_id:
            self._show_batches()
        else:
            add_partition(self.spark, self.name, f"batch_id={batch_id}")

    def _show_batches(self) -> None:
        if batch_ids := self.batches():
            set_partitions(
                self.spark,
                self.name,
                (f"batch_id={batch_id}" for batch_id in batch_ids),
            )


class Warehouse:
    """Tables stored by layer under ``root`` and registered as ``<prefix><layer>.<table>``.

    Storage is the source of truth. Opening a table creates it if needed and registers it in the
    catalog, so a persistent metastore is optional.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self._layers: set[str] = set()
        self._tables: dict[tuple[str, str], CatalogTable] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse with a unique root and database name prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def folder(self, layer: str, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{layer}/{table}"

    def table(self, layer: str, table: str, schema: Schema) -> CatalogTable:
        """Open a table that is written in batches."""
        if (layer, table) not in self._tables:
            name = self.qualify(layer, table)
            folder = self.folder(layer, table)
            self._tables[layer, table] = CatalogTable(self.spark, folder, schema, name)
        return self._tables[layer, table]

    def monthly_table(
        self, layer: str, table: str, schema: Schema, column: str, month: str
    ) -> MonthlyTable:
        """Open a table that is partitioned by the SQL expression ``month``."""
        name = self.qualify(layer, table)
        folder = self.folder(layer, table)
        return MonthlyTable(self.spark, folder, schema, name, column, month)

    def qualify(self, layer: str, table: str) -> str:
        """Return the qualified table name, creating the layer's database if it doesn't exist."""
        database = quote(self.prefix + layer)
        with self._lock:
            if layer not in self._layers:
                location = literal(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
                )
                self._layers.add(layer)
        return f"{database}.{quote(table)}"
