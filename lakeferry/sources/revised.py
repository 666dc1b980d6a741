"""A merge-on-read monthly table that replaces rows by key without rewriting its files.

Changes span all months, so rewriting the affected partitions would rewrite the whole table.
Instead, new rows are appended to a revisions table with a delete marker per key, and readers
filter out superseded rows. Revisions are periodically compacted into the base table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from lakeferry.functions.sql import Schema, join_quoted_names, alias_exprs, quote
from lakeferry.operators.listed import bloom_anti_join
from lakeferry.operators.skew import spread_join
from lakeferry.sources.warehouse import Warehouse

MAX_REVISIONS = 16
# About 25 MB as a hash table; one job may read several revised tables at once.
MAX_BROADCAST_KEYS = 500_000


class RevisedTable:
    """A base table, ``<table>_stored``, merged on read with the changes in ``<table>_revisions``.

    The current rows are exposed to SQL through the view ``<table>``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        table: str,
        schema: Schema,
        column: str,
        month: str,
    ):
        self.spark = warehouse.spark
        self.schema = schema
        self.column = column
        self.month = month
        self.name = warehouse.qualify(layer, table)
        self.path = warehouse.folder(layer, table)
        self.stored = warehouse.monthly_table(
            layer, f"{table}_stored", schema, column, month
        )
        revisions_schema = {**schema, "is_marker": "boolean"}
        self._revisions = warehouse.table(layer, f"{table}_revisions", revisions_schema)
        self._viewed_by = None
        self._create_view(self._key() or next(iter(schema)))

    def edition(self) -> int:
        """Return a version number that increases on overwrites, but not on updates by key."""
        return self._revisions.progress("edition") + 1

    def read(self) -> DataFrame:
        """Read a snapshot of the table, including the month column. Later writes aren't visible."""
        if not (key := self._key()):
            return self.stored.read()
        keys_df, upserts_df, key_count = self._pending(key)
        base_df = self.stored.read()
        if key_count > MAX_BROADCAST_KEYS:
            unchanged_df = bloom_anti_join(base_df, keys_df, key_count)
        else:
            unchanged_df = base_df.join(
                keys_df.hint("broadcast"), key, "left_anti"
            ).select(base_df.columns)
        return unchanged_df.unionByName(
            upserts_df.select("*", *alias_exprs(**{self.column: self.month}))
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table. Not atomic: if interrupted, rerun it before reading."""
        self.stored.replace(rows)
        self._clear(edition=self.edition())

    def replace_months(self, rows: DataFrame, months: Collection[str]) -> None:
        """Overwrite only the given months, dropping any that have no data in ``rows``."""
        self.fold()
        self._clear(edition=self.edition())
        self.stored.replace_months(rows, months)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete rows matching ``keys`` (a single non-null column) and insert ``rows``."""
        (key,) = keys.columns
        if self._key() != key or len(self._revisions.batches()) > MAX_REVISIONS:
            self.fold()
        self._create_view(key)
        revision_df = rows.selectExpr(
            *map(quote, self.schema), "false AS is_marker"
        ).unionByName(
            keys.selectExpr("*", "true AS is_marker"), allowMissingColumns=True
        )
        batch_id = self._revisions.next_batch()
        self._revisions.stage(revision_df, batch_id)
        self._revisions.publish(batch_id, key_position=list(self.schema).index(key))

    def fold(self) -> None:
        """Compact pending revisions into the base table. Readers see the same rows throughout."""
        if key := self._key():
            keys_df, upserts_df, _ = self._pending(key)
            self.stored.replace_keys(keys_df.distinct(), upserts_df)
            self._clear()

    def _key(self) -> str | None:
        """Return the key column of the pending revisions, or None if there are none."""
        position = self._revisions.progress("key_position")
        return list(self.schema)[position] if position >= 0 else None

    def _pending(self, key: str) -> tuple[DataFrame, DataFrame, int]:
        """Return the keys of all pending revisions, their latest rows and the key count.

        Keys are counted explicitly because Spark badly underestimates the size of a single
        column of these files.
        """
        revisions_df = self._revisions.read_batches(self._revisions.batches())
        markers_df = revisions_df.filter("is_marker")
        upserts_df = revisions_df.filter("NOT is_marker")
        key_count = markers_df.count()
        latest_df = markers_df.groupBy(key).agg(*alias_exprs(batch_id="max(batch_id)"))
        if key_count > MAX_BROADCAST_KEYS:
            upserts_df = spread_join(
                upserts_df,
                latest_df,
                latest_df.columns,
                "left_semi",
                lookup_is_large=True,
            )
        else:
            upserts_df = upserts_df.join(
                latest_df.hint("broadcast"), latest_df.columns, "left_semi"
            )
        return markers_df.select(key), upserts_df.select(*self.schema), key_count

    def _clear(self, **progress: int) -> None:
        if self._revisions.batches():
            self._revisions.replace(
                self._revisions.read_batches([]), key_position=-1, **progress
            )

    def _create_view(self, key: str) -> None:
        if key == self._viewed_by:
            return
        columns = join_quoted_names(self.schema)
        revisions_table = self._revisions.name
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.name} AS
            WITH newest AS (
                SELECT {quote(key)}, max(batch_id) AS batch_id
                FROM {revisions_table} WHERE is_marker GROUP BY {quote(key)}
            )
            SELECT {columns}, {quote(self.column)}
            FROM {self.stored.name} ANTI JOIN newest USING ({quote(key)})
            UNION ALL
            SELECT {columns}, {self.month}
            FROM {revisions_table} SEMI JOIN newest USING ({quote(key)}, batch_id) WHERE NOT is_marker"""
        )
        self._viewed_by = key
