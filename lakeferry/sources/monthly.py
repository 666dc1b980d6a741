"""A copy-on-write table partitioned by month and updated by replacing partitions.

New partition data is written to ``batch_id=N/<month>``, then swapped in by a single commit.
Active folders are never overwritten, so the new data may be derived from the table itself, and
a job that fails before committing leaves the table unchanged.

Bulk writes aren't shuffled: each task writes one file per month in its input.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from lakeferry.functions.sql import Schema, to_ddl, alias_exprs
from lakeferry.operators.skew import spread_join
from lakeferry.session import run_concurrently
from lakeferry.sources.external import create_external_table, set_partitions
from lakeferry.sources.filesystem import list_names
from lakeferry.sources.frames import from_records
from lakeferry.sources.markers import CommitLog
from lakeferry.sources.scratch import materialize_measured
from lakeferry.sources.writing import TABLE_CODEC

# Salt buckets per month. Caps a month's write tasks, unless AQE splits a large one further.
STRIPES_PER_MONTH = 8


class MonthlyTable:
    """A catalog table with one partition per month, so partition lists stay small.

    Attributes:
        column: the partition column.
        month: SQL expression for a row's partition value, which must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        name: str,
        column: str,
        month: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.name = name
        self.column, self.month = column, month
        self._markers = CommitLog(spark, path)
        self._partitioning = {"batch_id": "bigint", column: "string"}
        create_external_table(spark, name, path, schema, self._partitioning)
        if self._markers.count():
            set_partitions(spark, name, self.folders().values())

    def folders(self) -> dict[str, str]:
        """Return each month's active partition folder, relative to the table path."""
        return self._markers.last()

    def retired_folders(self) -> list[str]:
        """List superseded partition paths for a retention job to delete once readers finish."""
        batch_ids = range(self._markers.count())
        active = set(self.folders().values())
        written = (
            folder
            for batch_id in batch_ids
            for folder in self._written(batch_id).values()
        )
        return [f"{self.path}/{folder}" for folder in written if folder not in active]

    def read(self) -> DataFrame:
        """Read a snapshot of the table, including the month column. Later writes aren't visible."""
        schema = {**self.schema, **self._partitioning}
        paths = [f"{self.path}/{folder}" for folder in self.folders().values()]
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        df = reader.parquet(*paths) if paths else from_records(self.spark, [], schema)
        return df.drop("batch_id")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._switch(self._with_month(rows), self.folders())

    def replace_months(self, rows: DataFrame, months: Collection[str]) -> None:
        """Overwrite only the given months, dropping any that have no data in ``rows``."""
        self._switch(self._in_months(self._with_month(rows), months), months)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Delete rows matching the distinct ``keys``, insert ``rows`` and return the matched keys.

        Only months with deletes or inserts are rewritten. Their unchanged rows are shuffled at
        most once, by the join.
        """
        current_df = self.read()
        key_cols = keys.columns
        months_expr = f"collect_set({self.column})"
        matched_df = spread_join(
            current_df.select(*key_cols, self.column), keys, key_cols, "left_semi"
        ).distinct()
        (matched_df, delete_metrics), (rows, insert_metrics) = run_concurrently(
            self.spark,
            [
                lambda: materialize_measured(
                    matched_df, "stored-keys", months=months_expr
                ),
                lambda: materialize_measured(
                    self._with_month(rows), "new-rows", months=months_expr
                ),
            ],
        )
        affected_months = {*delete_metrics["months"], *insert_metrics["months"]}
        unchanged_df = spread_join(
            self._in_months(current_df, affected_months), keys, key_cols, "left_anti"
        )
        self._switch(unchanged_df.unionByName(self._balanced(rows)), affected_months)
        return matched_df.select(*key_cols).distinct()

    def _with_month(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema, *alias_exprs(**{self.column: self.month}))

    def _in_months(self, rows: DataFrame, months: Collection[str]) -> DataFrame:
        return rows.filter(col(self.column).isin(sorted(months)))

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small months produce few files and large ones span many tasks."""
        salt = spark_partition_id() % STRIPES_PER_MONTH
        salted_df = rows.withColumn("_stripe", salt).hint(
            "rebalance", self.column, "_stripe"
        )
        return salted_df.drop("_stripe")

    def _written(self, batch_id: int) -> dict[str, str]:
        names = list_names(self.spark, f"{self.path}/batch_id={batch_id}")
        return {
            name.removeprefix(f"{self.column}="): f"batch_id={batch_id}/{name}"
            for name in names
        }

    def _switch(self, rows: DataFrame, replaced_months: Collection[str]) -> None:
        batch_id = self._markers.count()
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        batch_path = f"{self.path}/batch_id={batch_id}"
        writer.partitionBy(self.column).parquet(batch_path, compression=TABLE_CODEC)
        folders = {
            month: folder
            for month, folder in self.folders().items()
            if month not in replaced_months
        }
        folders |= self._written(batch_id)
        self._markers.add(batch_id, folders)
        set_partitions(self.spark, self.name, folders.values())
