"""Shared streaming infrastructure: file source, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.sql import Schema, literal
from lakeferry.sources import schemas
from lakeferry.sources.batches import BatchTable, KeyedTable
from lakeferry.sources.exports import resolve_export_path, read_with_schema
from lakeferry.sources.folders import Folder
from lakeferry.sources.scratch import scratch_scope
from lakeferry.sources.warehouse import Warehouse

# Cap the micro-batch size during a backlog, so a restart reprocesses a bounded amount of data.
BATCH_LIMIT = {"maxBytesPerTrigger": str(64 * 2**30)}


def stream_table(
    spark: SparkSession, folder: str, table: str, **rate_limits: str
) -> DataFrame:
    """Read an input table's files as a stream, using its declared schema.

    Partition columns are detected only at startup. If partition directories later appear in an
    unpartitioned source, the stream fails rather than reading those columns as null.
    """
    source = Folder(spark, resolve_export_path(spark, folder, table))
    parent, name = source.path.rsplit("/", 1)
    # A glob pattern can also match a single file, whereas a plain path must be a directory.
    path = source.path if source.partitioning else f"{parent}/{{{name}}}"
    reader = spark.readStream.options(**(rate_limits or BATCH_LIMIT))
    stream_df = read_with_schema(reader, source, schemas.TABLES[table], path)
    if source.partitioning:
        return stream_df
    relative_path = f"substring_index(_metadata.file_path, {literal(f'/{name}')}, -1)"
    in_partition_dir = (
        f"contains(_metadata.file_path, '=') AND {relative_path} LIKE '%=%/%'"
    )
    error_message = literal(
        f"{source.path} has got column=value folders; start the stream again"
    )
    return stream_df.filter(
        f"if({in_partition_dir}, raise_error({error_message}), true)"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to warehouse tables.

    After a restart, Spark replays the unfinished batch with the same ID. Each table records its
    last committed batch ID, so a job can write to several tables with exactly-once semantics.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Must be idempotent when the last batch is replayed."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering at ``interval`` (e.g. ``1 minute``) or just once."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._folder("checkpoint"))
            .foreachBatch(self._write_in_scope)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query finishes."""
        self.start(stream_df).awaitTermination()

    def _write_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.write(batch_df, batch_id)

    def _folder(self, subdir: str) -> str:
        return self.warehouse.folder("streams", f"{self.name}/{subdir}")

    def _log(self, subdir: str, schema: Schema) -> BatchTable:
        return BatchTable(self.warehouse.spark, self._folder(subdir), schema)

    def _keyed(self, subdir: str, schema: Schema, key: str) -> KeyedTable:
        return KeyedTable(self.warehouse.spark, self._folder(subdir), schema, key)
