"""Query entry points that run the streaming jobs for a Spark session and a data folder.

Each streams its input table into a scratch warehouse until all available data is processed.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.migration.enrich import read_clean
from lakeferry.plans.travel import CUSTOMERS, HOTELS
from lakeferry.sources.warehouse import Warehouse
from lakeferry.streaming import changes, loads
from lakeferry.streaming.base import stream_table


def stream_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed files into the raw table and count loaded, duplicate and bad files per path."""
    job = loads.LoadFiles(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, folder, "booking_files"))
    return job.paths()


def stream_transform_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming bookings to the staging and error tables and return the staging rows."""
    job = loads.Transform(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, folder, "bookings"))
    return job.staging.read()


def stream_enrich_new_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean, deduplicated CDC inserts enriched with customer email and hotel city."""
    dimensions = (read_clean(spark, folder, spec) for spec in (CUSTOMERS, HOTELS))
    job = changes.EnrichNewBookings(Warehouse.scratch(spark), *dimensions)
    job.catch_up(stream_table(spark, folder, "booking_changes"))
    return job.enriched.read()


def stream_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each booking in the change stream, with deletes as tombstones."""
    job = changes.MergeChanges(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, folder, "booking_changes"))
    return job.bookings.read()


def stream_error_rate_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return SLO results for six-hour windows that slide hourly, updated for late changes."""
    job = changes.ErrorRateGate(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, folder, "booking_changes"))
    return job.verdicts.read()


def stream_pending_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending booking's outcome: settled within a day, timed out or still open."""
    job = changes.PendingTimeouts(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, folder, "booking_changes"))
    return job.outcomes.read()
