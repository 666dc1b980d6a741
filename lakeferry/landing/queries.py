"""Job entry points for landed booking files. Each takes a SparkSession and a data folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import literal
from lakeferry.landing import checks, deliveries, load, salvage
from lakeferry.plans.travel import BOOKINGS
from lakeferry.sources.exports import read_table
from lakeferry.sources.frames import union_all
from lakeferry.sources.parquet_bytes import decode_files, get_file_rows
from lakeferry.sources.warehouse import CatalogTable, Warehouse

FIRST_LOAD_AT = datetime(2024, 3, 16, tzinfo=UTC)


def _read_booking_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "booking_files")


def _create_scratch_table(spark: SparkSession) -> CatalogTable:
    return load.landed_bookings(Warehouse.scratch(spark))


def match_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Read bookings from all valid files into a common schema, each with its source ``file_id``."""
    files = _read_booking_files(spark, folder).select("file_id", "content")
    return get_file_rows(decode_files(files, BOOKINGS.columns), "file_id")


def load_skip_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid files and return each file's status.

    A file is skipped entirely if it is unreadable, fails type conversion or is missing a price.
    """
    files = _read_booking_files(spark, folder)
    return load.load_skipping_bad_files(
        _create_scratch_table(spark), files, BOOKINGS.not_null
    )


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery in full, or abort it if any file is bad, and return its status."""
    return load.load_whole_deliveries(
        _create_scratch_table(spark), _read_booking_files(spark, folder)
    )


def load_new_files(
    spark: SparkSession, folder: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Load files landed before ``first_load_at``, then all files twice; the last load is a no-op."""
    table = _create_scratch_table(spark)
    files = _read_booking_files(spark, folder)
    load_inputs = (files.filter(f"landed_at < {literal(first_load_at)}"), files, files)
    return union_all(
        load.load_new_files(table, input_df).selectExpr(
            "file_id", f"{round_number} AS first_round", "status", "rows_loaded"
        )
        for round_number, input_df in enumerate(load_inputs, start=1)
    )


def migrate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate each delivery and return its row counts, failed gates and published row count."""
    result_df = deliveries.migrate_deliveries(
        Warehouse.scratch(spark), _read_booking_files(spark, folder)
    )
    return result_df.drop(*(f"{gate}_gate" for gate in deliveries.GATES))


def salvage_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recover bookings from corrupt files, files with invalid values and plain-text files."""
    return salvage.salvage_files(
        Warehouse.scratch(spark), _read_booking_files(spark, folder)
    )


def gate_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each delivery's footer row count meets the minimum for ingestion."""
    return checks.gate_min_rows(_read_booking_files(spark, folder), BOOKINGS.min_rows)


def gate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the booking columns missing from each file, matching names exactly."""
    return checks.gate_columns(_read_booking_files(spark, folder), BOOKINGS.columns)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report every column name and type in the files, with when it was first and last seen."""
    return checks.detect_schema_drift(
        _read_booking_files(spark, folder), BOOKINGS.columns
    )


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return files whose content matches an earlier upload, each with the original file's ID."""
    return checks.find_duplicate_uploads(_read_booking_files(spark, folder))
