"""Build the wide analytics table: clean bookings enriched with customer and hotel attributes."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import explode_rows
from lakeferry.migration.layers import LayerTable, staging_table
from lakeferry.operators.routing import clean_rows
from lakeferry.operators.skew import HotKeys, fits_broadcast, is_small, spread_join
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS, IS_PLAUSIBLE_STAY
from lakeferry.session import run_concurrently
from lakeferry.sources.exports import read_table
from lakeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WIDE_COLUMNS = {
    "booking_id": "bigint",
    "check_in": "date",
    "check_out": "date",
    "stay_duration": "int",
    "price": "double",
    "currency": "string",
    "status_label": "string",
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_email": "string",
    "customer_signup_date": "date",
    "hotel_id": "bigint",
    "hotel_name": "string",
    "hotel_city": "string",
    "hotel_country_code": "int",
    "hotel_star_rating": "int",
}
WIDE_TABLE = LayerTable("analytics", "bookings_enriched", WIDE_COLUMNS)

# This many enriched bookings take about 300 MB, which a task can sort without spilling.
BOOKINGS_PER_TASK = 1_000_000


def _prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.toDF(
        *(c if c == f"{prefix}_id" else f"{prefix}_{c}" for c in rows.columns)
    )


def join_dimensions(
    bookings: DataFrame, customers: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Add ``customer_*`` and ``hotel_*`` columns. Duplicate dimension keys cause row fan-out.

    Neither dimension is assumed to be small, and hot keys on either side are salted across tasks.
    Hotels are broadcast when small enough, so bookings are shuffled at most once. Otherwise
    hotels are joined first to avoid shuffling customer names and emails with the bookings.
    """
    customers = _prefix_columns(customers, "customer")
    hotels = _prefix_columns(hotels, "hotel")
    hot_keys = HotKeys(bookings, ["customer_id"], ["hotel_id"])
    skew_join = partial(
        spread_join,
        keys_like=hot_keys,
        lookup_repeats=True,
        rows_per_task=BOOKINGS_PER_TASK,
    )
    join_customers = partial(
        skew_join, lookup=customers, keys=["customer_id"], salt_by=["hotel_id"]
    )
    if is_small(hotels) or fits_broadcast(hotels):
        return join_customers(bookings).join(hotels.hint("broadcast"), "hotel_id")
    return join_customers(
        skew_join(bookings, hotels, ["hotel_id"], salt_by=["customer_id"])
    )


def enrich(bookings: DataFrame, customers: DataFrame, hotels: DataFrame) -> DataFrame:
    """Join the three clean tables and select the wide table's columns.

    Cancelled and pending bookings are kept. Bookings without a clean customer or hotel are
    dropped; ``lakeferry.quality.keys.find_join_losses`` lists them.
    """
    return join_dimensions(bookings, customers, hotels).select(*WIDE_COLUMNS)


def filter_plausible_stays(bookings: DataFrame) -> DataFrame:
    """Keep staged or enriched bookings with valid dates and a stay of one night to one year.

    Spark doesn't push predicates down through a generator. Passing the dates through one stops
    the filter from parsing them again, which would dominate the cost of the scan.
    """
    date_columns = ("check_in", "check_out", "stay_duration")
    other_columns = (name for name in bookings.columns if name not in date_columns)
    parsed = bookings.selectExpr(
        *other_columns, explode_rows([dict(zip(date_columns, date_columns))])
    )
    return parsed.filter(IS_PLAUSIBLE_STAY).select(*bookings.columns)


def read_clean(
    spark: SparkSession, folder: str, spec: TableSpec, condition: str = "true"
) -> DataFrame:
    """Read an export and clean it as for staging. ``condition`` on raw columns is pushed down."""
    return clean_rows(read_table(spark, folder, spec.name).filter(condition), spec)


def read_dimensions(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read and clean the customer and hotel exports."""
    return run_concurrently(
        spark,
        [partial(read_clean, spark, folder, spec) for spec in (CUSTOMERS, HOTELS)],
    )


def enrich_exports(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    """Enrich clean bookings directly from the exports, filtering raw bookings by ``condition``."""
    return enrich(
        read_clean(spark, folder, BOOKINGS, condition), *read_dimensions(spark, folder)
    )


def replace_wide_table(warehouse: Warehouse, wide: DataFrame) -> DataFrame:
    """Overwrite the wide table, log its row count and return the stored rows."""
    table = WIDE_TABLE.open(warehouse)
    row_count = table.replace(wide)
    log.info("%s has %d rows", table.name, row_count)
    return table.read()


def build_wide_table(warehouse: Warehouse) -> DataFrame:
    """Rebuild the wide table from the staging tables."""
    staging_dfs = (
        staging_table(spec).open(warehouse).read()
        for spec in (BOOKINGS, CUSTOMERS, HOTELS)
    )
    return replace_wide_table(warehouse, enrich(*staging_dfs))
