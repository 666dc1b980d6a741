"""Entry points for the reports, each taking a Spark session and an export folder.

They join the exports on the fly, reading only the columns and bookings that a report needs.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.migration.enrich import (
    enrich,
    enrich_exports,
    filter_plausible_stays,
    read_clean,
    read_dimensions,
)
from lakeferry.operators.routing import is_clean
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HAS_CONFIRMED_CODE, HOTELS
from lakeferry.reports import customers, hotels, revenue
from lakeferry.sources.exports import read_table
from lakeferry.sources.warehouse import Warehouse


def _read_confirmed_stays(spark: SparkSession, folder: str) -> DataFrame:
    stays = filter_plausible_stays(
        read_clean(spark, folder, BOOKINGS, HAS_CONFIRMED_CODE)
    )
    return enrich(stays, *read_dimensions(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up confirmed revenue, row counts and distinct customers by currency, city and month."""
    return revenue.revenue_rollup(enrich_exports(spark, folder, HAS_CONFIRMED_CODE))


def revenue_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert clean booking prices to USD at the latest exchange rate as of check-in."""
    rates = read_table(spark, folder, "fx_rates")
    return revenue.convert_to_usd(read_clean(spark, folder, BOOKINGS), rates)


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cancellation rates of settled bookings by star rating, currency, both and overall."""
    return revenue.cancellation_rates(enrich_exports(spark, folder))


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count occupied rooms, arrivals and last nights of confirmed stays per hotel and night."""
    return hotels.nightly_occupancy(_read_confirmed_stays(spark, folder))


def top_hotels_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's top three hotels by confirmed nights, with their share of its total."""
    return hotels.top_hotels_per_city(_read_confirmed_stays(spark, folder))


def map_country_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Map clean hotels' legacy numeric country codes to ISO codes, without narrowing them first."""
    clean_hotels = read_table(spark, folder, "hotels").filter(is_clean(HOTELS))
    countries = read_table(spark, folder, "countries")
    return hotels.with_countries(
        clean_hotels.select("hotel_id", "country_code"), countries
    )


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's confirmed stays, with a rank and cumulative share by nights."""
    return customers.compute_customer_value(_read_confirmed_stays(spark, folder))


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention: customers per signup month with a confirmed stay n months later."""
    confirmed = enrich_exports(spark, folder, HAS_CONFIRMED_CODE)
    return customers.compute_cohort_retention(
        confirmed, read_clean(spark, folder, CUSTOMERS)
    )


def approx_guest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store HLL sketches of confirmed guests per city and month, and roll them up."""
    summary_table = customers.get_guest_summary_table(Warehouse.scratch(spark))
    summary_table.replace(
        customers.guest_summaries(enrich_exports(spark, folder, HAS_CONFIRMED_CODE))
    )
    return customers.estimate_guest_counts(summary_table.read())
