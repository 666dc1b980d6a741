"""Model entry points that take a session and an export folder, and save to scratch space."""

from dataclasses import asdict
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.migration.enrich import enrich_exports, read_clean
from lakeferry.models import arrivals, rules, segments, stays, unusual
from lakeferry.plans.travel import BOOKINGS, HAS_CONFIRMED_CODE, TRAVEL_TABLES
from lakeferry.session import run_concurrently
from lakeferry.sources.exports import read_table
from lakeferry.sources.frames import from_records
from lakeferry.sources.scratch import new_scratch_path


def _read_raw_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def impute_null_price(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate prices for stays with a null price, and for holdout stays to evaluate the model."""
    output_path = new_scratch_path(spark, "prices")
    return stays.propose_prices(
        *_read_raw_tables(spark, folder, "bookings", "hotels"), output_path
    )


def predict_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict cancellation probabilities for stays from 2024 onward, training on earlier stays."""
    output_path = new_scratch_path(spark, "cancellations")
    return stays.score_cancellations(
        *_read_raw_tables(spark, folder, "bookings", "hotels"), output_path
    )


def forecast_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast four weeks of check-ins per city from the prior two years, alongside actuals."""
    end = arrivals.FORECAST_FROM + timedelta(arrivals.HORIZON_DAYS)
    # Valid yyyyMMdd strings sort chronologically, so the filter can be pushed down to the scan.
    in_range = f"check_in >= '{arrivals.FIT_FROM:%Y%m%d}' AND check_in < '{end:%Y%m%d}'"
    enriched_df = enrich_exports(spark, folder, f"{HAS_CONFIRMED_CODE} AND {in_range}")
    return arrivals.forecast_arrivals(enriched_df)


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five k-means segments by stay frequency, duration and recency."""
    bookings = read_table(spark, folder, "bookings")
    return segments.segment_customers(bookings, new_scratch_path(spark, "segments"))


def score_unusual_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean booking's anomaly score and its main cause, to prioritise review."""
    bookings = read_clean(spark, folder, BOOKINGS)
    output_path = new_scratch_path(spark, "price-model")
    return unusual.score_anomalies(
        bookings, *_read_raw_tables(spark, folder, "customers", "hotels"), output_path
    )


def suggest_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest reject rules and quality gate thresholds per export, with supporting evidence."""
    names = [spec.name for spec in TRAVEL_TABLES]
    jobs = [
        partial(rules.suggest_spec, read_table(spark, folder, name), name)
        for name in names
    ]
    records = [
        {
            "table_name": draft.spec.name,
            "source_rows": draft.source_rows,
            **asdict(suggestion),
        }
        for draft in run_concurrently(spark, jobs)
        for suggestion in draft.suggestions
    ]
    schema = {
        "table_name": "string",
        "column_name": "string",
        "rule": "string",
        "reject_when": "string",
        "threshold": "double",
        "violating_rows": "bigint",
        "source_rows": "bigint",
        "evidence": "string",
    }
    return from_records(spark, records, schema)
