"""Data quality job entry points, each taking a SparkSession and an export folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.dates import UNKNOWN_MONTH, parse_month, parse_date
from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.migration.enrich import read_clean
from lakeferry.operators import compare
from lakeferry.operators.routing import clean_rows
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS, TRAVEL_TABLES
from lakeferry.quality import drift, estimates, keys, profile, rejects, suspects
from lakeferry.sources.exports import read_table
from lakeferry.sources.frames import union_all
from lakeferry.sources.warehouse import Warehouse

DATE_TEXT_COLUMNS = {
    "customers": ["signup_date"],
    "bookings": ["check_in", "check_out"],
}


def _run_per_table(
    spark: SparkSession,
    folder: str,
    job: Callable[[DataFrame, TableSpec], DataFrame],
    specs: Sequence[TableSpec] = TRAVEL_TABLES,
) -> DataFrame:
    """Run a job on each raw table and union the results, adding a ``table_name`` column."""
    return union_all(
        job(read_table(spark, folder, spec.name), spec).select(
            *alias_exprs(table_name=literal(spec.name)), "*"
        )
        for spec in specs
    )


def _read_raw_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, table)
        for table in ("bookings", "customers", "hotels")
    ]


def _read_source_and_target(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, table) for table in ("bookings", "bookings_mirror")
    ]


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and null rate of each raw column."""
    return _run_per_table(spark, folder, lambda raw_df, _: profile.null_profile(raw_df))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile exact cardinality, range, lengths and skew per column to help choose types and keys."""
    return _run_per_table(
        spark, folder, lambda raw_df, _: profile.profile_columns(raw_df)
    )


def date_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the format patterns in date columns, such as 9999/99/99, with their valid row counts."""

    def profile_patterns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        return profile.profile_date_patterns(raw_df, DATE_TEXT_COLUMNS[spec.name])

    return _run_per_table(spark, folder, profile_patterns, (CUSTOMERS, BOOKINGS))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids in each export and report whether their rows are identical."""
    return _run_per_table(
        spark, folder, lambda raw_df, spec: keys.find_duplicate_keys(raw_df, spec.key)
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and hotel ids that appear only in bookings, or that no booking references."""
    bookings = read_table(spark, folder, "bookings")

    def find_orphans(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        return keys.find_orphan_keys(raw_df, bookings, spec.key)

    return _run_per_table(spark, folder, find_orphans, (CUSTOMERS, HOTELS))


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the extra wide table rows caused by each duplicate customer or hotel id."""
    bookings = read_clean(spark, folder, BOOKINGS)

    def compute_fanout(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        return keys.compute_join_fanout(clean_rows(raw_df, spec), bookings, spec.key)

    return _run_per_table(spark, folder, compute_fanout, (CUSTOMERS, HOTELS))


def join_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean bookings that the wide table's joins drop, with each dimension's match state."""
    return keys.find_join_losses(*_read_raw_tables(spark, folder))


def reconcile_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected, unrouted, staged, dropped and joined amounts per currency."""
    return keys.reconcile_amounts(*_read_raw_tables(spark, folder))


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the rows that are missing, unexpected or duplicated in the warehouse copy."""
    diff_df = compare.row_differences(*_read_source_and_target(spark, folder))
    table = Warehouse.scratch(spark).table(
        "audit", "row_differences", dict(diff_df.dtypes)
    )
    table.replace(diff_df)
    return table.read()


def reconcile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values per column that were nulled, filled in or changed in the warehouse copy."""
    return compare.count_column_differences(
        *_read_source_and_target(spark, folder), BOOKINGS.key
    )


def reconcile_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target checksums per check-in month to find mismatches without a row diff."""
    month_sql = f"coalesce({parse_month('check_in')}, '{UNKNOWN_MONTH}')"
    return compare.compare_group_checksums(
        *_read_source_and_target(spark, folder), check_in_month=month_sql
    )


def error_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rows, ids and rates per error reason so that source owners can prioritize fixes."""
    return _run_per_table(spark, folder, rejects.reason_summary)


def slo_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the bookings SLO per month, hotel and currency, since totals can mask failures."""
    slice_exprs = {
        "month": parse_month("check_in"),
        "hotel": "hotel_id",
        "currency": "currency",
    }
    return rejects.compute_slo_by_slice(
        read_table(spark, folder, "bookings"), BOOKINGS, slice_exprs
    )


def suspect_clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per implausible status, date, duration, price or currency in staged bookings."""
    bookings = read_clean(spark, folder, BOOKINGS)
    return suspects.find_implausible_bookings(
        bookings, read_table(spark, folder, "customers")
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find nightly prices over 10x above or below the hotel median, e.g. cents stored as dollars."""
    return suspects.find_price_outliers(read_clean(spark, folder, BOOKINGS))


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Find confirmed stays that overlap for the same customer, with their overlap counts."""
    return suspects.find_overlapping_stays(read_clean(spark, folder, BOOKINGS))


def monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month drift in the currency, status and hotel distributions."""
    bookings = read_table(spark, folder, "bookings")
    columns = ("currency", "booking_status", "hotel_id")
    drift_df = drift.compute_monthly_drift(bookings, parse_date("check_in"), columns)
    return drift_df.withColumnRenamed("month", "check_in_month")


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate source and target distinct counts per column, in one scan each, as a sanity check."""
    source_df, target_df = (
        estimates.estimate_distinct_counts(df).toDF(
            "column_name", f"{side}_values", f"{side}_distinct"
        )
        for side, df in zip(
            compare.SIDE_FILTERS, _read_source_and_target(spark, folder)
        )
    )
    return source_df.join(target_df, "column_name").select(
        "column_name",
        "source_values",
        "target_values",
        "source_distinct",
        "target_distinct",
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five price percentiles per currency in source and target, which should match closely."""
    prices_df = union_all(
        df.select(*alias_exprs(side=literal(side)), "currency", "price")
        for side, df in zip(
            compare.SIDE_FILTERS, _read_source_and_target(spark, folder)
        )
    )
    return estimates.estimate_quantiles(prices_df, ["side", "currency"], "price")


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hotel and customer ids with at least 0.2% of all bookings, such as hidden default values."""
    return estimates.find_heavy_hitters(
        read_table(spark, folder, "bookings"), ["hotel_id", "customer_id"]
    )


def sampled_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each export's rejection rate from 10,000 random rows to predict the error gate result."""
    return _run_per_table(spark, folder, estimates.sampled_error_rate)
