"""Customer reports: customer value, cohort retention and distinct guests per city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeferry.functions.dates import month_label
from lakeferry.functions.sql import alias_exprs
from lakeferry.functions.values import map_value
from lakeferry.operators.ordered import OrderedGroups
from lakeferry.operators.skew import spread_join
from lakeferry.quality.estimates import SKETCH_PRECISION
from lakeferry.sources.scratch import materialize
from lakeferry.sources.warehouse import CatalogTable, Warehouse

GUEST_SUMMARY_SCHEMA = {
    "hotel_city": "string",
    "check_in_month": "string",
    "booking_rows": "bigint",
    "guest_sketch": "binary",
}


def compute_customer_value(stays: DataFrame) -> DataFrame:
    """Aggregate each customer's stays and rank all customers by total nights.

    Customers with equal totals share a rank, so only the distinct totals are sorted.
    """
    customer_totals = stays.groupBy("customer_id").agg(
        *alias_exprs(
            booking_rows="count(*)",
            nights="sum(stay_duration)",
            distinct_hotels="count(DISTINCT hotel_id)",
            first_check_in="min(check_in)",
            last_check_in="max(check_in)",
        )
    )
    customer_totals = materialize(customer_totals, "customer-totals")
    histogram = customer_totals.groupBy("nights").agg(
        *alias_exprs(tied="count(*)", most_first="-nights")
    )
    ranks = (
        OrderedGroups.of(histogram, [], ["most_first"])
        .running("sum", reached="tied", their_nights="tied * nights")
        .rows.select(
            "nights",
            *alias_exprs(
                nights_rank="reached - tied + 1",
                cumulative_share="their_nights / their_nights_total",
            ),
        )
    )
    return spread_join(customer_totals, materialize(ranks, "ranks"), ["nights"])


def compute_cohort_retention(wide_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the share of each signup cohort's clean customers checking in per month since signup."""
    signups = customers.filter("customer_id IS NOT NULL").groupBy("customer_id")
    cohorts = signups.agg(*alias_exprs(signup_month="trunc(min(signup_date), 'month')"))
    # Safe to broadcast: at most one row per calendar month.
    cohort_sizes = broadcast(
        cohorts.groupBy("signup_month").agg(*alias_exprs(cohort_size="count(*)"))
    )
    # Deduplicate to one row per customer and month, so high-volume agency accounts cause no skew.
    active_months = wide_df.select(
        "customer_id", *alias_exprs(month="trunc(check_in, 'month')")
    ).distinct()
    return (
        active_months.join(cohorts, "customer_id")
        .filter("month >= signup_month")
        .groupBy("signup_month", "month")
        .agg(*alias_exprs(active_customers="count(*)"))
        .join(cohort_sizes, "signup_month")
        .select(
            *alias_exprs(
                cohort=month_label("signup_month"),
                months_since="int(months_between(month, signup_month))",
            ),
            "cohort_size",
            "active_customers",
            *alias_exprs(active_share="active_customers / cohort_size"),
        )
    )


def get_guest_summary_table(warehouse: Warehouse) -> CatalogTable:
    """Return the ``guest_summaries`` table; summaries of new bookings can simply be appended."""
    return warehouse.table("analytics", "guest_summaries", GUEST_SUMMARY_SCHEMA)


def guest_summaries(wide_df: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of customers per city and check-in month."""
    return (
        wide_df.groupBy("hotel_city", *alias_exprs(month="trunc(check_in, 'month')"))
        .agg(
            *alias_exprs(
                booking_rows="count(*)",
                guest_sketch=f"hll_sketch_agg(customer_id, {SKETCH_PRECISION})",
            )
        )
        .filter("month IS NOT NULL")
        .select("*", *alias_exprs(check_in_month=month_label("month")))
        .select(*GUEST_SUMMARY_SCHEMA)
    )


def estimate_guest_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct guests by city, month, both and overall, using only the summaries."""
    grain_expr = map_value(
        "grouping_id()", {0b00: "both", 0b01: "city", 0b10: "month", 0b11: "total"}
    )
    guest_estimate = "hll_sketch_estimate(hll_union_agg(guest_sketch))"
    return (
        summaries.cube("hotel_city", "check_in_month")
        .agg(
            *alias_exprs(
                grain=grain_expr,
                booking_rows="sum(booking_rows)",
                guests=guest_estimate,
            )
        )
        .select("grain", "hotel_city", "check_in_month", "booking_rows", "guests")
    )
