"""Data quality checks for bookings that pass the reject rules but are still implausible."""

from pyspark.sql import DataFrame

from lakeferry.functions.dates import parse_date
from lakeferry.functions.sql import alias_exprs, explode_rows
from lakeferry.functions.values import (
    all_matching_labels,
    first_matching_label,
    is_positive,
    is_in,
)
from lakeferry.migration.enrich import filter_plausible_stays
from lakeferry.operators.ordered import with_cumulative_weights, median
from lakeferry.operators.skew import spread_join
from lakeferry.plans.travel import CURRENCIES, IS_CONFIRMED, IS_PLAUSIBLE_STAY
from lakeferry.sources.scratch import materialize


def find_implausible_bookings(
    bookings: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return one row per staged booking and failed plausibility check."""
    signups = raw_customers.groupBy("customer_id").agg(
        *alias_exprs(signed_up=f"min({parse_date('signup_date')})")
    )
    checks = {
        "unknown_status": "status_label IS NULL",
        "bad_date": "stay_duration IS NULL",
        "bad_stay": f"NOT ({IS_PLAUSIBLE_STAY})",
        "bad_price": f"NOT {is_positive('price')}",
        "unknown_currency": f"({is_in('currency', CURRENCIES)}) IS NOT TRUE",
        "before_signup": "check_in < signed_up",
    }
    with_signup = spread_join(bookings, signups, ["customer_id"], "left")
    return with_signup.selectExpr(
        "booking_id", f"explode({all_matching_labels(checks)}) AS finding"
    )


def find_price_outliers(
    bookings: DataFrame, factor: int = 10, min_group_rows: int = 5
) -> DataFrame:
    """Return staged bookings whose nightly price is over ``factor`` times off the hotel's median.

    These outliers are mostly unit errors. Exact medians are computed per hotel and currency, for
    groups with at least ``min_group_rows`` rows. In most groups the min and max price already
    rule out an outlier, so only the remaining groups are sorted.
    """
    group_keys = ["hotel_id", "currency"]
    priced = filter_plausible_stays(
        bookings.dropna(subset=group_keys).filter(is_positive("price"))
    )
    priced = priced.select(
        "booking_id", *group_keys, *alias_exprs(nightly_price="price / stay_duration")
    )
    min_price = "min(nightly_price)"
    max_price = "max(nightly_price)"
    has_wide_range = (
        f"{max_price} > {min_price} * {factor} OR {min_price} < {max_price} / {factor}"
    )
    is_candidate = f"count(*) >= {min_group_rows} AND ({has_wide_range})"
    candidate_groups = (
        priced.groupBy(*group_keys)
        .agg(*alias_exprs(is_spread=is_candidate))
        .filter("is_spread")
    )
    priced = spread_join(
        priced,
        materialize(candidate_groups.select(*group_keys), "spread-groups"),
        group_keys,
        "left_semi",
    )
    priced = materialize(priced, "nightly-prices")
    histogram = priced.groupBy(*group_keys, "nightly_price").agg(
        *alias_exprs(copies="count(*)")
    )
    cumulative = with_cumulative_weights(
        histogram, group_keys, ["nightly_price"], "copies"
    )
    medians = cumulative.groupBy(*group_keys).agg(
        *alias_exprs(median_price=median("nightly_price"))
    )
    medians = materialize(medians, "medians")
    outlier_conditions = {
        "high": f"nightly_price > median_price * {factor}",
        "low": f"nightly_price < median_price / {factor}",
    }
    outliers = spread_join(
        priced, medians, group_keys, condition=" OR ".join(outlier_conditions.values())
    )
    return outliers.select(
        "*", *alias_exprs(direction=first_matching_label(outlier_conditions))
    )


def find_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Return confirmed stays that overlap others of the same customer, with the overlap count.

    To avoid a pairwise self-join, a stay's overlap count is the number of stays that start before
    it ends, minus those that end on or before its check-in, minus one for itself. Both terms are
    running counts per customer. Stays with identical dates are pre-aggregated, so a window
    partition is bounded by the number of distinct date ranges.
    """
    stay_keys = ["customer_id", "check_in", "check_out"]
    confirmed = bookings.dropna(subset=["booking_id", "customer_id"]).filter(
        IS_CONFIRMED
    )
    stays = (
        filter_plausible_stays(confirmed).select("booking_id", *stay_keys).distinct()
    )
    stays = materialize(stays, "stays")
    events_expr = explode_rows(
        [
            {"day": "check_in", "arrives": "true"},
            {"day": "check_out", "arrives": "false"},
        ]
    )
    # Within a day, departures sort before arrivals.
    window = "OVER (PARTITION BY customer_id ORDER BY day, arrives)"
    started_count = f"sum(if(arrives, stays, 0)) {window}"
    ended_count = f"sum(if(arrives, 0, stays)) {window}"
    overlaps = (
        stays.groupBy(*stay_keys)
        .agg(*alias_exprs(stays="count(*)"))
        .selectExpr("*", events_expr)
        .select(
            *stay_keys,
            *alias_exprs(term=f"if(arrives, -{ended_count}, {started_count})"),
        )
        .groupBy(*stay_keys)
        .agg(*alias_exprs(overlap_count="sum(term) - 1"))
        .filter("overlap_count > 0")
    )
    return spread_join(stays, overlaps, stay_keys)
