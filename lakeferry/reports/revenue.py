"""Revenue and cancellation reports."""

from pyspark.sql import DataFrame

from lakeferry.functions.dates import month_label
from lakeferry.functions.sql import alias_exprs
from lakeferry.functions.values import is_positive, map_value
from lakeferry.operators.as_of import as_of_join
from lakeferry.operators.latest import latest

BASE_CURRENCY = "USD"


def _aggregate_monthly_revenue(wide_df: DataFrame) -> DataFrame:
    """Aggregate row counts, revenue and additive customer counts per currency, city and month.

    A customer counts in every active month, but is flagged as new only once per city and once per
    currency, so distinct counts can be summed at those grains. Each window partition has one row
    per city and month.
    """
    customer_months = (
        wide_df.select("*", *alias_exprs(month="trunc(check_in, 'month')"))
        .groupBy("currency", "hotel_city", "month", "customer_id")
        .agg(*alias_exprs(booking_rows="count(*)", revenue="sum(price)"))
    )
    window = "OVER (PARTITION BY customer_id, currency ORDER BY hotel_city, month)"
    first_seen_flags = alias_exprs(
        is_first=f"row_number() {window} = 1",
        has_moved=f"hotel_city IS DISTINCT FROM lag(hotel_city) {window}",
    )
    measures = alias_exprs(
        booking_rows="sum(booking_rows)",
        revenue="sum(revenue)",
        customers="count(customer_id)",
        new_to_city="count(customer_id) FILTER (WHERE is_first OR has_moved)",
        new_to_currency="count(customer_id) FILTER (WHERE is_first)",
    )
    return (
        customer_months.select("*", *first_seen_flags)
        .groupBy("currency", "hotel_city", "month")
        .agg(*measures)
    )


def revenue_rollup(wide_df: DataFrame) -> DataFrame:
    """Roll up revenue by currency, city and check-in month, never summing across currencies."""
    group_keys = ["currency", "hotel_city", "month"]
    grain_expr = map_value(
        "grouping_id()", {0b000: "month", 0b001: "city", 0b011: "currency"}
    )
    measures = {
        "booking_rows": "sum(booking_rows)",
        "revenue": "sum(revenue)",
        "distinct_customers": f"""CASE {grain_expr} WHEN 'month' THEN sum(customers)
            WHEN 'city' THEN sum(new_to_city) ELSE sum(new_to_currency) END""",
    }
    # Compute subtotals from monthly aggregates, so input rows aren't duplicated per grouping set.
    return (
        _aggregate_monthly_revenue(wide_df)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(*alias_exprs(grain=grain_expr, **measures))
        .select(
            "grain",
            "currency",
            "hotel_city",
            *alias_exprs(
                check_in_month=f"if(grain = 'month', {month_label('month')}, NULL)"
            ),
            *measures,
        )
    )


def cancellation_rates(wide_df: DataFrame) -> DataFrame:
    """Compute status counts and cancellation rates by star rating, currency, both and overall."""
    status_counts = {
        "confirmed_rows": "count_if(status_label = 'CONFIRMED')",
        "cancelled_rows": "count_if(status_label = 'CANCELLED')",
        "pending_rows": "count_if(status_label = 'PENDING')",
        "other_rows": "count_if(status_label IS NULL)",
    }
    grains = {0b00: "both", 0b01: "stars", 0b10: "currency", 0b11: "total"}
    rate = "try_divide(cancelled_rows, confirmed_rows + cancelled_rows)"
    group_keys = ["hotel_star_rating", "currency"]
    # Pre-aggregate before the cube, so input rows aren't duplicated per grouping set.
    return (
        wide_df.groupBy(*group_keys)
        .agg(*alias_exprs(**status_counts))
        .cube(*group_keys)
        .agg(
            *alias_exprs(
                grain=map_value("grouping_id()", grains),
                **{n: f"sum({n})" for n in status_counts},
            )
        )
        .select(
            "grain", *group_keys, *status_counts, *alias_exprs(cancellation_rate=rate)
        )
    )


def convert_to_usd(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each staged booking's price to USD at the latest valid rate on or before check-in.

    Rates are published on weekdays only and have gaps. For a corrected date, the latest rate is used.
    """
    valid_rates = rates.filter(
        f"{is_positive('usd_per_unit')} AND currency <> '{BASE_CURRENCY}'"
    )
    daily_rates = latest(valid_rates, ["currency", "rate_date"], ["rate_id"]).drop(
        "rate_id"
    )
    priced = bookings.select(
        "booking_id",
        "check_in",
        *alias_exprs(currency="upper(trim(currency))"),
        "price",
    )
    rate = f"if(currency = '{BASE_CURRENCY}', 1D, usd_per_unit)"
    return as_of_join(
        priced, daily_rates, ["currency"], "check_in", "rate_date", period_days=4
    ).select(
        *priced.columns,
        "rate_date",
        *alias_exprs(usd_per_unit=rate, price_usd=f"price * {rate}"),
    )
