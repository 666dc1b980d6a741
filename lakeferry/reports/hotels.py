"""Hotel reports: nightly occupancy, top hotels per city and country code mapping."""

from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs, explode_rows
from lakeferry.functions.values import first_matching_label
from lakeferry.operators.skew import spread_join
from lakeferry.sources.scratch import materialize


def nightly_occupancy(stays: DataFrame) -> DataFrame:
    """Count occupied rooms per hotel and night, given wide-table rows with plausible stays.

    Individual stays are not exploded into nights. Arrivals and departures are counted per day,
    and their running balance applies until the hotel's next arrival or departure, so each window
    partition has at most one row per date.
    """
    events_expr = explode_rows(
        [
            {"day": "check_in", "arrives": "true"},
            {"day": "check_out", "arrives": "false"},
        ]
    )
    window = "OVER (PARTITION BY hotel_id ORDER BY day)"
    return (
        stays.selectExpr("hotel_id", events_expr)
        .groupBy("hotel_id", "day")
        .agg(
            *alias_exprs(arrived="count_if(arrives)", departed="count_if(NOT arrives)")
        )
        .select(
            "*",
            *alias_exprs(
                rooms=f"sum(arrived - departed) {window}",
                last_night=f"date_sub(lead(day) {window}, 1)",
                departing=f"lead(departed) {window}",
            ),
        )
        .filter("rooms > 0")
        .select(
            "*",
            *alias_exprs(
                night="explode(sequence(unix_date(day), unix_date(last_night)))"
            ),
        )
        .select(
            "hotel_id",
            *alias_exprs(
                night="date_from_unix_date(night)",
                rooms="rooms",
                arrivals="if(night = unix_date(day), arrived, 0)",
                last_nights="if(night = unix_date(last_night), departing, 0)",
            ),
        )
    )


def top_hotels_per_city(stays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each city's top hotels by nights, with their share of the city's nights.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n``
    hotels per city, regardless of partition size.
    """
    hotel_totals = stays.groupBy("hotel_city", "hotel_id").agg(
        *alias_exprs(nights="sum(stay_duration)", booking_rows="count(*)")
    )
    hotel_totals = materialize(hotel_totals, "hotel-nights")
    rank = "row_number() OVER (PARTITION BY hotel_city ORDER BY nights DESC, hotel_id)"
    top_hotels = hotel_totals.select("*", *alias_exprs(city_rank=rank)).filter(
        f"city_rank <= {top_n}"
    )
    city_totals = hotel_totals.groupBy("hotel_city").agg(
        *alias_exprs(city_nights="sum(nights)")
    )
    return top_hotels.join(city_totals, "hotel_city").select(
        "hotel_city",
        "city_rank",
        "hotel_id",
        "nights",
        "booking_rows",
        *alias_exprs(city_share="nights / city_nights"),
    )


def with_countries(hotels: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each hotel's ISO code and country name, and a ``mapping`` status explaining any nulls."""
    unmapped_reasons = {
        "null_code": "country_code IS NULL",
        "unknown_code": "country_name IS NULL",
        "no_iso": "iso_code IS NULL",
    }
    mapped = spread_join(hotels, countries, ["country_code"], "left")
    return mapped.select(
        "*", *alias_exprs(mapping=first_matching_label(unmapped_reasons, "mapped"))
    )
