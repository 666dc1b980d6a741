"""Generate synthetic exports of any size, with known defect counts.

Every value is derived from a hash of the seed, the column and the row id, so rows are generated
in parallel and are reproducible on any cluster.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.plans.travel import CURRENCIES
from lakeferry.rehearsal.defects import Defect, apply_defects
from lakeferry.session import run_concurrently

# Inclusive ranges of valid values.
COUNTRY_CODE_RANGE = (1, 999)
STAR_RATING_RANGE = (1, 5)
SIGNUP_DATE_RANGE = (date(2018, 1, 1), date(2023, 12, 31))
CHECK_IN_DATE_RANGE = (date(2022, 1, 1), date(2024, 5, 31))
NIGHTS_RANGE = (1, 14)
PRICE_RANGE = (50, 2000)
STATUS_RANGE = (1, 3)

# Date strings that the customer validation rules must reject.
MALFORMED_DATES = ("not-a-date", "2023/07/15", "15-06-2022", "20230230", "XXXXXXXX")

_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"
)


class _SeededRandom:
    """Builds SQL for uniform random values that depend only on a seed, a label and the row id."""

    def __init__(self, key: str, seed: int):
        self.key, self.seed = key, seed

    def whole(self, label: str, low: int, high: int) -> str:
        hash_expr = f"xxhash64({self.seed}L, {literal(label)}, {self.key})"
        return f"({low} + pmod({hash_expr}, {high - low + 1}))"

    def choice(self, label: str, options: Sequence[str]) -> str:
        array = f"array({', '.join(map(literal, options))})"
        return f"element_at({array}, int({self.whole(label, 1, len(options))}))"

    def day(self, label: str, start: date, end: date) -> str:
        return f"date_add({literal(start)}, int({self.whole(label, 0, (end - start).days)}))"

    def word(self, label: str, num_syllables: int) -> str:
        capitalized = [syllable.capitalize() for syllable in _SYLLABLES]
        parts = (
            self.choice(f"{label} {position}", _SYLLABLES if position else capitalized)
            for position in range(num_syllables)
        )
        return f"concat({', '.join(parts)})"


def _format_date(date_expr: str) -> str:
    return f"date_format({date_expr}, 'yyyyMMdd')"


def generate_valid_hotels(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a synthetic hotel for each ``hotel_id``."""
    rng = _SeededRandom("hotel_id", seed)
    return ids.select(
        "hotel_id",
        *alias_exprs(
            name=f"concat({rng.word('name', 4)}, ' Hotel')",
            city=rng.word("city", 2),
            country_code=rng.whole("country", *COUNTRY_CODE_RANGE),
            star_rating=f"int({rng.whole('stars', *STAR_RATING_RANGE)})",
        ),
    )


def generate_valid_customers(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a synthetic customer for each ``customer_id``."""
    rng = _SeededRandom("customer_id", seed)
    return ids.select(
        "customer_id",
        *alias_exprs(
            name=f"concat({rng.word('given', 2)}, ' ', {rng.word('family', 3)})",
            email="concat_ws('', 'guest', customer_id, '@example.com')",
            signup_date=_format_date(rng.day("signup", *SIGNUP_DATE_RANGE)),
        ),
    )


def generate_valid_bookings(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a booking for each ``booking_id``, keeping its ``customer_id`` and ``hotel_id``."""
    rng = _SeededRandom("booking_id", seed)
    check_in = rng.day("check-in", *CHECK_IN_DATE_RANGE)
    return ids.select(
        "booking_id",
        "customer_id",
        "hotel_id",
        *alias_exprs(
            check_in=_format_date(check_in),
            check_out=_format_date(
                f"date_add({check_in}, int({rng.whole('nights', *NIGHTS_RANGE)}))"
            ),
            price=f"{rng.whole('cents', PRICE_RANGE[0] * 100, PRICE_RANGE[1] * 100)} / 100D",
            currency=rng.choice("currency", CURRENCIES),
            booking_status=f"int({rng.whole('status', *STATUS_RANGE)})",
        ),
    )


def build_hotel_defects(row_count: int) -> list[Defect]:
    """Return hotel defects: null cities in 6% of rows and a rating of 0 in 4%."""
    return [
        Defect("city", "city", row_count * 6 // 100),
        Defect("rating", "star_rating", row_count // 25, (0,)),
    ]


def build_customer_defects(row_count: int) -> list[Defect]:
    """Return customer defects: null emails in 5% of rows and malformed signup dates in 2.5%."""
    return [
        Defect("email", "email", row_count // 20),
        Defect("signup", "signup_date", row_count // 40, MALFORMED_DATES),
    ]


def build_booking_defects(row_count: int) -> list[Defect]:
    """Return booking defects: an invalid status in 4% of rows and null prices in 2%."""
    return [
        Defect("status", "booking_status", row_count // 25, (4,)),
        Defect("price", "price", row_count // 50),
    ]


def write_exports(
    spark: SparkSession,
    target: str,
    num_hotels: int = 50,
    num_customers: int = 200,
    num_bookings: int = 500,
    seed: int = 42,
) -> None:
    """Write three new exports under ``target``; bookings reference random customers and hotels."""
    rng = _SeededRandom("booking_id", seed)

    def generate_ids(key: str, count: int) -> DataFrame:
        return spark.range(1, count + 1).toDF(key)

    def write_export(table: str, valid_df: DataFrame, defects: list[Defect]) -> None:
        apply_defects(valid_df, defects, seed).write.parquet(f"{target}/{table}")

    foreign_keys = alias_exprs(
        customer_id=rng.whole("customer", 1, num_customers),
        hotel_id=rng.whole("hotel", 1, num_hotels),
    )
    booking_ids = generate_ids("booking_id", num_bookings).select("*", *foreign_keys)
    exports = [
        (
            "hotels",
            generate_valid_hotels(generate_ids("hotel_id", num_hotels), seed),
            build_hotel_defects(num_hotels),
        ),
        (
            "customers",
            generate_valid_customers(generate_ids("customer_id", num_customers), seed),
            build_customer_defects(num_customers),
        ),
        (
            "bookings",
            generate_valid_bookings(booking_ids, seed),
            build_booking_defects(num_bookings),
        ),
    ]
    run_concurrently(spark, [partial(write_export, *export) for export in exports])
