"""The migration plan for hotels, customers and bookings."""

from lakeferry.functions.dates import days_between, parse_date
from lakeferry.functions.values import map_value
from lakeferry.plans.spec import TableSpec
from lakeferry.sources import schemas

# The legacy system's booking status codes.
STATUS_LABELS = {1: "CONFIRMED", 2: "CANCELLED", 3: "PENDING", 4: "INVALID"}

# Supported booking currencies.
CURRENCIES = ("USD", "EUR", "GBP", "JPY", "AUD")

MAX_NIGHTS = 365

# Filter on the raw status code to allow predicate pushdown.
HAS_CONFIRMED_CODE = "booking_status = 1"
# Predicates on staged bookings, which also apply to the wide table.
IS_CONFIRMED = "status_label = 'CONFIRMED'"
IS_PLAUSIBLE_STAY = f"stay_duration BETWEEN 1 AND {MAX_NIGHTS}"

HOTELS = TableSpec(
    name="hotels",
    columns=schemas.HOTELS,
    rules={"null_city": "city IS NULL", "invalid_star_rating": "star_rating = 0"},
    required=("star_rating",),
    staging={**schemas.HOTELS, "country_code": "int"},
    not_null=("city",),
    min_rows=40,
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=schemas.CUSTOMERS,
    rules={
        "null_email": "email IS NULL",
        "invalid_date_format": f"signup_date IS NOT NULL AND {parse_date('signup_date')} IS NULL",
    },
    required=("signup_date",),
    staging={**schemas.CUSTOMERS, "signup_date": "date"},
    derived={"signup_date": parse_date("signup_date")},
    not_null=("email",),
    min_rows=150,
)

BOOKINGS = TableSpec(
    name="bookings",
    columns=schemas.BOOKINGS,
    rules={
        "invalid_status": "booking_status = 4",
        "null_price": "price IS NULL AND booking_status IS NOT NULL",
    },
    mode="first",
    required=("booking_status",),
    staging={
        "booking_id": "bigint",
        "customer_id": "bigint",
        "hotel_id": "bigint",
        "check_in": "date",
        "check_out": "date",
        "price": "double",
        "currency": "string",
        "status_label": "string",
        "stay_duration": "int",
    },
    derived={
        "check_in": parse_date("check_in"),
        "check_out": parse_date("check_out"),
        "status_label": map_value("booking_status", STATUS_LABELS),
        "stay_duration": days_between(parse_date("check_in"), parse_date("check_out")),
    },
    error_extras=("status_label",),
    not_null=("price",),
    min_rows=400,
)

TRAVEL_TABLES = (HOTELS, CUSTOMERS, BOOKINGS)
