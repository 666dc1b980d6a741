"""Schema definitions for all input tables."""

HOTELS = {
    "hotel_id": "bigint",
    "name": "string",
    "city": "string",
    "country_code": "bigint",
    "star_rating": "int",
}

CUSTOMERS = {
    "customer_id": "bigint",
    "name": "string",
    "email": "string",
    "signup_date": "string",
}

BOOKINGS = {
    "booking_id": "bigint",
    "customer_id": "bigint",
    "hotel_id": "bigint",
    "check_in": "string",
    "check_out": "string",
    "price": "double",
    "currency": "string",
    "booking_status": "int",
}

BOOKING_CHANGES = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
    "exported_at": "timestamp",
    **BOOKINGS,
    "replaces_id": "bigint",
}

BOOKING_FILES = {
    "file_id": "bigint",
    "delivery_id": "bigint",
    "file_path": "string",
    "landed_at": "timestamp",
    "content": "binary",
}

RUN_COUNTS = {
    "count_id": "bigint",
    "run_id": "bigint",
    "feed_id": "bigint",
    "run_at": "timestamp",
    "table_name": "string",
    "source_rows": "bigint",
    "staging_rows": "bigint",
    "error_rows": "bigint",
}

RUN_STEPS = {
    "attempt_id": "bigint",
    "run_id": "bigint",
    "step_name": "string",
    "attempt": "int",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "outcome": "string",
}

TABLES = {
    "hotels": HOTELS,
    "customers": CUSTOMERS,
    "bookings": BOOKINGS,
    "bookings_mirror": BOOKINGS,
    "booking_changes": BOOKING_CHANGES,
    "booking_files": BOOKING_FILES,
    "hotel_snapshots": {**HOTELS, "snapshot_date": "date"},
    "run_counts": RUN_COUNTS,
    "run_steps": RUN_STEPS,
    "countries": {
        "country_code": "bigint",
        "iso_code": "string",
        "country_name": "string",
    },
    "fx_rates": {
        "rate_id": "bigint",
        "rate_date": "date",
        "currency": "string",
        "usd_per_unit": "double",
    },
}
