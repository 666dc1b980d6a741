"""Tests for table specs, row routing (clean, error or unrouted) and data quality gates."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from lakeferry.functions.sql import alias_exprs
from lakeferry.operators import gates, routing
from lakeferry.plans.spec import TableSpec, Thresholds
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS, TRAVEL_TABLES
from tests.support import make_dataframe, to_sorted_tuples

RUN_AT = datetime(2024, 3, 1, 4, 30, tzinfo=UTC)
COUNTS_SCHEMA = dict.fromkeys(("source_rows", "staging_rows", "error_rows"), "bigint")


def booking(check_in="20230101", check_out="20230104", price=10.0, status=1):
    return (1, 2, 3, check_in, check_out, price, "USD", status)


@pytest.mark.parametrize(
    ("spec", "row", "routes"),
    [
        (HOTELS, (1, "A", None, 1, 0), ["invalid_star_rating", "null_city"]),
        (HOTELS, (1, "A", None, 1, None), ["null_city"]),
        (HOTELS, (1, "A", "Aville", 1, None), ["unrouted star_rating"]),
        (HOTELS, (None, None, "", None, -1), ["clean"]),
        (replace(HOTELS, mode="first"), (1, "A", None, 1, 0), ["null_city"]),
        (CUSTOMERS, (1, "A", None, "20230230"), ["invalid_date_format", "null_email"]),
        (CUSTOMERS, (1, "A", "", None), ["unrouted signup_date"]),
        (CUSTOMERS, (1, "A", "", "20240229"), ["clean"]),
        (BOOKINGS, booking(price=None, status=4), ["invalid_status"]),
        (BOOKINGS, booking(price=None, status=9), ["null_price"]),
        (BOOKINGS, booking(price=None, status=None), ["unrouted booking_status"]),
        (BOOKINGS, booking(check_in="junk", price=-1.0, status=9), ["clean"]),
        (TableSpec("anything", {"id": "int"}), (None,), ["clean"]),
    ],
)
def test_row_is_routed_to_expected_outputs(spark, spec, row, routes):
    raw_df = make_dataframe(spark, spec.columns, [row])
    actual_routes = ["clean" for _ in routing.clean_rows(raw_df, spec).collect()]
    actual_routes += [
        error.error_reason
        for error in routing.error_rows(raw_df, spec, RUN_AT).collect()
    ]
    actual_routes += [
        f"unrouted {r.null_column}"
        for r in routing.unrouted_rows(raw_df, spec).collect()
    ]
    assert sorted(actual_routes) == routes


def test_clean_bookings_have_parsed_dates_labels_and_signed_durations(spark):
    rows = [
        booking(),
        booking(check_out="20221231", status=9),
        booking(check_in="2023-01-01", status=3),
    ]
    clean_df = routing.clean_rows(
        make_dataframe(spark, BOOKINGS.columns, rows), BOOKINGS
    )
    assert clean_df.select("check_in", "stay_duration", "status_label").collect() == [
        (date(2023, 1, 1), 3, "CONFIRMED"),
        (date(2023, 1, 1), -1, None),
        (None, None, "PENDING"),
    ]


def test_error_rows_preserve_original_values(cluster_like):
    row = booking(check_in=" 20230101", status=4)
    errors_df = routing.error_rows(
        make_dataframe(cluster_like, BOOKINGS.columns, [row]), BOOKINGS, RUN_AT
    )
    assert to_sorted_tuples(errors_df) == [(*row, "INVALID", "invalid_status", RUN_AT)]


@pytest.mark.parametrize("spec", TRAVEL_TABLES, ids=lambda spec: spec.name)
def test_outputs_match_declared_schemas_and_specs_round_trip_through_json(spark, spec):
    raw_df = make_dataframe(spark, spec.columns, [])
    assert routing.clean_rows(raw_df, spec).dtypes == list(spec.staging_schema.items())
    assert routing.error_rows(raw_df, spec, RUN_AT).dtypes == list(
        spec.error_schema.items()
    )
    assert TableSpec.from_json(spec.to_json()) == spec


@pytest.mark.parametrize(
    "mistake",
    [
        {"name": ".."},
        {"name": "errors"},
        {"mode": "any"},
        {"required": ("stars",)},
        {"not_null": ("town",)},
    ],
)
def test_invalid_spec_is_rejected(mistake):
    with pytest.raises(ValueError):
        replace(HOTELS, **mistake)


def test_require_columns_reports_all_missing_columns_in_order(spark):
    df = make_dataframe(
        spark, {"extra": "int", "CITY": "string", "name": "int", "hotel_id": "int"}, []
    )
    with pytest.raises(gates.MissingColumns) as exc_info:
        gates.require_columns(df, "hotels", HOTELS.columns)
    assert exc_info.value.columns == ["city", "country_code", "star_rating"]


@pytest.mark.parametrize(
    ("counts", "slo"),
    [
        ((50, 45, 5), "PASSED"),
        ((50, 44, 5), "FAILED"),
        ((50, 45, 6), "FAILED"),
        ((10_000, 8_999, 0), "FAILED"),
        ((100, 270, 0), "PASSED"),
        ((0, 0, 0), "FAILED"),
        ((50, 50, None), "FAILED"),
    ],
)
def test_thresholds_are_inclusive_and_unrounded(spark, counts, slo):
    assert (
        make_dataframe(spark, COUNTS_SCHEMA, [counts])
        .select(*alias_exprs(slo=gates.slo_verdict_sql()))
        .first()
        .slo
        == slo
    )


def test_row_ratio_gate_detects_duplicate_load_only_with_max_ratio(spark):
    counts_df = make_dataframe(spark, COUNTS_SCHEMA, [(100, 200, 0)])
    assert gates.gate_row_ratio(counts_df).first().verdict == "PASSED"
    assert gates.gate_row_ratio(counts_df, max_ratio=1.0).first().verdict == "TOO_MANY"


def test_gate_messages_report_metrics_or_reason_not_measured(spark):
    counts_df = make_dataframe(
        spark, COUNTS_SCHEMA, [(8, 16_000, 1), (0, 0, 0), (200, None, 15)]
    )
    records_df = gates.build_gate_records(counts_df, Thresholds(0.9, 0.1)).select(
        "status", "message"
    )
    assert records_df.collect() == [
        ("PASSED", "ratio=2000.00 (min=0.9) — source=8, target=16000"),
        ("FAILED", "error_rate=0.12 (max=0.1) — errors=1, total=8"),
        ("FAILED", "not measured: the source is empty"),
        ("FAILED", "not measured: the source is empty"),
        ("FAILED", "not measured: a row count is missing"),
        ("PASSED", "error_rate=0.07 (max=0.1) — errors=15, total=200"),
    ]
