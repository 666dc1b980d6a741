"""Tests for holdout leakage, model persistence and detection of injected anomalies."""

import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from lakeferry.functions.sql import alias_exprs
from lakeferry.models import queries, stays
from lakeferry.models.additive import AdditiveModel
from lakeferry.models.rules import suggest_spec
from lakeferry.models.segments import Segmentation, segment_customers
from lakeferry.models.unusual import score_anomalies
from lakeferry.operators import routing
from lakeferry.operators.gates import slo_verdict_sql
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS
from lakeferry.reports.customers import estimate_guest_counts, guest_summaries
from tests import expectations
from tests.expectations import area_under_roc
from tests.odd_tables import BASE_TIMESTAMP, SCHEMAS, write_tables
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples


def generate_valid_bookings(count=3000):
    """Generate bookings priced by hotel, nights and currency, with one currency per customer."""
    rng, rows = random.Random(11), []
    for booking_id in range(1, count + 1):
        customer_id, hotel_id, nights = (
            rng.randint(1, 200),
            rng.randint(1, 20),
            rng.randint(1, 7),
        )
        check_in = date(2023, 1, 1) + timedelta(rng.randrange(450))
        currency, exchange_rate = ("JPY", 150) if customer_id % 4 == 0 else ("USD", 1)
        price = round(
            30 * 1.2**hotel_id * nights * exchange_rate * rng.uniform(0.9, 1.1), 2
        )
        stay_dates = (
            f"{day:%Y%m%d}" for day in (check_in, check_in + timedelta(nights))
        )
        status = 2 if rng.random() < nights / 12 else 1
        rows.append(
            (booking_id, customer_id, hotel_id, *stay_dates, price, currency, status)
        )
    return rows


def changed(row, **values):
    return tuple((dict(zip(BOOKINGS.columns, row)) | values).values())


@pytest.fixture
def hotels(spark):
    return make_dataframe(
        spark, HOTELS.columns, [(n, "Inn", "Aville", 1, 3) for n in (1, *range(1, 21))]
    )


def test_additive_model_recovers_known_effects_and_predicts_after_reload(
    spark, tmp_path
):
    train_df = spark.range(400).selectExpr(
        "id % 4 AS x", "id DIV 200 AS k", "1 + 2 * x + k AS y"
    )
    model = AdditiveModel.fit(train_df, str(tmp_path), "y", ["x", "7"], {"k": 0})
    assert model.coefficients == pytest.approx({"1": 1.5, "x": 2, "7": 0}, abs=1e-3)
    test_df = make_dataframe(
        spark, {"x": "bigint", "k": "bigint"}, [(1, 0), (1, 1), (1, 5), (1, None)]
    )
    predictions_df = AdditiveModel.load(spark, str(tmp_path)).predict(test_df)
    assert [row[2] for row in to_sorted_tuples(predictions_df)] == pytest.approx(
        [3, 4, 3.5, 3.5], abs=1e-3
    )


def test_holdout_prices_do_not_leak_into_estimates(spark, hotels, tmp_path):
    rows = generate_valid_bookings()
    masked_rows = [
        changed(row, price=None) if row[3] >= "2024" else row for row in rows
    ]
    estimates_df, masked_estimates_df = (
        stays.propose_prices(
            make_dataframe(spark, BOOKINGS.columns, input_rows),
            hotels,
            str(tmp_path / name),
        )
        for name, input_rows in (("seen", rows), ("hidden", masked_rows))
    )
    assert_same_rows(estimates_df.drop("price"), masked_estimates_df.drop("price"))
    metrics = json.loads((tmp_path / "seen" / "quality.json").read_text())
    assert metrics["median_error"] < 0.07 and metrics["baseline_median_error"] > 0.5


def test_holdout_statuses_do_not_leak_into_scores(spark, hotels, tmp_path):
    rows = generate_valid_bookings()
    masked_rows = [
        changed(row, booking_status=3) if row[3] >= "2024" else row for row in rows
    ]
    scores_df, masked_scores_df = (
        stays.score_cancellations(
            make_dataframe(spark, BOOKINGS.columns, input_rows),
            hotels,
            str(tmp_path / name),
        )
        for name, input_rows in (("seen", rows), ("hidden", masked_rows))
    )
    assert_same_rows(scores_df.drop("cancelled"), masked_scores_df.drop("cancelled"))
    labels, probabilities = map(
        np.array, zip(*scores_df.select("cancelled", "probability").collect())
    )
    metrics = json.loads((tmp_path / "seen" / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(labels, probabilities), abs=1e-3
    )


def test_reloaded_segmentation_reproduces_assignments(spark, tmp_path):
    assigned_df = segment_customers(
        make_dataframe(spark, BOOKINGS.columns, generate_valid_bookings()),
        str(tmp_path),
    )
    reassigned_df = Segmentation.load(spark, str(tmp_path)).assign(
        assigned_df.drop("segment")
    )
    assert_same_rows(reassigned_df, assigned_df)
    assert assigned_df.select("segment").distinct().count() == 5


def test_placeholder_date_does_not_collapse_segments(spark, tmp_path):
    check_in_dates = [date(2023, 1, 1) + timedelta(n) for n in range(200)] + [
        date(1900, 1, 1)
    ]
    bookings = [
        (n, n, 1, f"{day:%Y%m%d}", f"{day + timedelta(2):%Y%m%d}", 9.0, "USD", 1)
        for n, day in enumerate(check_in_dates)
    ]
    folder = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | {"bookings": bookings})
    expectations.segment_customers(
        queries.segment_customers(spark, folder).toArrow(), folder
    )


def test_suggested_bounds_are_weighted_by_row_frequency(spark):
    amounts_df = spark.range(20_000).selectExpr(
        "if(id < 90, 1e9 + id, 1 + id % 200 / 10D) AS amount"
    )
    assert (
        max(
            suggestion.violating_rows or 0
            for suggestion in suggest_spec(amounts_df, "t").suggestions
        )
        == 90
    )


def test_injected_anomalies_score_highest_with_expected_cause(spark, hotels, tmp_path):
    base_row = (0, 1, 1, "20230610", "20230612", 72.0, "USD", 1)
    anomalies = {
        # This price is typical for the table overall but an outlier for this hotel.
        "price": changed(base_row, price=1500.0),
        "stay": changed(base_row, check_out="20240110", price=36.0 * 214),
        "date": changed(base_row, check_in="20990610", check_out="20990612"),
        "currency": changed(base_row, currency="JPY", price=72.0 * 150),
        "customer": changed(base_row, customer_id=999),
        "hotel": changed(base_row, hotel_id=999, price=400.0),
    }
    rows = [
        changed(row, booking_id=-index) for index, row in enumerate(anomalies.values())
    ]
    bookings = routing.clean_rows(
        make_dataframe(spark, BOOKINGS.columns, generate_valid_bookings() + rows),
        BOOKINGS,
    )
    customers = make_dataframe(
        spark, CUSTOMERS.columns, [(n, "A", "", "20200101") for n in range(1, 201)]
    )
    scores_df = score_anomalies(bookings, customers, hotels, str(tmp_path))
    top_rows = scores_df.orderBy(scores_df.score.desc()).take(len(anomalies))
    assert {-row.booking_id: row.main_cause for row in top_rows} == dict(
        enumerate(anomalies)
    )


def test_suggested_spec_rejects_exactly_the_injected_defects(spark):
    rows = generate_valid_bookings()
    defects = {
        "null_hotel_id": {"hotel_id": None},
        "malformed_check_in": {"check_in": "2023-01-05"},
        "out_of_range_check_out": {"check_out": "20991231"},
        "not_positive_price": {"price": -5.0},
        "out_of_range_price": {"price": 1e12},
        "not_finite_price": {"price": math.nan},
        "check_out_not_after_check_in": {"check_out": "20221231"},
        "unknown_currency": {"currency": "usd"},
        "unknown_booking_status": {"booking_status": 9},
    }
    for index, values in enumerate(defects.values()):
        rows[index] = changed(rows[index], **values)
    raw_df = make_dataframe(spark, BOOKINGS.columns, rows)
    draft = suggest_spec(raw_df, "bookings")

    spec = TableSpec.from_json(draft.spec.to_json())
    rejected_df = routing.error_rows(raw_df, spec, BASE_TIMESTAMP).select(
        "booking_id", "error_reason"
    )
    assert dict(rejected_df.collect()) == dict(enumerate(defects, start=1))
    counts_df = raw_df.agg(*alias_exprs(**routing.route_count_aggregates(spec)))
    counts_df = counts_df.withColumnsRenamed(
        {"input_rows": "source_rows", "clean_rows": "staging_rows"}
    )
    assert (
        counts_df.selectExpr(slo_verdict_sql(draft.thresholds)).first()[0] == "PASSED"
    )
    assert len(rows) / 2 < spec.min_rows < len(rows)


def test_guest_summaries_merge_across_loads(spark):
    def summarize_batch(start_id):
        df = spark.range(start_id, start_id + 30_000).toDF("customer_id")
        return guest_summaries(
            df.selectExpr(
                "*", "'Aville' AS hotel_city", "DATE '2023-01-01' AS check_in"
            )
        )

    total = (
        estimate_guest_counts(summarize_batch(0).union(summarize_batch(20_000)))
        .filter("grain = 'total'")
        .first()
    )
    assert total.booking_rows == 60_000 and total.guests == pytest.approx(
        50_000, rel=0.03
    )
