"""Price and cancellation models trained on historical stays.

Both models train on check-ins before a cutoff date and are evaluated on those from that date on.
Each run writes to a new folder, so a model that is in use is never overwritten.
"""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.functions.values import is_positive, is_in, map_value
from lakeferry.migration.enrich import filter_plausible_stays
from lakeferry.models.additive import AdditiveModel
from lakeferry.operators.routing import to_staging_schema
from lakeferry.operators.skew import spread_join
from lakeferry.plans.travel import BOOKINGS, CURRENCIES
from lakeferry.sources.filesystem import write_text
from lakeferry.sources.scratch import materialize
from lakeferry.sources.writing import save, save_with_metrics

log = logging.getLogger(__name__)

HOLDOUT_FROM = date(2024, 1, 1)
# Prices that differ from their currency's median by more than this factor are treated as unit
# errors. Set to infinity to keep them all.
MAX_PRICE_FACTOR = 20.0

_CURRENCY_FEATURES = [f"currency <=> {literal(code)}" for code in CURRENCIES[1:]]
_RATING_FEATURES = [f"star_rating <=> {stars}" for stars in (1, 2, 4, 5)]
_SEASON_FEATURES = [
    f"{func}(2 * pi() * month(check_in) / 12)" for func in ("sin", "cos")
]
_SCORE_BINS = 10_000


def get_distinct_stays(raw_bookings: DataFrame) -> DataFrame:
    """Cast and deduplicate confirmed, cancelled and pending bookings with a plausible stay."""
    typed_df = to_staging_schema(
        raw_bookings.filter("booking_status IN (1, 2, 3)"), BOOKINGS
    )
    return filter_plausible_stays(typed_df).drop("check_out").distinct()


def with_hotel_features(bookings: DataFrame, raw_hotels: DataFrame) -> DataFrame:
    """Add ``hotel_listed`` and ``star_rating``, deduplicating hotels to avoid join fan-out."""
    rating = "max(if(star_rating BETWEEN 1 AND 5, star_rating, NULL))"
    hotels = raw_hotels.groupBy("hotel_id").agg(
        *alias_exprs(star_rating=rating, hotel_listed="true")
    )
    return spread_join(bookings, hotels, ["hotel_id"], "left")


def median_nightly_price_sql(priced_df: DataFrame) -> str:
    """Return SQL that looks up the median nightly price for a row's currency.

    There are only five currencies, so the medians are collected and inlined.
    """
    median = "percentile_approx(price / stay_duration, 0.5, 1000)"
    valid_df = priced_df.filter(is_in("currency", CURRENCIES))
    medians = dict(
        valid_df.groupBy("currency").agg(*alias_exprs(median=median)).collect()
    )
    return map_value("currency", medians) if medians else "double(NULL)"


def fit_price_model(
    priced_df: DataFrame,
    median_sql: str,
    folder: str,
    max_factor: float = MAX_PRICE_FACTOR,
) -> AdditiveModel:
    """Fit the log nightly price, using only prices within ``max_factor`` of ``median_sql``."""
    nightly_price = "price / stay_duration"
    bounds = f"{literal(1 / max_factor)} AND {literal(max_factor)}"
    inliers = priced_df.filter(
        f"try_divide({nightly_price}, {median_sql}) BETWEEN {bounds}"
    )
    features = [
        *_CURRENCY_FEATURES,
        *_RATING_FEATURES,
        *_SEASON_FEATURES,
        "ln(stay_duration)",
    ]
    return AdditiveModel.fit(
        inliers, folder, f"ln({nightly_price})", features, {"hotel_id": 0.5}
    )


def with_estimated_price(model: AdditiveModel, stays: DataFrame) -> DataFrame:
    """Add the model's ``estimated_price`` for the whole stay, in the row's currency."""
    estimate = alias_exprs(estimated_price="exp(prediction) * stay_duration")
    return model.predict(stays).select(*stays.columns, *estimate)


def _write_quality_report(model: AdditiveModel, folder: str, metrics: dict) -> None:
    log.info("Held-out quality of %s: %s", model.folder, metrics)
    write_text(model.spark, f"{folder}/quality.json", json.dumps(metrics, indent=2))


def propose_prices(
    raw_bookings: DataFrame,
    raw_hotels: DataFrame,
    folder: str,
    holdout_from: date = HOLDOUT_FROM,
    max_factor: float = MAX_PRICE_FACTOR,
) -> DataFrame:
    """Estimate prices for stays with a null price, and for holdout stays to evaluate the model.

    Writes ``model``, ``proposals`` and ``quality.json`` to ``folder``. The report compares the
    median relative error against a baseline of nights times the currency's median nightly price.
    Staging data is not modified.
    """
    stays = get_distinct_stays(raw_bookings.filter(is_in("currency", CURRENCIES)))
    stays = materialize(with_hotel_features(stays, raw_hotels), "stays")
    is_holdout = f"check_in >= {literal(holdout_from)}"
    train_df = stays.filter(f"NOT {is_holdout} AND {is_positive('price')}")
    median_sql = median_nightly_price_sql(train_df)
    model = fit_price_model(train_df, median_sql, f"{folder}/model", max_factor)

    proposals = with_estimated_price(
        model, stays.filter(f"{is_holdout} OR price IS NULL")
    )
    proposals = proposals.withColumnRenamed("stay_duration", "nights").select(
        "booking_id",
        "hotel_id",
        "check_in",
        "nights",
        "currency",
        "price",
        "estimated_price",
    )

    def median_error_sql(estimate: str) -> str:
        relative_error = (
            f"if({is_positive('price')}, abs({estimate} / price - 1), NULL)"
        )
        return f"percentile_approx({relative_error}, 0.5, 1000)"

    proposals, metrics = save_with_metrics(
        proposals,
        f"{folder}/proposals",
        held_out_rows=f"count_if({is_positive('price')})",
        median_error=median_error_sql("estimated_price"),
        baseline_median_error=median_error_sql(f"nights * {median_sql}"),
    )
    _write_quality_report(model, folder, metrics)
    return proposals


def evaluate_classifier(scores: DataFrame, label: str, probability: str) -> dict:
    """Compute ROC AUC and calibration metrics from a fine-grained histogram of the scores."""
    bins = (
        scores.filter(f"{label} IS NOT NULL")
        .groupBy(*alias_exprs(bin=f"floor({probability} * {_SCORE_BINS})"))
        .agg(
            *alias_exprs(
                yes=f"count_if({label})",
                no=f"count_if(NOT {label})",
                mass=f"sum({probability})",
            )
        )
    )
    ranked = bins.select(
        "*", *alias_exprs(outranked="sum(no) OVER (ORDER BY bin) - no / 2")
    )
    aggs = alias_exprs(
        held_out_rows="coalesce(sum(yes + no), 0)",
        area_under_roc="try_divide(sum(yes * outranked), double(sum(yes)) * sum(no))",
        mean_probability="sum(mass) / sum(yes + no)",
        positive_share="sum(yes) / sum(yes + no)",
    )
    return ranked.agg(*aggs).first().asDict()


def score_cancellations(
    raw_bookings: DataFrame,
    raw_hotels: DataFrame,
    folder: str,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict the cancellation probability of each holdout stay, including pending ones.

    Writes ``model``, ``scores`` and ``quality.json`` to ``folder``.
    """
    stays = with_hotel_features(
        get_distinct_stays(raw_bookings.filter("price IS NOT NULL")), raw_hotels
    )
    is_cancelled = "if(status_label = 'PENDING', NULL, status_label = 'CANCELLED')"
    stays = stays.select("*", *alias_exprs(cancelled=is_cancelled))
    stays = materialize(stays.drop("price", "status_label"), "stays")
    is_holdout = f"check_in >= {literal(holdout_from)}"
    model = AdditiveModel.fit(
        stays.filter(f"NOT {is_holdout} AND cancelled IS NOT NULL"),
        f"{folder}/model",
        label="double(cancelled)",
        features=[*_CURRENCY_FEATURES, *_RATING_FEATURES, "ln(stay_duration)"],
        shrinkage={"hotel_id": 12, "customer_id": 4},
        binary=True,
    )
    scores = model.predict(stays.filter(is_holdout)).select(
        "booking_id",
        "hotel_id",
        "check_in",
        "cancelled",
        *alias_exprs(probability="prediction"),
    )
    scores = save(scores, f"{folder}/scores")
    _write_quality_report(
        model, folder, evaluate_classifier(scores, "cancelled", "probability")
    )
    return scores
