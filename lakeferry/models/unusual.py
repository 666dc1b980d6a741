"""Score clean bookings for anomalies to detect corruption that validation rules miss.

Each booking falls into one bin per feature, and its surprisal is the log ratio of the largest
bin's count to its own bin's count (Goldstein and Dengel's histogram-based outlier score, HBOS).
Features are contextual: a price is compared with the expected price for that stay and hotel, and
a currency with the currencies of that customer's other bookings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeferry.functions.dates import parse_date
from lakeferry.functions.sql import literal, alias_exprs, explode_rows
from lakeferry.functions.values import first_matching_label, is_positive, is_in
from lakeferry.models.stays import (
    fit_price_model,
    median_nightly_price_sql,
    with_estimated_price,
    with_hotel_features,
)
from lakeferry.operators.skew import spread_join
from lakeferry.plans.travel import CURRENCIES, IS_PLAUSIBLE_STAY
from lakeferry.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "booking_id",
    "customer_id",
    "hotel_id",
    "check_in",
    "stay_duration",
    "currency",
    "price",
)
_CAN_BE_PRICED = f"{IS_PLAUSIBLE_STAY} AND {is_in('currency', CURRENCIES)}"
_SAME_CURRENCY_COUNT = " + ".join(
    f"if(currency = '{c}', uses_{c}, 0)" for c in CURRENCIES
)
_PRICE_RATIO = "try_divide(price, coalesce(expected_price, price))"

# SQL for each feature's bin index; values that cannot be computed share a dedicated null bin.
# Bins are logarithmic, monthly or boolean, so each feature has bounded cardinality.
ANOMALY_FEATURES = {
    "price": f"if({is_positive(_PRICE_RATIO)} AND price > 0, rint(3 * ln({_PRICE_RATIO})), NULL)",
    "stay": "sign(stay_duration) * rint(2 * log1p(abs(stay_duration)))",
    "date": "year(check_in) * 12 + month(check_in)",
    "currency": f"nullif({_SAME_CURRENCY_COUNT}, 0) * 4 < customer_bookings",
    "customer": "if(customer_listed, (check_in < signed_up) IS TRUE, NULL)",
    "hotel": "hotel_listed",
}
_NULL_BIN = -(2**31)


def _build_customer_features(
    bookings: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Compute each customer id's existence flag, signup date and booking counts per currency."""
    accounts = raw_customers.select(
        "customer_id", *alias_exprs(signed_up=parse_date("signup_date"), listed="true")
    )
    currency_aggs = {
        f"uses_{code}": f"count_if(currency = {literal(code)})" for code in CURRENCIES
    }
    return (
        bookings.select("customer_id", "currency")
        .unionByName(accounts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *alias_exprs(
                customer_listed="any(listed)",
                signed_up="min(signed_up)",
                customer_bookings="count(currency)",
                **currency_aggs,
            )
        )
    )


def _with_expected_price(stays: DataFrame, folder: str) -> DataFrame:
    train_df = stays.filter(f"{_CAN_BE_PRICED} AND {is_positive('price')}")
    model = fit_price_model(train_df, median_nightly_price_sql(train_df), folder)
    expected_price = alias_exprs(
        expected_price=f"if({_CAN_BE_PRICED}, estimated_price, NULL)"
    )
    return with_estimated_price(model, stays).select("*", *expected_price)


def _with_surprisal_scores(binned: DataFrame) -> DataFrame:
    """Add ``<feature>_surprise`` for each ``<feature>_bin``, counting all bins in one pass."""
    unpivot_expr = explode_rows(
        {"aspect": literal(name), "bin": f"{name}_bin"} for name in ANOMALY_FEATURES
    )
    counts = (
        binned.selectExpr(unpivot_expr)
        .groupBy("aspect", "bin")
        .agg(*alias_exprs(n="count(*)"))
    )
    surprisal = "ln(max(n) OVER (PARTITION BY aspect) / n)"
    bin_scores = materialize(
        counts.select("aspect", "bin", *alias_exprs(surprise=surprisal)), "surprises"
    )
    for feature in ANOMALY_FEATURES:
        lookup = bin_scores.filter(f"aspect = {literal(feature)}").drop("aspect")
        lookup = lookup.toDF(f"{feature}_bin", f"{feature}_surprise")
        binned = binned.join(broadcast(lookup), f"{feature}_bin")
    return binned


def score_anomalies(
    bookings: DataFrame, raw_customers: DataFrame, raw_hotels: DataFrame, folder: str
) -> DataFrame:
    """Return each staged booking with per-feature surprisals, their sum and the ``main_cause``.

    A ``score`` of 0 is the least anomalous, and each increase of 2.3 means ten times rarer. The
    price model is saved to ``folder``.
    """
    stays = materialize(
        with_hotel_features(bookings.select(*_OUTPUT_COLUMNS), raw_hotels), "stays"
    )
    priced_df = _with_expected_price(stays, folder)
    customer_features = _build_customer_features(stays, raw_customers)
    enriched_df = spread_join(
        priced_df, customer_features, ["customer_id"], "left", keys_like=stays
    )
    bins = {
        f"{feature}_bin": f"coalesce(int({sql}), {_NULL_BIN})"
        for feature, sql in ANOMALY_FEATURES.items()
    }
    binned = materialize(
        enriched_df.select(*_OUTPUT_COLUMNS, "expected_price", *alias_exprs(**bins)),
        "binned",
    )

    surprisal_cols = [f"{feature}_surprise" for feature in ANOMALY_FEATURES]
    max_surprisal = f"nullif(greatest({', '.join(surprisal_cols)}), 0)"
    cause = first_matching_label(
        {
            feature: f"{feature}_surprise = {max_surprisal}"
            for feature in ANOMALY_FEATURES
        }
    )
    score_exprs = alias_exprs(score=" + ".join(surprisal_cols), main_cause=cause)
    return _with_surprisal_scores(binned).select(
        *_OUTPUT_COLUMNS, "expected_price", *surprisal_cols, *score_exprs
    )
