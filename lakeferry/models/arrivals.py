"""Forecast daily arrivals per city as a baseline for validating load volumes."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.sources.frames import from_records

DAYS_PER_YEAR = 365.25
FIT_FROM = date(2022, 1, 1)
FORECAST_FROM = date(2024, 1, 1)
HORIZON_DAYS = 28


def _build_design_matrix(num_days: int) -> np.ndarray:
    """Build one row per day with weekday indicators, a linear trend and annual seasonality."""
    day_index = np.arange(num_days)
    angle = 2 * np.pi * day_index / DAYS_PER_YEAR
    return np.column_stack(
        [np.eye(7)[day_index % 7], day_index, np.sin(angle), np.cos(angle)]
    )


def forecast_arrivals(
    enriched_df: DataFrame,
    fit_from: date = FIT_FROM,
    forecast_from: date = FORECAST_FROM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit each city's daily check-ins by least squares and return forecast and actual counts.

    All cities share one design matrix, so each coefficient is a weighted sum of a city's check-ins
    with weights that depend only on the date. A single aggregation therefore fits every city,
    and days without arrivals do not need to be zero-filled.
    """
    fit_days = (forecast_from - fit_from).days
    design = _build_design_matrix(fit_days + horizon_days)
    weights = np.zeros_like(design)
    weights[:fit_days] = np.linalg.pinv(design[:fit_days]).T
    records = [
        {
            "check_in": fit_from + timedelta(day),
            "ahead": day - fit_days,
            "weights": row.tolist(),
        }
        for day, row in enumerate(weights)
    ]
    schema = {"check_in": "date", "ahead": "int", "weights": "array<double>"}
    calendar = broadcast(from_records(enriched_df.sparkSession, records, schema))

    def array_sql(items) -> str:
        return f"array({', '.join(items)})"

    terms = range(design.shape[1])
    city_models = (
        enriched_df.join(calendar, "check_in")
        .groupBy("hotel_city")
        .agg(
            *alias_exprs(
                has_history="min(ahead) < 0",
                coefficients=array_sql(f"sum(weights[{term}])" for term in terms),
                actual=array_sql(
                    f"count_if(ahead = {offset})" for offset in range(horizon_days)
                ),
            )
        )
        .filter("has_history")
    )
    future_design = array_sql(
        array_sql(map(literal, row)) for row in design[fit_days:].tolist()
    )
    forecast = " + ".join(
        f"coefficients[{term}] * regressors[{term}]" for term in terms
    )
    return city_models.selectExpr(
        "*", f"posexplode({future_design}) AS (ahead, regressors)"
    ).select(
        "hotel_city",
        *alias_exprs(
            arrival_date=f"date_add({literal(forecast_from)}, ahead)",
            expected_arrivals=f"greatest({forecast}, 0)",
            actual_arrivals="actual[ahead]",
        ),
    )
