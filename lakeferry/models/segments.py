"""Segment customers by stay frequency, duration and recency."""

import json
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.models.stays import get_distinct_stays
from lakeferry.session import run_concurrently
from lakeferry.sources.filesystem import read_text, write_text
from lakeferry.sources.scratch import materialize_measured
from lakeferry.sources.writing import save

FEATURES = ("ln(stays)", "ln(mean_nights)", "recency_days")

_NUM_RESTARTS = 3


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and segment centroids in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load the model that ``segment_customers`` saved to ``folder``."""
        return cls(**json.loads(read_text(spark, f"{folder}/model.json")))

    def point(self) -> list[str]:
        """Return SQL expressions for the standardised features; constant features map to 0."""
        return [
            f"({sql} - {literal(mean)}) / {literal(stddev)}" if stddev > 1e-9 else "0D"
            for sql, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as ``segment``."""
        distances = (
            " + ".join(
                f"pow({x} - {literal(c)}, 2)" for x, c in zip(self.point(), centroid)
            )
            for centroid in self.centres
        )
        candidates = ", ".join(
            f"struct({sql} AS d, {index} AS segment)"
            for index, sql in enumerate(distances)
        )
        return customers.select(
            "*", *alias_exprs(segment=f"array_min(array({candidates})).segment")
        )


def _fit_centroids(
    customers: DataFrame, feature_exprs: list[str], num_segments: int, seed: int
) -> list[list[float]]:
    """Return the best centroids of several k-means runs on distinct points weighted by count."""
    grouped = customers.groupBy("stays", "mean_nights", "recency_days").agg(
        *alias_exprs(weight="count(*)")
    )
    points = grouped.select(
        *alias_exprs(point=f"array({', '.join(feature_exprs)})"), "weight"
    )
    points, metrics = materialize_measured(points, "points", point_count="count(*)")
    if metrics["point_count"] < 2:
        return [[0.0] * len(feature_exprs)]
    points = points.select(array_to_vector(col("point")).alias("features"), "weight")
    # Each initialisation step may pick only one extreme outlier, so the default of two is too few.
    params = {
        "k": num_segments,
        "weightCol": "weight",
        "initSteps": num_segments,
        "maxIter": 50,
    }
    jobs = [
        partial(KMeans(seed=seed + restart, **params).fit, points)
        for restart in range(_NUM_RESTARTS)
    ]
    best_model = min(
        run_concurrently(points.sparkSession, jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _build_customer_features(raw_bookings: DataFrame) -> DataFrame:
    """Compute confirmed ``stays``, ``mean_nights`` and days since last check-in per customer."""
    is_confirmed = (
        "booking_status = 1 AND price IS NOT NULL AND customer_id IS NOT NULL"
    )
    aggs = alias_exprs(
        stays="count(*)", mean_nights="avg(stay_duration)", last_day="max(check_in)"
    )
    features = (
        get_distinct_stays(raw_bookings.filter(is_confirmed))
        .groupBy("customer_id")
        .agg(*aggs)
    )
    features, metrics = materialize_measured(
        features, "habits", today="max(unix_date(last_day))"
    )
    recency = f"{literal(metrics['today'])} - unix_date(last_day)"
    return features.select("*", *alias_exprs(recency_days=recency)).drop("last_day")


def segment_customers(
    raw_bookings: DataFrame, folder: str, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers by confirmed stays; save the model and assignments to a new ``folder``."""
    spark = raw_bookings.sparkSession
    customers = _build_customer_features(raw_bookings)
    scaling_aggs = (
        f"array({', '.join(f'coalesce({agg_func}({sql}), 0)' for sql in FEATURES)})"
        for agg_func in ("avg", "stddev_pop")
    )
    scaler = Segmentation(*customers.selectExpr(*scaling_aggs).first(), centres=[])
    model = replace(
        scaler, centres=_fit_centroids(customers, scaler.point(), num_segments, seed)
    )
    write_text(spark, f"{folder}/model.json", json.dumps(asdict(model), indent=2))
    return save(model.assign(customers), f"{folder}/assignments")
