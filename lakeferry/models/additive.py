"""Regression on a few features, plus a regularised effect per hotel or customer.

The features have low cardinality, so rows are pre-aggregated into weighted groups and MLlib
iterates over only those. Ids have too high a cardinality to be features; their effects are
estimated by aggregation, stored as lookup tables and applied with joins.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from lakeferry.functions.sql import to_ddl, literal, alias_exprs
from lakeferry.operators.skew import spread_join
from lakeferry.sources.filesystem import read_text, write_text
from lakeferry.sources.scratch import materialize_measured

# Keeps the coefficients finite when features are collinear or perfectly separate the classes.
_RIDGE_PENALTY = 1e-4


def _compute_baseline_score(label_sum: float, weight: float, binary: bool) -> float:
    """Return the intercept-only score, which is finite even for empty or single-class data."""
    return (
        math.log((label_sum + 1) / (weight - label_sum + 1))
        if binary
        else label_sum / max(weight, 1)
    )


def _fit_regression(
    df: DataFrame, label: str, features: Sequence[str], binary: bool
) -> list[float]:
    """Fit a weighted GLM and return the intercept followed by one coefficient per feature."""
    columns = {f"x{index}": f"double({sql})" for index, sql in enumerate(features)}
    grouped = df.groupBy(*alias_exprs(**columns)).agg(
        *alias_exprs(label=f"avg({label})", weight="double(count(*))")
    )
    grouped, metrics = materialize_measured(
        grouped,
        "cells",
        weight="coalesce(sum(weight), 0)",
        total="coalesce(sum(label * weight), 0)",
        varies="min(label) < max(label)",
        varying=f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
    )
    if not metrics["varies"]:
        return [
            _compute_baseline_score(metrics["total"], metrics["weight"], binary),
            *(0.0 for _ in columns),
        ]
    varying_cols = [name for name, varies in zip(columns, metrics["varying"]) if varies]
    regression = GeneralizedLinearRegression(
        family="binomial" if binary else "gaussian",
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        tol=1e-3,
    )
    model = regression.fit(
        grouped.withColumn("features", array_to_vector(array(*varying_cols)))
    )
    coefficients = dict(zip(varying_cols, map(float, model.coefficients)))
    return [model.intercept, *(coefficients.get(name, 0.0) for name in columns)]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model persisted to a folder, so a later job can load it and score new rows.

    Attributes:
        binary: whether the score is the log-odds of a 0/1 label rather than the label itself.
        coefficients: weights keyed by feature SQL expression; the feature ``1`` is the intercept.
        effect_keys: the id columns that have an effects table, mapped to their data types.
    """

    spark: SparkSession
    folder: str
    binary: bool
    coefficients: Mapping[str, float]
    effect_keys: Mapping[str, str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        folder: str,
        label: str,
        features: Sequence[str],
        shrinkage: Mapping[str, float],
        binary: bool = False,
    ) -> "AdditiveModel":
        """Fit the regression, estimate per-id effects from the residuals, and save the model.

        ``shrinkage`` maps each id column to the weight of a zero-effect prior, so effects of ids
        with few rows stay near zero. Features must not be null, and ``folder`` must be new.
        """
        coefficients = dict(
            zip(["1", *features], _fit_regression(df, label, features, binary))
        )
        model = cls(df.sparkSession, folder, binary, coefficients, {})
        fisher_information = "prediction * (1 - prediction)" if binary else "1"
        for key, prior_weight in shrinkage.items():
            effect = f"sum({label} - prediction) / (sum({fisher_information}) + {prior_weight}D)"
            predictions = model.predict(df.filter(f"{key} IS NOT NULL"))
            effects = predictions.groupBy(key).agg(*alias_exprs(effect=effect))
            effects.write.parquet(f"{folder}/{key}")
            effect_keys = {**model.effect_keys, key: dict(df.dtypes)[key]}
            model = cls(model.spark, folder, binary, coefficients, effect_keys)
        params = {
            "binary": binary,
            "coefficients": coefficients,
            "effect_keys": model.effect_keys,
        }
        write_text(model.spark, f"{folder}/model.json", json.dumps(params, indent=2))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AdditiveModel":
        """Load the model that ``fit`` saved to ``folder``."""
        return cls(
            spark, folder, **json.loads(read_text(spark, f"{folder}/model.json"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column; unseen or null ids get an effect of zero."""
        terms = [
            f"{literal(weight)} * double({sql})"
            for sql, weight in self.coefficients.items()
        ]
        scored = df
        for key, dtype in self.effect_keys.items():
            reader = self.spark.read.schema(to_ddl({key: dtype, "effect": "double"}))
            effects = reader.parquet(f"{self.folder}/{key}").toDF(key, f"_{key}_effect")
            scored = spread_join(scored, effects, [key], "left", keys_like=df)
            terms.append(f"coalesce(_{key}_effect, 0)")
        score = " + ".join(terms)
        prediction = f"1 / (1 + exp(-({score})))" if self.binary else score
        return scored.select(*df.columns, *alias_exprs(prediction=prediction))
