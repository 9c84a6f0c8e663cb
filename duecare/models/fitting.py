"""Linear models fitted with Spark ML and returned as column expressions.

Scoring is then plain arithmetic inside whole-stage code generation. Null features are treated as 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.sources.folders import materialize

_RIDGE_PENALTY = 1e-3


def threshold_features(value: Column, thresholds: Iterable[float]) -> list[Column]:
    """Encode a numeric column as one ``value >= threshold`` indicator per threshold."""
    return [value >= threshold for threshold in thresholds]


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression of a boolean ``label`` on boolean features.

    Identical examples are first aggregated into one weighted row. The optimiser then iterates over
    a table whose size depends on the feature combinations, not on the number of examples.
    """
    # One dummy example per class keeps the fit defined if a class is missing or the input is empty.
    dummy_rows = _build_dummy_examples(examples, len(features), labels=[0.0, 1.0])
    weighted_rows = (
        _build_training_rows(examples, features, label)
        .union(dummy_rows)
        .groupBy("x", "label")
        .count()
    )
    weighted_rows = materialize(weighted_rows, "cells").withColumn(
        "features", array_to_vector(F.col("x"))
    )
    model = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(weighted_rows)
    return 1 / (
        1 + F.exp(-_linear_score(model.intercept, model.coefficients, features))
    )


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Fit a least-squares regression in one pass. Predict ``default`` if there are no examples."""
    dummy_row = _build_dummy_examples(
        examples, len(features), labels=[default]
    ).withColumn("w", F.lit(1e-6))
    weighted_rows = (
        _build_training_rows(examples, features, label)
        .withColumn("w", F.lit(1.0))
        .union(dummy_row)
    )
    regression = LinearRegression(
        weightCol="w", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(
        weighted_rows.withColumn("features", array_to_vector(F.col("x")))
    )
    return _linear_score(model.intercept, model.coefficients, features)


def _to_numeric_feature(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _build_training_rows(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    labelled = examples.filter(label.isNotNull())
    feature_array = F.array(*map(_to_numeric_feature, features))
    return labelled.select(
        feature_array.alias("x"), label.cast("double").alias("label")
    )


def _build_dummy_examples(
    df: DataFrame, width: int, labels: Sequence[float]
) -> DataFrame:
    one_row = df.sparkSession.range(0, 1, 1, 1)
    label = F.explode(F.lit([float(value) for value in labels]))
    return one_row.select(
        F.array_repeat(F.lit(0.0), width).alias("x"), label.alias("label")
    )


def _linear_score(
    intercept: float, weights: Iterable[float], features: Sequence[Column]
) -> Column:
    terms = (
        _to_numeric_feature(feature) * float(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, F.lit(float(intercept)))
