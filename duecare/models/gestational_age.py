"""Impute gestational age from routine measurements, for visits with no LMP date or recorded age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecare.codes import (
    FUNDAL_HEIGHT_CODE,
    HAEMOGLOBIN_CODE,
    RECORDED_AGE_CODES,
    WEIGHT_CODE,
)
from duecare.models.fitting import fit_linear_regression
from duecare.operators.readings import extract_typed_readings
from duecare.sources.folders import materialize

MIN_WEEKS, MAX_WEEKS = 1, 42

# Measurement name -> (codes, minimum plausible value, maximum plausible value).
_MEASUREMENTS = {
    "height_cm": ((FUNDAL_HEIGHT_CODE,), 5, 50),
    "recorded_weeks": (RECORDED_AGE_CODES, MIN_WEEKS, MAX_WEEKS),
    "weight_kg": ((WEIGHT_CODE,), 30, 200),
    "haemoglobin": ((HAEMOGLOBIN_CODE,), 4, 20),
}
_SAME_PREGNANCY_DAYS = 140

# Fundal height grows by about a centimetre a week within this range, and more slowly outside it.
_STEADY_GROWTH_CM = (14, 36)


def impute_gestational_ages(observations: DataFrame, predict_from: date) -> DataFrame:
    """Predict the age at each measured visit from ``predict_from`` on, training on earlier visits.

    The recorded gestational age is used only as the label, never as a feature.
    """
    measured_visits = materialize(_get_measured_visits(observations), "visits")
    in_scoring_period = F.col("visit_date") >= F.lit(predict_from)
    predicted_weeks = fit_linear_regression(
        measured_visits.filter(~in_scoring_period),
        _build_features(),
        F.col("recorded_weeks"),
        (MIN_WEEKS + MAX_WEEKS) / 2,
    )
    clamped_weeks = F.least(
        F.greatest(predicted_weeks, F.lit(MIN_WEEKS)), F.lit(MAX_WEEKS)
    )
    return measured_visits.filter(in_scoring_period).select(
        "patient_id",
        "visit_date",
        "height_cm",
        "recorded_weeks",
        clamped_weeks.alias("predicted_weeks"),
    )


def _get_measured_visits(observations: DataFrame) -> DataFrame:
    """Return visits with a fundal height, adding a rolling smoothed height and weight gain."""
    all_codes = [code for codes, _, _ in _MEASUREMENTS.values() for code in codes]
    amount = F.col("amount")
    measurement_aggs = (
        F.max(
            F.when(F.col("code").isin(*codes) & amount.between(low, high), amount)
        ).alias(name)
        for name, (codes, low, high) in _MEASUREMENTS.items()
    )
    measured_visits = (
        extract_typed_readings(
            observations.filter(F.col("patient_id").isNotNull()), all_codes
        )
        .groupBy("patient_id", "visit_date")
        .agg(*measurement_aggs)
        .dropna(subset=["visit_date", "height_cm"])
    )
    epoch_day = F.unix_date("visit_date")
    lookback_window = (
        Window.partitionBy("patient_id")
        .orderBy(epoch_day)
        .rangeBetween(-_SAME_PREGNANCY_DAYS, 0)
    )
    return measured_visits.withColumns(
        {
            "smoothed_cm": F.avg(F.col("height_cm") - epoch_day / 7).over(
                lookback_window
            )
            + epoch_day / 7,
            "weight_gain": F.col("weight_kg")
            - F.min("weight_kg").over(lookback_window),
        }
    )


def _build_features() -> list[Column]:
    height = F.col("height_cm")
    smoothed = F.col("smoothed_cm")
    # Smoothing reduces measurement noise, but can't correct for a wrong date or a second pregnancy.
    estimated_height = F.when(F.abs(smoothed - height) <= 4, smoothed).otherwise(height)
    return [
        height,
        estimated_height,
        *(F.greatest(estimated_height - knot, F.lit(0)) for knot in _STEADY_GROWTH_CM),
        F.col("weight_gain"),
        F.col("haemoglobin"),
        F.col("haemoglobin").isNull(),
    ]
