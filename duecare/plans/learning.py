"""Plans for fitting models and estimating effects from the programme's historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecare.models import (
    attendance,
    delivery_failure,
    gestational_age,
    record_matching,
)
from duecare.plans.defaults import EXTRACT_RUN, PREDICT_FROM
from duecare.settings import RunSettings
from duecare.sources.tables import read_table, read_tables


def delivery_failure_model(
    spark: SparkSession, data_dir: str, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Predict recent reminders' failure probabilities from phone numbers and their send history."""
    ledger = read_table(spark, data_dir, "send_ledger")
    return delivery_failure.predict_delivery_failure(ledger, predict_from)


def attendance_model(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    predict_from: date = PREDICT_FROM,
) -> DataFrame:
    """Predict the probability that each recently reminded patient attends within a week."""
    return attendance.predict_attendance(
        _load_reminder_histories(spark, data_dir, settings), predict_from
    )


def reminder_effect_estimate(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Estimate the effect of reminder delivery on attendance among otherwise similar patients."""
    return attendance.estimate_delivery_effect(
        _load_reminder_histories(spark, data_dir, settings), settings.today
    )


def gestational_age_imputation(
    spark: SparkSession, data_dir: str, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Impute gestational age at recent visits from fundal height and other measurements."""
    return gestational_age.impute_gestational_ages(
        read_table(spark, data_dir, "observations"), predict_from
    )


def duplicate_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of duplicate patient records with their match probabilities."""
    return record_matching.score_candidate_pairs(
        read_table(spark, data_dir, "observations")
    )


def person_index(
    spark: SparkSession, data_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Assign a shared person ID to patient records that probably belong to the same person."""
    observations = read_table(spark, data_dir, "observations")
    scored_pairs = record_matching.score_candidate_pairs(observations)
    return record_matching.resolve_persons(observations, scored_pairs, min_probability)


def _load_reminder_histories(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> DataFrame:
    tables = read_tables(spark, data_dir, "send_ledger", "observations")
    return attendance.build_reminder_histories(*tables, settings)
