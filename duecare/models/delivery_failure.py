"""Predict reminder delivery failures, so that staff can reach those patients another way."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecare.functions.messages import FAILED, SENT
from duecare.functions.phones import MIN_DIGITS, split_ledger_phones
from duecare.models.fitting import fit_logistic_regression, threshold_features
from duecare.sources.folders import materialize
from duecare.sources.ledger import logged_on, has_patient_id, was_sent


def predict_delivery_failure(ledger: DataFrame, predict_from: date) -> DataFrame:
    """Train on the sends before ``predict_from``, and score those on or after that date.

    A send is keyed by patient, template and date. It failed if none of its rows was delivered.
    """
    sends = materialize(_get_sends_with_history(ledger), "sends")
    in_scoring_period = F.col("send_date") >= F.lit(predict_from)
    probability = fit_logistic_regression(
        sends.filter(~in_scoring_period), _build_features(), F.col("failed")
    )
    return sends.filter(in_scoring_period).select(
        "patient_id",
        "template",
        "send_date",
        "failed",
        probability.alias("failure_probability"),
    )


def _get_sends_with_history(ledger: DataFrame) -> DataFrame:
    """Return each send with earlier days' delivery stats for its patient and raw ``mobile_no``."""
    sends = (
        ledger.filter(has_patient_id() & F.col("status").isin(SENT, FAILED))
        .groupBy("patient_id", "template", logged_on().alias("send_date"))
        .agg(
            (~F.bool_or(was_sent())).alias("failed"),
            F.max("mobile_no").alias("mobile_no"),
        )
    )
    prior_days_window = (
        Window.partitionBy("patient_id", "mobile_no")
        .orderBy(F.unix_date("send_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    failed = F.col("failed")
    send_date = F.col("send_date")
    history_aggs = {
        "failures": F.count_if(failed),
        "successes": F.count_if(~failed),
        "last_failure": F.max(F.when(failed, send_date)),
        "last_success": F.max(F.when(~failed, send_date)),
    }
    return sends.withColumns(
        {name: expr.over(prior_days_window) for name, expr in history_aggs.items()}
    )


def _build_features() -> list[Column]:
    primary_phone, secondary_phone = split_ledger_phones(F.col("mobile_no")).values()
    failures = F.col("failures")
    successes = F.col("successes")
    return [
        primary_phone.startswith("0"),
        F.length(primary_phone) < MIN_DIGITS,
        primary_phone.endswith("000000"),
        F.length(secondary_phone) >= MIN_DIGITS,
        *threshold_features(successes, (1, 3)),
        *threshold_features(failures, (1, 2, 3)),
        *threshold_features(F.when(successes == 0, failures), (1, 2, 3)),
        F.col("last_failure") > F.col("last_success"),
    ]
