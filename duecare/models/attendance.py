"""Predict attendance after a reminder, and estimate the effect of reminder delivery on it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecare.analytics import visits
from duecare.analytics.visits import ATTENDANCE_DAYS
from duecare.codes import DATING_CODES, LMP_CODE, PREGNANCY_WEEKS
from duecare.functions.dates import week_number, weeks_between
from duecare.functions.schedule import get_trimester
from duecare.models.fitting import fit_logistic_regression, threshold_features
from duecare.operators.readings import extract_typed_readings
from duecare.operators.relational import lookup, union_by_name
from duecare.settings import RunSettings
from duecare.sources.folders import materialize

_STRATUM_COLUMNS = ["district", "trimester", "visit_band", "absence_band"]
_VISIT_BANDS = (2, 3, 5)
_ABSENCE_BANDS = (28, 56)
_Z_SCORE_95 = 1.959964


def build_reminder_histories(
    ledger: DataFrame, observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return each reminder with its attendance outcome and patient history as of the send date."""
    events = union_by_name(
        visits.build_reminder_and_visit_events(ledger, observations, settings),
        _estimate_pregnancy_starts(observations),
    )
    patient_days = visits.aggregate_patient_days(events, "district", "week_zero")

    patient_window = Window.partitionBy("patient_id").orderBy("day")
    cumulative_window = patient_window.rowsBetween(Window.unboundedPreceding, 0)
    prior_days_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    reminder_date = F.when(F.col("delivered").isNotNull(), F.col("day"))
    histories = patient_days.withColumns(
        {
            "district": F.last("district", ignorenulls=True).over(cumulative_window),
            "age": week_number(F.col("day"))
            - F.last("week_zero", ignorenulls=True).over(cumulative_window),
            "visits": F.count("visit_date").over(cumulative_window),
            "reminders": F.count("delivered").over(prior_days_window),
            "last_reminder": F.max(reminder_date).over(prior_days_window),
        }
    )
    attended_after_reminder = (
        F.datediff("visit_date", "last_reminder") <= ATTENDANCE_DAYS
    )
    histories = histories.withColumn(
        "heeded", F.count_if(attended_after_reminder).over(cumulative_window)
    ).drop("week_zero")
    reminders = visits.with_attendance(histories, settings.today)
    return reminders.withColumn("days_away", F.datediff("send_date", "previous_visit"))


def predict_attendance(histories: DataFrame, predict_from: date) -> DataFrame:
    """Score reminders from ``predict_from`` on, training on outcomes finalized before that date."""
    histories = materialize(histories, "reminders")
    has_final_outcome = F.col("send_date") < F.lit(
        predict_from - timedelta(days=ATTENDANCE_DAYS)
    )
    probability = fit_logistic_regression(
        histories.filter(has_final_outcome), _build_features(), F.col("attended")
    )
    return histories.filter(F.col("send_date") >= F.lit(predict_from)).select(
        "patient_id", "send_date", "attended", probability.alias("attend_probability")
    )


def estimate_delivery_effect(histories: DataFrame, today: date) -> DataFrame:
    """Estimate the difference in attendance rate between delivered and undelivered reminders.

    Reminders are stratified by district, trimester, number of prior visits and time since the last
    visit. ``adjusted_effect`` is the Mantel-Haenszel risk difference over the strata that contain
    both groups. Its standard error is clustered by patient to account for repeated reminders. The
    result has one row per trimester and one with ``scope`` ``all``.

    A reminder is included only after its one-week attendance window closes. Until then, only
    positive outcomes are known, and including them would overstate attendance.
    """
    completed = histories.filter(
        F.date_add("send_date", ATTENDANCE_DAYS) < F.lit(today)
    )
    reminders = materialize(
        completed.select(
            "patient_id",
            F.coalesce(F.upper(F.trim("district")), F.lit("")).alias("district"),
            F.greatest(get_trimester(F.col("age")), F.lit(0)).alias("trimester"),
            _bucketize(F.col("visits"), _VISIT_BANDS).alias("visit_band"),
            _bucketize(F.col("days_away"), _ABSENCE_BANDS).alias("absence_band"),
            F.col("delivered").cast("int"),
            F.col("attended").cast("int"),
        ),
        "reminders",
    )
    stratum_means = reminders.groupBy(_STRATUM_COLUMNS).agg(
        F.avg("delivered").alias("mean_delivered"),
        F.avg("attended").alias("mean_attended"),
    )
    delivered = F.col("delivered")
    attended = F.col("attended")
    dx = delivered - F.col("mean_delivered")
    dy = attended - F.col("mean_attended")
    trimester = F.col("trimester")
    scope = F.when(trimester > 0, F.concat(F.lit("trimester_"), trimester)).otherwise(
        "unstaged"
    )
    sum_exprs = {
        "reminders": F.lit(1),
        "delivered": delivered,
        "compared": (dx != 0).cast("int"),
        "came_delivered": attended * delivered,
        "came_undelivered": attended * (1 - delivered),
        "xy": dx * dy,
        "xx": dx * dx,
    }
    per_patient = (
        lookup(reminders, stratum_means, _STRATUM_COLUMNS, "inner")
        .withColumn("scope", F.explode(F.array(F.lit("all"), scope)))
        .groupBy("scope", "patient_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    )
    xy, xx = F.col("xy"), F.col("xx")
    totals = per_patient.groupBy("scope").agg(
        F.count("*").alias("patients"),
        *(F.sum(name).alias(name) for name in sum_exprs),
        F.sum(xy * xy).alias("xy_xy"),
        F.sum(xy * xx).alias("xy_xx"),
        F.sum(xx * xx).alias("xx_xx"),
    )
    return _compute_effects(totals)


def _compute_effects(totals: DataFrame) -> DataFrame:
    attendance_delivered = F.try_divide("came_delivered", "delivered")
    attendance_undelivered = F.try_divide(
        "came_undelivered", F.col("reminders") - F.col("delivered")
    )
    effect = F.try_divide("xy", "xx")
    # Expanded form of the sum over patients of (xy - effect * xx)^2.
    residual_sum_squares = (
        F.col("xy_xy") - 2 * effect * F.col("xy_xx") + effect * effect * F.col("xx_xx")
    )
    standard_error = F.try_divide(
        F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0))), "xx"
    )
    return totals.select(
        "scope",
        "patients",
        "reminders",
        "delivered",
        "compared",
        attendance_delivered.alias("attendance_delivered"),
        attendance_undelivered.alias("attendance_undelivered"),
        (attendance_delivered - attendance_undelivered).alias("unadjusted_effect"),
        effect.alias("adjusted_effect"),
        standard_error.alias("standard_error"),
        (effect - _Z_SCORE_95 * standard_error).alias("effect_low"),
        (effect + _Z_SCORE_95 * standard_error).alias("effect_high"),
    )


def _estimate_pregnancy_starts(observations: DataFrame) -> DataFrame:
    """Return each dating reading's visit ``day`` and pregnancy start week (null if implausible)."""
    readings = extract_typed_readings(
        observations.filter(F.col("patient_id").isNotNull()), DATING_CODES
    )
    visit_date = F.col("visit_date")
    weeks_since_lmp = weeks_between(visit_date, F.col("date_value"))
    age = F.when(F.col("code") == LMP_CODE, weeks_since_lmp).otherwise(
        F.round("amount")
    )
    return readings.filter(visit_date.isNotNull()).select(
        "patient_id",
        visit_date.alias("day"),
        F.when(age.between(0, PREGNANCY_WEEKS), week_number(visit_date) - age).alias(
            "week_zero"
        ),
    )


def _bucketize(value: Column, thresholds: tuple[int, ...]) -> Column:
    return F.coalesce(
        sum(flag.cast("int") for flag in threshold_features(value, thresholds)),
        F.lit(-1),
    )


def _build_features() -> list[Column]:
    response_rate = F.try_divide("heeded", "reminders")
    return [
        F.col("delivered"),
        *threshold_features(F.col("visits"), (2, 4)),
        *threshold_features(F.col("days_away"), (14, 28, 56)),
        *threshold_features(F.col("reminders"), (1, 3)),
        *threshold_features(response_rate, (0.25, 0.5, 0.75)),
        *threshold_features(
            F.when(F.col("reminders") >= 3, response_rate), (0.25, 0.5, 0.75)
        ),
        *threshold_features(F.col("age"), (28, 36, 40)),
    ]
