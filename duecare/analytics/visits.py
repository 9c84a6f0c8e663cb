"""Visit analytics: visit intervals, attendance after reminders, and server sync lag.

Window functions here run over one row per patient per day, so partition size is bounded by the date
range regardless of how many observations a patient or placeholder identifier has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecare.functions.dates import SECONDS_PER_DAY, days_between
from duecare.functions.schedule import LONGEST_CADENCE_DAYS
from duecare.operators.readings import visit_date
from duecare.operators.relational import with_columns_computed_once, union_by_name
from duecare.settings import RunSettings
from duecare.sources.ledger import logged_on, has_patient_id, was_sent

ATTENDANCE_DAYS = 7

_LAG_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def visits(
    observations: DataFrame, key: str, end_date: date | None = None
) -> DataFrame:
    """Return observations with a non-null ``key`` and valid ``visit_date``, up to ``end_date`` if set."""
    dated_df = with_columns_computed_once(
        observations.filter(F.col(key).isNotNull()), visit_date=visit_date()
    )
    date_col = F.col("visit_date")
    return dated_df.filter(
        date_col.isNotNull() if end_date is None else date_col <= F.lit(end_date)
    )


def compute_visit_intervals(
    observations: DataFrame, today: date, long_gap_days: int = LONGEST_CADENCE_DAYS
) -> DataFrame:
    """Compute the visit count and statistics on the gaps between visits for each identifier."""
    visit_days = (
        visits(observations, "identifier", today)
        .select("identifier", "visit_date")
        .distinct()
    )
    previous_visit = F.lag("visit_date").over(
        Window.partitionBy("identifier").orderBy("visit_date")
    )
    gaps = visit_days.withColumn(
        "gap", days_between(F.col("visit_date"), previous_visit)
    )
    return gaps.groupBy("identifier").agg(
        F.count("*").alias("visits"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.max("gap").alias("longest_gap"),
        F.median("gap").alias("median_gap"),
        F.count_if(F.col("gap") > long_gap_days).alias("long_gaps"),
    )


def build_reminder_and_visit_events(
    ledger: DataFrame, observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Union reminders and visits into one event table with common ``patient_id`` and ``day`` columns.

    Reminder rows populate ``delivered``; visit rows populate ``visit_date`` and ``district``.
    """
    matches_template = F.col("template") == settings.template_id
    reminder_events = ledger.filter(matches_template & has_patient_id()).select(
        "patient_id", logged_on().alias("day"), was_sent().alias("delivered")
    )
    visit_events = visits(observations, "patient_id", settings.today).select(
        "patient_id", F.col("visit_date").alias("day"), "visit_date", "district"
    )
    return union_by_name(reminder_events, visit_events)


def aggregate_patient_days(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate events to one row per patient per day, taking the maximum of each value column."""
    return events.groupBy("patient_id", "day").agg(
        *(
            F.max(column).alias(column)
            for column in ("delivered", "visit_date", *extra_columns)
        )
    )


def with_attendance(
    patient_days: DataFrame, today: date, within_days: int = ATTENDANCE_DAYS
) -> DataFrame:
    """Return the reminder rows of :func:`aggregate_patient_days` with their previous and next visits.

    ``attended`` is null if there is no visit yet and the attendance deadline has not passed.
    """
    patient_window = Window.partitionBy("patient_id")
    past_window = patient_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    future_window = patient_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjacent_visits = {
        "previous_visit": F.max("visit_date").over(past_window),
        "next_visit": F.min("visit_date").over(future_window),
    }
    deadline = F.date_add("day", within_days)
    attended = F.when(F.col("next_visit") <= deadline, True).when(
        deadline < F.lit(today), False
    )
    return (
        patient_days.withColumns(adjacent_visits)
        .filter(F.col("delivered").isNotNull())
        .withColumn("attended", attended)
        .withColumnRenamed("day", "send_date")
        .drop("visit_date")
    )


def compute_reminder_attendance(
    ledger: DataFrame,
    observations: DataFrame,
    settings: RunSettings,
    within_days: int = ATTENDANCE_DAYS,
) -> DataFrame:
    """Compute the previous visit, next visit and attendance for each patient and reminder date."""
    patient_days = aggregate_patient_days(
        build_reminder_and_visit_events(ledger, observations, settings)
    )
    return with_attendance(patient_days, settings.today, within_days)


def compute_sync_lag_quantiles(
    observations: DataFrame, settings: RunSettings, relative_error: float = 0.0005
) -> DataFrame:
    """Compute sync lag quantiles per server, in minutes from the start of the visit day to storage.

    ``late_rows`` counts records whose lag is at least the lookback period, so they never triggered
    a reminder. Quantiles use mergeable sketches, so a large server is aggregated across many tasks.
    """
    day_start = F.unix_date(visit_date()).cast("long") * SECONDS_PER_DAY
    local_seconds = F.unix_seconds("last_updated") + int(
        settings.utc_offset.total_seconds()
    )
    lags = with_columns_computed_once(
        observations, lag=F.floor((local_seconds - day_start) / 60)
    )
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), int(1 / relative_error)
    )
    summary = (
        lags.filter(F.col("lag").isNotNull())
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lag") >= settings.lookback_weeks * 7 * 24 * 60).alias(
                "late_rows"
            ),
            quantiles.alias("quantiles"),
        )
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(_LAG_QUANTILES)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")
