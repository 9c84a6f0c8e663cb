"""Select one gestational age estimate per patient, assign a stage, and find due patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.functions.dates import date_text_sort_key
from duecare.functions.schedule import (
    cadence_weeks,
    days_to_visit,
    due_rule,
    get_trimester,
)
from duecare.operators.contacts import with_min_contact
from duecare.operators.estimates import ESTIMATE_COLUMNS, get_current_estimates
from duecare.operators.relational import with_columns_computed_once, get_top_row_per_key
from duecare.settings import RunSettings

STAGE_COLUMNS = (
    "identifier",
    *(name for name in ESTIMATE_COLUMNS if name != "identifier"),
    "trimester",
    "week_range",
)

# Rank by gestational age descending. Break ties by date strings descending, then the rest ascending.
_DESC_TIEBREAKERS = ("last_mens_date", "last_visit_date")
_ASC_TIEBREAKERS = ("telecom", "name", "patient_id", "source", "district", "city")

_VISIT_KEY = (
    "source",
    "patient_id",
    "identifier",
    "name",
    "district",
    "city",
    "telecom",
    "last_visit_date",
)


def get_candidate_estimates(
    observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the candidates for each patient's highest gestational age estimate today."""
    return with_min_contact(get_current_estimates(observations, settings)).select(
        *ESTIMATE_COLUMNS
    )


def select_highest_estimates(
    estimates: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the highest estimate for each combination of identifier and the ``per`` columns."""
    return get_top_row_per_key(
        estimates.select(*per, *ESTIMATE_COLUMNS),
        ["identifier", *per],
        *map(F.desc_nulls_last, ("gestational_age", *_DESC_TIEBREAKERS)),
        *map(F.asc_nulls_last, _ASC_TIEBREAKERS),
    )


def estimate_sort_key() -> Column:
    """Build an ascending sort key that matches the ranking in :func:`select_highest_estimates`.

    Aggregates can't mix sort directions, so the descending fields are negated.
    """
    sort_cols = [
        F.bitwise_not("gestational_age"),
        *(-date_text_sort_key(F.col(name)) for name in _DESC_TIEBREAKERS),
        *map(F.col, _ASC_TIEBREAKERS),
    ]
    nulls_last = [field for col in sort_cols for field in (col.isNull(), col)]
    return F.struct(
        *(field.alias(f"by_{index}") for index, field in enumerate(nulls_last))
    )


def with_stage(estimates: DataFrame) -> DataFrame:
    """Add ``trimester`` and ``week_range`` columns derived from gestational age."""
    with_trimester = estimates.withColumn(
        "trimester", get_trimester(F.col("gestational_age"))
    )
    return with_trimester.withColumn("week_range", cadence_weeks(F.col("trimester")))


def staged(highest_estimates: DataFrame) -> DataFrame:
    """Add the stage columns and keep only rows with a valid trimester.

    Apply this after selecting the highest estimate: a patient with estimates of 30 and 42 weeks
    has probably given birth, and is dropped rather than staged at 30.
    """
    return with_stage(highest_estimates).filter(F.col("trimester") > 0)


def get_pregnancy_stages(observations: DataFrame, settings: RunSettings) -> DataFrame:
    """Return one row per pregnant patient with a recent visit."""
    highest_estimates = select_highest_estimates(
        get_candidate_estimates(observations, settings)
    )
    return staged(highest_estimates).select(*STAGE_COLUMNS)


def with_schedule(stages: DataFrame, today: Column, lead_days: Column) -> DataFrame:
    """Add ``day_diff``, ``next_visit_date`` and ``due_rule`` (null unless the patient is due)."""
    with_day_diff = with_columns_computed_once(
        stages, day_diff=days_to_visit(F.col("last_mens_date"), today, lead_days)
    )
    rule = due_rule(F.col("day_diff"), F.col("trimester"), today, lead_days)
    return with_day_diff.withColumns(
        {"next_visit_date": F.date_add(today, lead_days), "due_rule": rule}
    )


def filter_due_on(stages: DataFrame, today: Column, lead_days: Column) -> DataFrame:
    """Filter to staged patients whose next visit is ``lead_days`` from ``today``."""
    return with_schedule(stages, today, lead_days).filter(F.col("due_rule").isNotNull())


def get_due_patients(observations: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the patients due a reminder today, before exclusions are applied."""
    stages = get_pregnancy_stages(observations, settings)
    return filter_due_on(stages, F.lit(settings.today), F.lit(settings.lead_days))


def aggregate_visit_maxima(estimates: DataFrame) -> DataFrame:
    """Return the maximum LMP date, gestational age and trimester per patient, contact and visit.

    Each maximum is computed independently, so the values may come from different rows.
    """
    return estimates.groupBy(*_VISIT_KEY).agg(
        F.max("last_mens_date").alias("last_mens_date"),
        F.max("gestational_age").alias("gestational_age"),
        F.max(get_trimester(F.col("gestational_age"))).alias("trimester"),
    )


def select_latest_period_dates(visit_maxima: DataFrame) -> DataFrame:
    """Return each identifier's :func:`aggregate_visit_maxima` row with the max LMP date string."""
    order_cols = (
        "last_mens_date",
        "gestational_age",
        "trimester",
        "patient_id",
        "last_visit_date",
    )
    candidates = visit_maxima.select("identifier", *order_cols)
    return get_top_row_per_key(
        candidates, ["identifier"], *map(F.desc_nulls_last, order_cols)
    )
