"""Caseload reports for today's selection: funnel counts, exclusion reasons and forecasts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.analytics.visits import visits
from duecare.codes import PREGNANCY_WEEKS
from duecare.functions.dates import days_between, weeks_between
from duecare.functions.schedule import TRIMESTER_BANDS, LONGEST_CADENCE_DAYS
from duecare.functions.text import clean_city
from duecare.operators import cohort, exclusions, staging
from duecare.operators.readings import visit_date
from duecare.operators.relational import union_by_name
from duecare.settings import RunSettings

_FUNNEL_STAGES = ("observed", "recent_visit", "estimated", "staged", "due", "selected")


def get_selection_progress(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Return each patient who has an estimate, with ``staged``, ``due`` and ``selected`` flags."""
    highest_estimates = staging.select_highest_estimates(
        staging.get_candidate_estimates(observations, settings)
    )
    scheduled = staging.with_schedule(
        staging.with_stage(highest_estimates),
        F.lit(settings.today),
        F.lit(settings.lead_days),
    )
    return (
        cohort.with_todays_match_counts(scheduled, conditions, ledger, settings)
        .withColumn("staged", F.col("trimester") > 0)
        .withColumn("due", F.col("staged") & F.col("due_rule").isNotNull())
        .withColumn("selected", F.col("due") & (F.col("copies") > 0))
    )


def compute_selection_funnel(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Count the identifiers retained and dropped at each selection step."""
    has_recent_visit = F.bool_or(visit_date() > F.lit(settings.visited_after)).alias(
        "recent_visit"
    )
    observed = observations.groupBy("identifier").agg(
        F.lit(True).alias("observed"), has_recent_visit
    )
    estimated = get_selection_progress(
        observations, conditions, ledger, settings
    ).select(F.lit(True).alias("estimated"), "staged", "due", "selected")
    totals = union_by_name(observed, estimated).agg(
        *(F.count_if(stage).alias(stage) for stage in _FUNNEL_STAGES)
    )
    steps = [
        F.struct(
            F.lit(index + 1).alias("step"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("patients"),
            (F.col(_FUNNEL_STAGES[max(index - 1, 0)]) - F.col(stage)).alias("dropped"),
        )
        for index, stage in enumerate(_FUNNEL_STAGES)
    ]
    return totals.select(F.inline(F.array(*steps)))


def get_exclusion_reasons(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Break down each due patient's condition and ledger matches by identifier and by phone."""
    join_keys = ["identifier", "telecom"]
    condition_counts = (
        exclusions.get_excluding_conditions(conditions, settings)
        .groupBy(join_keys)
        .count()
    )
    due_patients = cohort.get_due_patients_with_matches(
        observations, conditions, ledger, settings
    )
    return due_patients.join(condition_counts, join_keys, "left").select(
        *join_keys,
        F.col("linked_by_identifier").alias("own_conditions"),
        (F.col("linked_by_telecom") - F.coalesce("count", F.lit(0))).alias(
            "phone_conditions"
        ),
        F.col("unlinked_by_telecom").alias("unlinked_conditions"),
        (F.col("handled_by_identifier") > 0).alias("ledger_by_identifier"),
        (F.col("handled_by_telecom") > 0).alias("ledger_by_phone"),
        F.col("copies").alias("cohort_rows"),
    )


def forecast_reminders(
    stages: DataFrame, settings: RunSettings, horizon_days: int = LONGEST_CADENCE_DAYS
) -> DataFrame:
    """Forecast each staged patient's reminder dates from today by projecting gestational age."""
    today = F.lit(settings.today)
    send_date = F.col("send_date")
    day_offsets = F.sequence(F.lit(0), F.lit(horizon_days - 1), F.lit(1))
    projected = (
        stages.withColumn("days_ahead", F.explode(day_offsets))
        .withColumn("send_date", F.date_add(today, "days_ahead"))
        .withColumn(
            "gestational_age",
            F.col("gestational_age") + weeks_between(send_date, today),
        )
    )
    due = staging.filter_due_on(
        staging.staged(projected), send_date, F.lit(settings.lead_days)
    )
    return due.select(
        "identifier",
        "send_date",
        "next_visit_date",
        "district",
        "gestational_age",
        "trimester",
        "due_rule",
    )


def count_caseload_by_district(progress: DataFrame) -> DataFrame:
    """Count staged patients from :func:`get_selection_progress` by cleaned city and district."""
    trimester_counts = (
        F.count_if(F.col("trimester") == number).alias(f"trimester_{number}")
        for number, _, _ in TRIMESTER_BANDS
    )
    return (
        progress.filter("staged")
        .groupBy(clean_city(F.col("city")).alias("city"), "district")
        .agg(
            F.count("*").alias("patients"),
            *trimester_counts,
            F.count_if("due").alias("due"),
            F.count_if("selected").alias("selected"),
            # The exact median keeps one counter per distinct age rather than buffering rows.
            F.median("gestational_age").alias("median_age"),
        )
    )


def find_overdue_patients(
    observations: DataFrame, conditions: DataFrame, settings: RunSettings
) -> DataFrame:
    """Find pregnant patients whose time since the last visit exceeds their visit interval.

    They fall outside the usual lookback window, so it is extended to a full pregnancy for staging.
    """
    identified = observations.filter(F.col("identifier").isNotNull())
    stages = staging.get_pregnancy_stages(
        identified, replace(settings, lookback_weeks=PREGNANCY_WEEKS)
    )
    last_visits = (
        visits(observations, "identifier", settings.today)
        .groupBy("identifier")
        .agg(F.max("visit_date").alias("last_seen"))
    )
    days_since_visit = days_between(F.lit(settings.today), F.col("last_seen"))
    overdue = (
        stages.join(last_visits, "identifier")
        .withColumn("days_overdue", days_since_visit - 7 * F.col("week_range"))
        .filter(F.col("days_overdue") > 0)
    )
    exclusion_records = exclusions.union_exclusions(
        exclusions.get_excluding_conditions(conditions, settings)
    )
    return (
        exclusions.with_matches(overdue, exclusion_records)
        .filter(exclusions.has_no_matches())
        .select(
            "identifier",
            "patient_id",
            "name",
            "telecom",
            "district",
            "gestational_age",
            "trimester",
            "last_seen",
            "days_overdue",
        )
    )
