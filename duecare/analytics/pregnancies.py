"""Pregnancy episodes, antenatal care coverage and data quality checks on observation readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecare.analytics.visits import visits
from duecare.codes import (
    DATING_CODES,
    EXCLUDING_CODES,
    PLACEHOLDER_VALUES,
    LMP_CODE,
    PREGNANCY_DAYS,
)
from duecare.functions.dates import weeks_between
from duecare.operators.exclusions import filter_conditions_by_code
from duecare.operators.readings import (
    VERSION_KEY,
    has_loinc_code,
    origin,
    extract_typed_readings,
)

_EARLY_VISIT_DAYS = 12 * 7


def build_pregnancy_episodes(
    observations: DataFrame,
    conditions: DataFrame,
    gap_days: int = 90,
    ending_codes: Sequence[str] = EXCLUDING_CODES,
) -> DataFrame:
    """Group each identifier's last menstrual period (LMP) dates into episodes, with end dates.

    Both inputs are first reduced to one row per identifier and date, so the number of distinct
    dates bounds the window and the join, even for a placeholder identifier.
    """
    identified = observations.filter(F.col("identifier").isNotNull())
    lmp_counts = (
        extract_typed_readings(identified, [LMP_CODE])
        .select(
            *VERSION_KEY, "position", "identifier", F.col("date_value").alias("day")
        )
        .filter(F.col("day").isNotNull())
        .distinct()
        .groupBy("identifier", "day")
        .count()
    )
    date_window = Window.partitionBy("identifier").orderBy("day")
    is_new_episode = F.datediff("day", F.lag("day").over(date_window)) > gap_days
    episodes = (
        lmp_counts.withColumn("after_gap", is_new_episode)
        .withColumn(
            "episode", (F.count_if("after_gap").over(date_window) + 1).cast("int")
        )
        .groupBy("identifier", "episode")
        .agg(
            F.min_by("day", F.struct(-F.col("count"), "day")).alias("lmp"),
            F.min("day").alias("first_lmp"),
            F.max("day").alias("last_lmp"),
            F.sum("count").alias("readings"),
        )
    )
    end_events = filter_conditions_by_code(conditions, ending_codes).select(
        "identifier", "updated_on"
    )
    in_pregnancy = F.datediff("updated_on", "lmp").between(1, PREGNANCY_DAYS)
    return (
        episodes.join(end_events.distinct(), "identifier", "left")
        .groupBy(*episodes.columns)
        .agg(F.min(F.when(in_pregnancy, F.col("updated_on"))).alias("ended_on"))
    )


def compute_care_coverage(
    episodes: DataFrame,
    observations: DataFrame,
    today: date,
    data_start_date: date | None = None,
    placeholders: Sequence[str] = PLACEHOLDER_VALUES,
) -> DataFrame:
    """Compute coverage per district for completed episodes from :func:`build_pregnancy_episodes`.

    Uses the World Health Organization targets: a first visit within twelve weeks, and four or eight
    visits in total. A pregnancy is attributed to the district of its last visit. One with no visits
    (``without_visit``) is attributed to the district of the patient's last visit at any time.

    An early visit is unobservable if the twelve weeks ended before ``data_start_date``, which
    defaults to the earliest visit on record. The denominator for ``early_first_visit`` is therefore
    ``early_observable``.
    """
    end_date = F.coalesce("ended_on", F.date_add("lmp", PREGNANCY_DAYS))
    completed_episodes = episodes.filter(
        ~F.col("identifier").isin(*placeholders) & (end_date <= F.lit(today))
    )
    patient_visits = visits(observations, "identifier")
    visit_days = patient_visits.groupBy("identifier", "visit_date").agg(
        F.max(F.upper(F.trim("district"))).alias("district")
    )
    in_pregnancy = F.col("visit_date").between(F.col("lmp"), end_date)
    episode_visits = (
        completed_episodes.join(visit_days, "identifier", "left")
        .groupBy("identifier", "episode", "lmp")
        .agg(
            F.max_by("district", F.struct(in_pregnancy, "visit_date")).alias(
                "district"
            ),
            F.count_if(in_pregnancy).alias("visits"),
            F.min(F.when(in_pregnancy, F.col("visit_date"))).alias("first_visit"),
        )
    )
    early_visit_cutoff = F.date_add("lmp", _EARLY_VISIT_DAYS)
    data_start_date = (
        data_start_date or patient_visits.agg(F.min("visit_date")).first()[0] or today
    )
    is_observable = early_visit_cutoff >= F.lit(data_start_date)
    return episode_visits.groupBy("district").agg(
        F.count("*").alias("pregnancies"),
        F.count_if(F.col("visits") == 0).alias("without_visit"),
        F.count_if(~is_observable).alias("early_unobservable"),
        F.count_if(is_observable).alias("early_observable"),
        F.count_if(is_observable & (F.col("first_visit") <= early_visit_cutoff)).alias(
            "early_first_visit"
        ),
        F.count_if(F.col("visits") >= 4).alias("four_visits"),
        F.count_if(F.col("visits") >= 8).alias("eight_visits"),
        F.avg("visits").alias("mean_visits"),
    )


def find_gestational_age_conflicts(
    observations: DataFrame, tolerance_weeks: float = 2
) -> DataFrame:
    """Find visits whose recorded and LMP-derived ages differ by more than ``tolerance_weeks``."""
    is_lmp = F.col("code") == LMP_CODE
    per_visit = (
        extract_typed_readings(
            observations.filter(F.col("patient_id").isNotNull()), DATING_CODES
        )
        .groupBy("patient_id", "visit_date")
        .agg(
            F.min(F.when(is_lmp, F.col("date_value"))).alias("lmp"),
            F.max(F.when(~is_lmp, F.col("amount"))).alias("recorded_weeks"),
        )
    )
    return (
        per_visit.withColumn(
            "lmp_weeks", weeks_between(F.col("visit_date"), F.col("lmp"))
        )
        .withColumn("difference", F.col("recorded_weeks") - F.col("lmp_weeks"))
        .filter(F.abs("difference") > tolerance_weeks)
        .select(
            "patient_id",
            "visit_date",
            "lmp",
            "lmp_weeks",
            "recorded_weeks",
            "difference",
        )
    )


def profile_observation_codes(readings: DataFrame) -> DataFrame:
    """Profile readings by server, origin and code, and flag the codes used for pregnancy dating."""
    group_cols = ["source", "origin", "code_system", "code"]
    profile = (
        readings.withColumn("origin", origin())
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("patient_id").alias("patients"),
            F.count("date_value").alias("with_date"),
            F.count("amount").alias("with_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    return profile.withColumn(
        "used_for_dating", has_loinc_code(DATING_CODES).eqNullSafe(True)
    )
