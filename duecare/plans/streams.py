"""Streaming plans that process all available input files and return the updated table.

Call a plan again with the same ``out_dir`` and parameters to resume from its checkpoint. The
checkpoint retains the ``state_partitions`` value from the first call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.operators.staging import STAGE_COLUMNS
from duecare.plans.defaults import EXTRACT_RUN, resolve_output_dir
from duecare.settings import RunSettings
from duecare.sources.tables import stream_table
from duecare.streaming import views
from duecare.streaming.feeds import AppendSink, UpsertSink
from duecare.streaming.triggered import TriggeredCohortWriter


def stream_triggered_runs(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the cohort for each local date that has a scheduler trigger."""
    triggers = stream_table(spark, data_dir, "run_triggers")
    sink_dir = resolve_output_dir(spark, out_dir, "triggered")
    return TriggeredCohortWriter(triggers, sink_dir, data_dir, settings).catch_up()


def stream_pregnancy_stage(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert each patient's gestational age and trimester as observations arrive.

    Ages and the lookback window depend on the run date, so each day has its own table and checkpoint.
    """
    highest_estimates = views.aggregate_highest_estimates(
        stream_table(spark, data_dir, "observations"), settings
    )
    sink_dir = f"{resolve_output_dir(spark, out_dir, 'stages')}/{settings.visited_after}_{settings.today}"
    sink = UpsertSink(highest_estimates, sink_dir, ["identifier"], state_partitions)
    return sink.catch_up().filter(F.col("trimester") > 0).select(*STAGE_COLUMNS)


def stream_exclusion_register(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert reminder exclusions and their expiry dates as conditions arrive."""
    conditions = stream_table(spark, data_dir, "conditions")
    exclusions = views.build_exclusion_register(conditions, settings.excluding_codes)
    sink_dir = resolve_output_dir(spark, out_dir, "register")
    return UpsertSink(
        exclusions, sink_dir, ["key_kind", "key_value"], state_partitions
    ).catch_up()


def stream_daily_suppression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append to the once-a-day suppression list as ledger rows arrive."""
    entries = views.build_suppression_entries(
        stream_table(spark, data_dir, "send_ledger")
    )
    sink_dir = resolve_output_dir(spark, out_dir, "suppression")
    return AppendSink(entries, sink_dir, state_partitions).catch_up()


def stream_gateway_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count distinct gateway broadcasts per day and template from overlapping log responses."""
    counts = views.count_daily_broadcasts(stream_table(spark, data_dir, "gateway_log"))
    sink_dir = resolve_output_dir(spark, out_dir, "broadcasts")
    return UpsertSink(
        counts, sink_dir, ["send_day", "template_id"], state_partitions
    ).catch_up()


def stream_gateway_failure_windows(
    spark: SparkSession,
    data_dir: str,
    length: str = "30 minutes",
    slide: str = "10 minutes",
    min_replies: int = 5,
    max_failure_rate: float = 0.5,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Compute the gateway failure rate over sliding windows to flag outages during a run."""
    replies = stream_table(spark, data_dir, "send_attempts")
    failure_rates = views.compute_windowed_failure_rates(
        replies, length, slide, min_replies, max_failure_rate
    )
    sink_dir = resolve_output_dir(spark, out_dir, "failures")
    return UpsertSink(
        failure_rates, sink_dir, ["window_start"], state_partitions
    ).catch_up()


def stream_reminder_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Match delivered reminders to visits in the next seven days, reading both as streams."""
    matches = views.match_visits_to_reminders(
        stream_table(spark, data_dir, "send_ledger"),
        stream_table(spark, data_dir, "observations"),
    )
    key_cols = ["identifier", "template", "send_date", "visit_date"]
    sink_dir = resolve_output_dir(spark, out_dir, "reminder-visits")
    return UpsertSink(matches, sink_dir, key_cols, state_partitions).catch_up()
