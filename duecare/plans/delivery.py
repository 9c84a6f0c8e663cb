"""Plans for preparing, sending and recording today's reminders.

These plans simulate the daily job against a data directory. They use the simulated gateway unless
a sender is provided, and write their ledger and report separately from the input tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duecare.delivery.dispatch import AttemptLog, Pacing
from duecare.delivery.drill import run_restart_drill
from duecare.delivery.job import ReminderJob
from duecare.delivery.outbox import build_outbox, build_send_requests
from duecare.delivery.preview import export_preview
from duecare.delivery.senders import Sender, rehearsal_sender
from duecare.operators import cohort
from duecare.plans.defaults import EXTRACT_RUN, LIVE_EXTRACT_RUN, resolve_output_dir
from duecare.settings import RunSettings
from duecare.sources.folders import materialize
from duecare.sources.ledger import logged_on
from duecare.sources.report import export_sheet
from duecare.sources.stored import BatchDirectory
from duecare.sources.tables import read_cohort_inputs, read_tables


def message_outbox(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return today's patients with normalized phones, server and city, and a contactable flag."""
    return _load_outbox(spark, data_dir, settings).select(
        "identifier",
        "message_key",
        "patient_id",
        "name",
        "telecom",
        "mobile",
        "mobile2",
        "contactable",
        "server_name",
        "city",
    )


def message_payloads(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Build a gateway request for every valid phone number in today's cohort."""
    return build_send_requests(_load_outbox(spark, data_dir, settings), settings).drop(
        "message_key"
    )


def cohort_preview_export(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the cohort as text to a new batch in today's partition, and return the lines."""
    cohort_df = cohort.due_cohort(*read_cohort_inputs(spark, data_dir), settings)
    partition_dir = (
        f"{resolve_output_dir(spark, out_dir, 'preview')}/run_date={settings.today}"
    )
    return export_preview(
        cohort_df, BatchDirectory(spark, partition_dir).next_folder()
    ).lines


def dispatch_attempts(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = LIVE_EXTRACT_RUN,
    sender: Sender = rehearsal_sender,
    out_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Send today's requests, falling back to secondary numbers, and return the logged attempts."""
    if settings.testing:
        raise ValueError("nothing is sent in test mode")
    outbox = materialize(_load_outbox(spark, data_dir, settings), "outbox")
    requests = build_send_requests(outbox, settings)
    attempt_log = AttemptLog(
        spark, f"{resolve_output_dir(spark, out_dir, 'dispatch')}/attempts", pacing
    )
    attempt_log.send_first(requests, sender)
    attempt_log.send_fallbacks(requests, sender)
    attempts = attempt_log.read().join(outbox, "message_key")
    return attempts.select("identifier", "attempt", "to_number", "status", "detail")


def reminder_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = LIVE_EXTRACT_RUN,
    sender: Sender = rehearsal_sender,
    out_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Run the daily job end to end and return one outcome row per processed patient."""
    job = open_job(spark, data_dir, out_dir, pacing)
    return job.run(
        *_read_health_records(spark, data_dir), settings, sender
    ).outcomes.select(
        "identifier",
        "patient_id",
        "name",
        "attempts",
        "last_mobile",
        "final_status",
        "ledger_status",
    )


def ledger_append(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = LIVE_EXTRACT_RUN,
    sender: Sender = rehearsal_sender,
    out_dir: str | None = None,
) -> DataFrame:
    """Import the existing ledger unless testing, run the daily job, and return the full ledger."""
    job = open_job(spark, data_dir, out_dir)
    if not settings.testing:
        job.take_over_ledger()
    job.run(*_read_health_records(spark, data_dir), settings, sender)
    return job.ledger.read().withColumn("local_date", logged_on())


def report_append(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = LIVE_EXTRACT_RUN,
    sender: Sender = rehearsal_sender,
    out_dir: str | None = None,
) -> DataFrame:
    """Import the existing report, run the daily job, and return the appended rows."""
    job = open_job(spark, data_dir, out_dir)
    job.take_over_report()
    return job.run(*_read_health_records(spark, data_dir), settings, sender).report_rows


def report_sheet_export(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = LIVE_EXTRACT_RUN,
    sender: Sender = rehearsal_sender,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily job and export the full report for staff as CSV to the ``sheet`` directory."""
    job = open_job(spark, data_dir, out_dir)
    job.run(*_read_health_records(spark, data_dir), settings, sender)
    return export_sheet(job.whole_report(), f"{job.folder}/sheet")


def reminder_dry_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily job in test mode and return the appended report rows, flagged as test rows."""
    job = open_job(spark, data_dir, out_dir)
    return job.run(
        *_read_health_records(spark, data_dir), replace(settings, testing=True)
    ).report_rows


def reminder_run_restart(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = LIVE_EXTRACT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Interrupt and restart the daily job twice, then count sends and written rows per patient."""
    job = open_job(spark, data_dir, out_dir)
    return run_restart_drill(
        job, *_read_health_records(spark, data_dir), settings, rehearsal_sender
    )


def open_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> ReminderJob:
    """Return a job that writes to ``out_dir`` and reads the input ledger and report in place."""
    return ReminderJob(
        spark, resolve_output_dir(spark, out_dir, "job"), data_dir, pacing
    )


def _read_health_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "observations", "conditions")


def _load_outbox(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> DataFrame:
    patients = cohort.select_cohort_patients(
        *read_cohort_inputs(spark, data_dir), settings
    )
    return build_outbox(patients, settings)
