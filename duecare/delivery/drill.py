"""Restart drill: inject failures into a run, resume it, and audit the persisted output."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.delivery.job import ReminderJob, RunStep
from duecare.delivery.senders import Sender
from duecare.operators.relational import union_by_name
from duecare.settings import RunSettings


class _SimulatedInterruption(Exception):
    """Raised by the restart drill to interrupt a run."""


def run_restart_drill(
    job: ReminderJob,
    observations: DataFrame,
    conditions: DataFrame,
    settings: RunSettings,
    sender: Sender,
    stop_steps: Sequence[RunStep] = (RunStep.FIRST_NUMBERS, RunStep.LEDGER),
) -> DataFrame:
    """Interrupt a new job's first run after each of ``stop_steps``, complete it, then rerun the job.

    Returns per-patient counts of the persisted send attempts and appended ledger and report rows.
    Both row counts are 1 if the file system provides the guarantees the job needs.
    """
    run_job = partial(job.run, observations, conditions, settings, sender)
    for stop in stop_steps:
        with suppress(_SimulatedInterruption):
            run_job(after_step=partial(_stop_after, stop))
    run_job()
    run_job()

    run = job.todays_runs(settings)[0]
    attempts = run.outbox().join(run.attempts().read(), "message_key", "left")
    audit_df = union_by_name(
        attempts.select("identifier", "attempt"),
        job.ledger.read_appended().select("identifier", "status"),
        job.report.read_appended().select("identifier", "reported_at"),
    )
    return audit_df.groupBy("identifier").agg(
        F.count("attempt").cast("int").alias("attempts"),
        F.count("status").alias("ledger_rows"),
        F.count("reported_at").alias("report_rows"),
        F.max("status").alias("ledger_status"),
    )


def _stop_after(stop: RunStep, step: RunStep) -> None:
    if step is stop:
        raise _SimulatedInterruption(step.value)
