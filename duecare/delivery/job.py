"""Daily reminder job: select patients, send messages and record outcomes in resumable steps."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.delivery import outcomes
from duecare.delivery.dispatch import AttemptLog, Pacing
from duecare.delivery.outbox import OUTBOX_SCHEMA, build_outbox, build_send_requests
from duecare.delivery.senders import Sender
from duecare.operators.cohort import select_cohort_patients
from duecare.operators.numbering import NumberedRows
from duecare.operators.relational import union_by_name, null_safe_anti_join
from duecare.settings import RunSettings
from duecare.sources import folders, schemas
from duecare.sources.report import cast_report_columns
from duecare.sources.stored import RunPartitionedLog
from duecare.sources.tables import read_table, table_path

_LOG = logging.getLogger(__name__)
_PATIENT_KEY = ("patient_id", "identifier")


class RunStep(Enum):
    """The steps of a live run, in order. Each step's output is persisted before the next begins."""

    OUTBOX = "outbox stored"
    FIRST_NUMBERS = "first numbers messaged"
    SECOND_NUMBERS = "fallback numbers messaged"
    LEDGER = "ledger written"
    REPORT = "report written"


@dataclass(frozen=True)
class RunResult:
    """The result of a run. Evaluating its DataFrames does not send any messages."""

    handled: int
    outcomes: DataFrame
    report_rows: DataFrame


@dataclass(frozen=True)
class LiveRun:
    """Persisted state of one live run. Runs are numbered from 0 for each template and day."""

    spark: SparkSession
    folder: str
    settings: RunSettings
    number: int

    @property
    def run_id(self) -> str:
        """The run identifier, with the template ID hashed to keep it path-safe."""
        template_hash = hashlib.sha256(self.settings.template_id.encode()).hexdigest()[
            :16
        ]
        return f"{self.settings.today}-{template_hash}-{self.number}"

    def path(self, table: str) -> str:
        """Return this run's partition path in ``outbox``, ``send_attempts`` or ``outcomes``."""
        partition = f"run_date={self.settings.today}/run_id={self.run_id}"
        return f"{table_path(self.folder, table)}/{partition}"

    def has_started(self) -> bool:
        """Return whether this run's outbox has been written."""
        return folders.exists(self.spark, self.path("outbox"))

    def outbox(self) -> DataFrame:
        """Read the outbox of patients selected for this run."""
        return folders.read_or_empty(self.spark, self.path("outbox"), OUTBOX_SCHEMA)

    def attempts(self, dispatch_config: Pacing = Pacing()) -> AttemptLog:
        """Return this run's log of gateway replies."""
        return AttemptLog(self.spark, self.path("send_attempts"), dispatch_config)

    def outcomes(self) -> DataFrame:
        """Read the delivery outcome for each patient in this run."""
        return folders.read_or_empty(
            self.spark, self.path("outcomes"), outcomes.OUTCOME_SCHEMA
        )


def _log_step(step: RunStep) -> None:
    _LOG.info(step.value)


class ReminderJob:
    """Runs reminders using the ledger, report and run state stored under one directory.

    A live run persists its outbox first and derives everything else from that snapshot. Recomputing
    the cohort is unsafe because the run writes to the ledger, which is also a selection input. To
    resume an interrupted run, rerun it with a run time on the same day. Runs must not overlap.

    ``shared_dir`` holds the ledger and report of another system, which may still be writing to them.
    Every run reads their current contents in place and never writes to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shared_dir: str | None = None,
        dispatch_config: Pacing = Pacing(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.shared_dir = shared_dir
        self.pacing = dispatch_config
        self.ledger = RunPartitionedLog(
            spark, table_path(folder, "send_ledger"), schemas.SEND_LEDGER
        )
        self.report = RunPartitionedLog(
            spark, table_path(folder, "report_sheet"), schemas.REPORT_SHEET
        )

    def take_over_ledger(self) -> None:
        """Import missing rows from the shared ledger so it can be decommissioned."""
        self.ledger.take_over(self._shared("send_ledger"))

    def take_over_report(self) -> None:
        """Import missing rows from the shared report so it can be decommissioned."""
        self.report.take_over(self._shared("report_sheet"), key="row_no")

    def whole_report(self) -> DataFrame:
        """Union the current shared report, imported rows no longer in it, and this job's rows."""
        shared_df = self._shared("report_sheet")
        imported_only_df = null_safe_anti_join(
            self.report.read_imported(), shared_df, ["row_no"]
        )
        return union_by_name(shared_df, imported_only_df, self.report.read_appended())

    def run(
        self,
        observations: DataFrame,
        conditions: DataFrame,
        settings: RunSettings,
        sender: Sender | None = None,
        after_step: Callable[[RunStep], None] = _log_step,
    ) -> RunResult:
        """Send reminders to all patients who are due and have not been processed today."""

        def cohort_selector(ledger: DataFrame) -> DataFrame:
            return select_cohort_patients(observations, conditions, ledger, settings)

        return self.run_selection(cohort_selector, settings, sender, after_step)

    def run_selection(
        self,
        cohort_selector: Callable[[DataFrame], DataFrame],
        settings: RunSettings,
        sender: Sender | None = None,
        after_step: Callable[[RunStep], None] = _log_step,
    ) -> RunResult:
        """Send reminders to the cohort that ``cohort_selector`` returns for the current ledger.

        If a run was interrupted today, resume it instead without selecting new patients.
        """
        if settings.testing:
            return self._dry_run(
                cohort_selector(self._current_ledger(settings)), settings
            )
        if sender is None:
            raise ValueError("a live run needs a sender")

        self._warn_of_hazards(settings)
        *completed_runs, run = self.todays_runs(settings)
        if not run.has_started():
            cohort = _exclude_handled_patients(
                completed_runs, cohort_selector(self._current_ledger(settings))
            )
            folders.publish(
                build_outbox(cohort, settings), run.path("outbox"), unless_empty=True
            )
        patient_count = 0
        if run.has_started():
            after_step(RunStep.OUTBOX)
            patient_count = self._send_and_record(run, sender, after_step)
        return self._result(patient_count, run.outcomes(), settings, run.run_id)

    def todays_runs(self, settings: RunSettings) -> list[LiveRun]:
        """Return today's completed live runs, followed by the interrupted or next run."""
        runs = [LiveRun(self.spark, self.folder, settings, 0)]
        while self.report.has_run(settings.today, runs[-1].run_id):
            runs.append(LiveRun(self.spark, self.folder, settings, len(runs)))
        return runs

    def _shared(self, table: str) -> DataFrame:
        if self.shared_dir is None:
            return folders.create_empty_df(self.spark, schemas.BY_TABLE[table])
        return read_table(self.spark, self.shared_dir, table)

    def _current_ledger(self, settings: RunSettings) -> DataFrame:
        job_ledger_dfs = self.ledger.read_imported(), self.ledger.read_month(
            settings.today
        )
        return union_by_name(self._shared("send_ledger"), *job_ledger_dfs)

    def _append_report(
        self, outcomes_df: DataFrame, settings: RunSettings, run_id: str
    ) -> int:
        """Append a run's rows by identifier, continuing the ``row_no`` sequence; return the count."""
        existing_df = self._shared("report_sheet").union(self.report.read())
        max_row_no = existing_df.agg(F.max("row_no")).first()[0] or 0
        report_df = outcomes.report_rows(outcomes_df, settings).orderBy(
            F.asc_nulls_last("identifier")
        )
        numbered_rows = NumberedRows(report_df)
        report_df = numbered_rows.between(0, len(numbered_rows), "row_no")
        report_df = report_df.withColumn("row_no", F.col("row_no") + max_row_no + 1)
        self.report.append(report_df, settings.today, run_id)
        return len(numbered_rows)

    def _warn_of_hazards(self, settings: RunSettings) -> None:
        yesterday_settings = replace(
            settings, run_at=settings.run_at - timedelta(days=1)
        )
        if self.todays_runs(yesterday_settings)[-1].has_started():
            # The remaining reminders may be stale, so let the operator decide whether to resume.
            _LOG.warning(
                "a run of %s is unfinished; rerun that day to finish it",
                yesterday_settings.today,
            )
        if self.spark.conf.get("spark.speculation", "false") == "true":
            _LOG.warning(
                "speculative execution is on, so a slow task's requests may be sent twice"
            )

    def _dry_run(self, cohort: DataFrame, settings: RunSettings) -> RunResult:
        simulated_df = outcomes.build_dry_run_outcomes(
            build_outbox(cohort, settings), settings
        )
        simulated_df = folders.materialize(simulated_df, "test-run")
        run_id = f"test-{uuid.uuid4().hex}"
        patient_count = self._append_report(simulated_df, settings, run_id)
        return self._result(patient_count, simulated_df, settings, run_id)

    def _send_and_record(
        self, run: LiveRun, sender: Sender, after_step: Callable[[RunStep], None]
    ) -> int:
        """Execute a run's remaining steps and return its patient count."""
        settings = run.settings
        outbox = run.outbox()
        attempt_log = run.attempts(self.pacing)
        requests = build_send_requests(outbox, settings)
        attempt_log.send_first(requests, sender)
        after_step(RunStep.FIRST_NUMBERS)
        attempt_log.send_fallbacks(requests, sender)
        after_step(RunStep.SECOND_NUMBERS)

        folders.publish(
            outcomes.build_live_outcomes(outbox, attempt_log.read()),
            run.path("outcomes"),
        )
        outcomes_df = run.outcomes()
        self.ledger.append(
            outcomes.ledger_rows(outcomes_df, settings), settings.today, run.run_id
        )
        after_step(RunStep.LEDGER)
        patient_count = self._append_report(outcomes_df, settings, run.run_id)
        after_step(RunStep.REPORT)
        return patient_count

    def _result(
        self,
        patient_count: int,
        outcomes_df: DataFrame,
        settings: RunSettings,
        run_id: str,
    ) -> RunResult:
        report_df = cast_report_columns(
            self.report.read_run(settings.today, run_id)
        ).drop("row_no")
        _LOG.info(
            "handled %d patients for %s on %s",
            patient_count,
            settings.template_id,
            settings.today,
        )
        return RunResult(patient_count, outcomes_df, report_df)


def _exclude_handled_patients(runs: list[LiveRun], cohort: DataFrame) -> DataFrame:
    """Anti-join earlier outboxes, as the ledger misses patients with no identifier and a malformed phone."""
    if not runs:
        return cohort
    reader = cohort.sparkSession.read.schema(OUTBOX_SCHEMA)
    previous_outboxes = reader.parquet(*(run.path("outbox") for run in runs))
    return null_safe_anti_join(cohort, previous_outboxes, _PATIENT_KEY)
