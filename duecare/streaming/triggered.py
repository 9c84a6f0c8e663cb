"""Cohort selection driven by the scheduler's events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duecare.functions.dates import local_date
from duecare.operators.replay import DATED_COHORT_SCHEMA, replay_cohorts
from duecare.settings import RunSettings
from duecare.sources.stored import PartitionedTable
from duecare.sources.tables import read_cohort_inputs
from duecare.streaming.feeds import StreamingSink


class TriggeredCohortWriter(StreamingSink):
    """Writes the cohort once for each local date that has a trigger. No messages are sent.

    Writes are idempotent: the table's partitions track the processed dates, so redelivered
    triggers and micro-batches replayed after a restart add no rows.
    """

    def __init__(
        self, triggers: DataFrame, output_dir: str, data_dir: str, settings: RunSettings
    ) -> None:
        run_date = local_date(F.col("published_at"), settings.time_zone)
        super().__init__(triggers.select(run_date.alias("run_date")), output_dir)
        self.table = PartitionedTable(
            self.spark, self.table_path, "run_date", DATED_COHORT_SCHEMA
        )
        self.data_dir = data_dir
        self.settings = settings

    def read(self) -> DataFrame:
        """Read the cohorts for all triggered dates."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._select)

    def _select(self, triggers: DataFrame, _batch_id: int) -> None:
        # Only one row per calendar day is collected, regardless of the number of triggers.
        existing_partitions = self.table.partitions()
        pending_days = {
            day
            for (day,) in triggers.distinct().collect()
            if str(day) not in existing_partitions
        }
        if pending_days:
            # Re-read the inputs for each micro-batch to pick up newly arrived files.
            inputs = read_cohort_inputs(self.spark, self.data_dir)
            cohorts = replay_cohorts(*inputs, pending_days, self.settings)
            self.table.replace(
                cohorts.hint("rebalance", "run_date"), sorted(pending_days)
            )
