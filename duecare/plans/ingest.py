"""Plans for ingesting raw inputs into cleaned tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.operators import readings
from duecare.plans.defaults import EXTRACT_RUN, resolve_output_dir
from duecare.settings import RunSettings
from duecare.sources import gateway_log
from duecare.sources.current_observations import CurrentObservations
from duecare.sources.ledger import clean_ledger
from duecare.sources.report import cast_report_columns
from duecare.sources.stored import SnapshotTable
from duecare.sources.tables import read_table

INCREMENT_START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def observation_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed readings from the components and top-level values of all observations."""
    return readings.extract_distinct_readings(
        read_table(spark, data_dir, "observations")
    )


def observation_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable dates and ages so that clinics can correct them."""
    rejects = readings.find_unparseable_values(
        read_table(spark, data_dir, "observations")
    )
    return SnapshotTable(spark, resolve_output_dir(spark, out_dir, "rejects")).replace(
        rejects
    )


def observation_upsert(
    spark: SparkSession,
    data_dir: str,
    increment_start: datetime = INCREMENT_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the observations last updated before ``increment_start``, then upsert the increment."""
    observations = read_table(spark, data_dir, "observations")
    is_historical = F.col("last_updated") < F.lit(increment_start)
    table = CurrentObservations(
        spark, resolve_output_dir(spark, out_dir, "observations")
    )
    table.merge(observations.filter(is_historical))
    table.merge(observations.filter(~is_historical))
    return table.read().select(
        "observation_id",
        "last_updated",
        "identifier",
        "last_visit_date",
        "components",
        "value_x",
        "code",
        "outcome",
    )


def gateway_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the gateway log and write one row per message, including all its parameters."""
    entries = gateway_log.parse_log_entries(read_table(spark, data_dir, "gateway_log"))
    table = SnapshotTable(spark, resolve_output_dir(spark, out_dir, "gateway-entries"))
    return table.replace(entries).drop("contact_extra")


def gateway_day_parameters(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Explode the free-form parameters of today's logged messages for the template."""
    responses = read_table(spark, data_dir, "gateway_log")
    entries = gateway_log.parse_entries_for_day(
        responses, settings.today, settings.template_id
    )
    return gateway_log.explode_entry_parameters(entries)


def ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ledger after normalizing nulls, splitting phone numbers and deduplicating rows."""
    cleaned_df = clean_ledger(read_table(spark, data_dir, "send_ledger"))
    return SnapshotTable(spark, resolve_output_dir(spark, out_dir, "ledger")).replace(
        cleaned_df
    )


def report_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the manually edited report sheet into a typed table suitable for pivoting."""
    typed_df = cast_report_columns(read_table(spark, data_dir, "report_sheet"))
    return SnapshotTable(spark, resolve_output_dir(spark, out_dir, "report")).replace(
        typed_df
    )
