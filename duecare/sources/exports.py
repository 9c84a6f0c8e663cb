"""Loaders for warehouse exports, whose columns have long descriptive names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from duecare.functions.dates import utc_date
from duecare.functions.json_text import extract_member_text
from duecare.operators.contacts import is_empty
from duecare.operators.readings import VERSION_KEY, visit_date
from duecare.operators.relational import split_by_keys
from duecare.session import open_files_per_task
from duecare.sources import folders, schemas
from duecare.sources.schemas import QUARANTINE, VISIT_MONTH
from duecare.sources.stored import BatchDirectory, SnapshotTable

# Maps internal column names to warehouse names. Unlisted columns have the same name in both.
OBSERVATION_EXPORT_NAMES = {
    "source": "Observation's Meta Source",
    "patient_id": "Patient's Logical ID",
    "identifier": "Patient's Identifier Value <System = 'Project ID: Mother'>",
    "district": "Patient's Address 0 District",
    "city": "Patient's Address 0 City",
    "last_visit_date": "Encounter's ReasonCode Text <Coding 0 Display = 'Visit date'>",
    "components": "Observation's Component",
    "names": "Patient's Name",
    "telecoms": "Patient's Telecom",
    "active": "Patient's Active",
    "value_x": "Observation's ValueX",
    "code": "Observation's Code Coding 0 Code",
    "code_system": "Observation's Code Coding 0 System",
}
CONDITION_EXPORT_NAMES = {
    "identifier": "Patient's Identifier Value <System = 'Project ID: Mother'>",
    "codings": "Condition's Code Coding",
    "telecoms": "Patient's Telecom",
    "last_updated": "Condition's Meta LastUpdated",
}

_LOADED_SCHEMA = (
    f"{schemas.OBSERVATIONS}, visit_date date, reason string, {VISIT_MONTH} string"
)
# About five years of visits. Open writers buffer compressed pages, whereas a sort holds full rows.
_MAX_OPEN_MONTHS = 64


class ObservationLoad(NamedTuple):
    """The table's valid and quarantined rows. After the initial load, they add up to the export."""

    loaded: DataFrame
    quarantine: DataFrame


def read_export(
    spark: SparkSession, path: str, schema: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet export and rename its columns to the internal names in ``schema``.

    Missing columns raise ``ValueError``: Spark would fill them with nulls, silently stopping
    reminders.
    """
    target_schema = StructType.fromDDL(schema)
    export_schema = StructType(
        [
            StructField(column_mapping.get(field.name, field.name), field.dataType)
            for field in target_schema
        ]
    )
    actual_columns = spark.read.parquet(path).columns
    if missing := [name for name in export_schema.names if name not in actual_columns]:
        raise ValueError(f"the export at {path} lacks the columns {missing}")
    return spark.read.schema(export_schema).parquet(path).toDF(*target_schema.names)


def load_observations(
    spark: SparkSession, export_path: str, table_path: str
) -> ObservationLoad:
    """Append an export's new versions to a table, quarantining those without a valid visit date.

    The export may be full or incremental; existing versions are never rewritten. The table is
    partitioned by ``visit_month``, with a separate partition for quarantined rows. Stored in a data
    directory as ``observations.parquet``, it enables partition pruning for every cohort selection.
    """
    export_df = read_export(
        spark, export_path, schemas.OBSERVATIONS, OBSERVATION_EXPORT_NAMES
    )
    table = BatchDirectory(spark, table_path)
    if table.next_batch():
        export_df = _filter_new_versions(
            export_df, spark.read.schema(_LOADED_SCHEMA).parquet(table_path)
        )
    month = F.trunc("visit_date", "month").cast("string")
    reason = F.when(F.col("last_visit_date").isNull(), "missing_visit_date").when(
        month.isNull(), "unreadable_visit_date"
    )
    validated_df = export_df.withColumn("visit_date", visit_date()).withColumns(
        {"reason": reason, VISIT_MONTH: F.coalesce(month, F.lit(QUARANTINE))}
    )
    with open_files_per_task(spark, _MAX_OPEN_MONTHS):
        folders.publish(validated_df, table.next_folder(), partition_by=[VISIT_MONTH])
    stored_df = (
        spark.read.schema(_LOADED_SCHEMA)
        .parquet(table_path)
        .select(*validated_df.columns)
    )
    is_quarantined = F.col(VISIT_MONTH) == QUARANTINE
    return ObservationLoad(
        loaded=stored_df.filter(~is_quarantined).drop(VISIT_MONTH, "reason"),
        quarantine=stored_df.filter(is_quarantined).drop(VISIT_MONTH, "visit_date"),
    )


def _filter_new_versions(export_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return versions not yet stored, anti-joining on keys alone to avoid shuffling every row."""
    join_keys = list(VERSION_KEY)
    new_keys_df = folders.materialize(
        export_df.select(join_keys).join(existing_df, join_keys, "left_anti"),
        "new-versions",
    )
    candidates_df, _ = split_by_keys(
        export_df, F.struct(join_keys), new_keys_df.select(F.struct(join_keys))
    )
    return candidates_df.join(new_keys_df, join_keys, "left_semi").select(
        *export_df.columns
    )


def load_conditions(
    spark: SparkSession, export_path: str, table_path: str
) -> DataFrame:
    """Load a condition export, flagging problems that prevent a row from excluding its patient."""
    export_df = read_export(
        spark, export_path, schemas.CONDITIONS, CONDITION_EXPORT_NAMES
    )
    has_code = F.exists(
        "codings", lambda coding: extract_member_text(coding, "code").isNotNull()
    )
    problem = (
        F.when(~has_code.eqNullSafe(True), "no_code")
        .when(is_empty("telecoms"), "no_telecom")
        .when(F.col("identifier").isNull(), "no_identifier")
    )
    validated_df = export_df.withColumns(
        {"updated_on": utc_date(F.col("last_updated")), "problem": problem}
    )
    return SnapshotTable(spark, table_path).replace(validated_df)
