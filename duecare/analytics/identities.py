"""Record linkage and data quality checks for patient match keys (identifiers and telecom values)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.codes import PLACEHOLDER_VALUES
from duecare.operators.components import connected_components
from duecare.operators.contacts import explode_match_keys
from duecare.operators.relational import lookup
from duecare.sources.folders import materialize


def find_identifier_collisions(observations: DataFrame) -> DataFrame:
    """Find identifiers shared by multiple patient records, ignoring case and surrounding spaces.

    Selection keeps one patient per identifier, so the others are never reminded.
    """
    identified = observations.dropna(subset=["identifier", "patient_id"])
    identifier_key = F.upper(F.trim("identifier")).alias("identifier_key")
    record_counts = (
        identified.groupBy("identifier", "source", "patient_id")
        .agg(F.max("last_updated").alias("last_seen"))
        .groupBy(identifier_key)
        .agg(
            F.count_distinct(F.struct("source", "patient_id")).alias("records"),
            F.count_distinct("source").alias("sources"),
            F.count_distinct("identifier").alias("spellings"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # Aggregate separately, since a fourth distinct count would expand each observation to four rows.
    observation_counts = identified.groupBy(identifier_key).agg(
        F.count_distinct("observation_id").alias("observation_count")
    )
    collisions = record_counts.filter(F.col("records") > 1).join(
        observation_counts, "identifier_key"
    )
    return collisions.select(
        "identifier_key",
        "records",
        "sources",
        "spellings",
        "observation_count",
        "last_seen",
    )


def cluster_linked_records(
    observations: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_VALUES
) -> DataFrame:
    """Cluster patient ids that are transitively linked by shared identifiers or telecom values.

    Each patient id is linked to the smallest id sharing the same key, which yields the same
    connected components as linking all pairs.
    """
    records = materialize(
        observations.filter(F.col("patient_id").isNotNull())
        .select(F.col("patient_id").alias("node"), "identifier", "telecoms")
        .distinct(),
        "records",
    )
    key_cols = ["key_kind", "key_value"]
    patient_keys = (
        explode_match_keys(records)
        .filter(~F.col("key_value").isin(list(placeholders)))
        .select(*key_cols, F.col("node").alias("a"))
    )
    edges = lookup(
        patient_keys,
        patient_keys.groupBy(key_cols).agg(F.min("a").alias("b")),
        key_cols,
        "inner",
    )
    clusters = connected_components(records.select("node").distinct(), edges)
    return clusters.withColumnRenamed("node", "patient_id")


def find_frequent_match_keys(
    observations: DataFrame, min_fraction: float = 0.003
) -> DataFrame:
    """Find likely placeholders: identifiers and telecom values on at least ``min_fraction`` of rows.

    The counts are exact. With partial aggregation, a hot key shuffles only one row per task.
    """
    key_counts = (
        explode_match_keys(observations).groupBy("key_kind", "key_value").count()
    )
    frequent_keys = key_counts.filter(
        F.col("count") >= min_fraction * observations.count()
    )
    return frequent_keys.withColumnRenamed("count", "estimated_rows")
