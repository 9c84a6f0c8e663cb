"""A persisted table holding the latest version of each observation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecare.operators.relational import split_by_keys, get_top_row_per_key
from duecare.session import open_files_per_task
from duecare.sources import schemas
from duecare.sources.folders import count_files, materialize
from duecare.sources.stored import PartitionedTable

_SCHEMA = f"{schemas.OBSERVATIONS}, first_load bigint, last_load bigint, bucket int"
_IDS_PER_RANGE = 2**15
_TASKS_PER_BUCKET = 128
_MAX_OPEN_BUCKETS = 16


class CurrentObservations:
    """Upserts new and corrected observations. An older version never overwrites a newer one.

    The table is partitioned into ``buckets``, with ranges of ``ids_per_run`` consecutive ids
    assigned round-robin. Servers assign ids sequentially, so a daily load touches few buckets.
    Neither setting may change over the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = 65_536,
        ids_per_run: int = 2**22,
    ) -> None:
        self.table = PartitionedTable(spark, path, "bucket", _SCHEMA)
        self._bucket = F.expr(
            f"cast(pmod(observation_id div {ids_per_run}, {buckets}) AS int)"
        )

    def merge(self, observations: DataFrame) -> None:
        """Upsert observations, reading and rewriting only the affected buckets.

        Most ids have a single version, which is written to its bucket without a shuffle.
        """
        load_id = F.lit(self.table.next_batch()).cast("long")
        source_df = observations.select(*schemas.column_names(schemas.OBSERVATIONS))
        incoming_task_counts = _count_tasks_per_bucket(
            source_df.withColumn("bucket", self._bucket)
        )
        affected_buckets = list(incoming_task_counts)

        existing_df = self.table.read().filter(F.col("bucket").isin(affected_buckets))
        fragmented_buckets = self._scattered(existing_df, incoming_task_counts)
        incoming_df = source_df.withColumns(
            {"first_load": load_id, "last_load": load_id}
        )
        shuffle_df, passthrough_df = self._split(
            existing_df.drop("bucket").unionByName(incoming_df), fragmented_buckets
        )
        is_incoming = F.col("last_load") == load_id
        latest_incoming_df = get_top_row_per_key(
            shuffle_df.filter(is_incoming), ["observation_id"], F.desc("last_updated")
        )
        merged_df = passthrough_df.unionByName(
            _get_latest_versions(
                shuffle_df.filter(~is_incoming).unionByName(latest_incoming_df)
            )
        )

        with open_files_per_task(merged_df.sparkSession, _MAX_OPEN_BUCKETS):
            self.table.replace(
                merged_df.withColumn("bucket", self._bucket), affected_buckets
            )

    def read(self) -> DataFrame:
        """Return the current versions, with the latest load's effect on each in ``outcome``."""
        latest_load_id = self.table.next_batch() - 1
        outcome = (
            F.when(F.col("first_load") == latest_load_id, "inserted")
            .when(F.col("last_load") == latest_load_id, "updated")
            .otherwise("kept")
        )
        return (
            self.table.read()
            .withColumn("outcome", outcome)
            .drop("first_load", "last_load")
        )

    def _scattered(
        self, existing_df: DataFrame, incoming_task_counts: Counter[int]
    ) -> list[int]:
        """Return the buckets whose existing and incoming rows together span too many tasks.

        File counts rule out nearly every bucket, so only the remaining candidates are scanned.
        """
        partition_paths = self.table.partitions()

        def count_bucket_files(bucket: int) -> int:
            path = partition_paths.get(str(bucket))
            return count_files(self.table.spark, path) if path else 0

        candidate_buckets = [
            bucket
            for bucket, n in incoming_task_counts.items()
            if n + count_bucket_files(bucket) > _TASKS_PER_BUCKET
        ]
        if not candidate_buckets:
            return []
        task_counts = incoming_task_counts + _count_tasks_per_bucket(
            existing_df.filter(F.col("bucket").isin(candidate_buckets))
        )
        return [
            bucket
            for bucket in candidate_buckets
            if task_counts[bucket] > _TASKS_PER_BUCKET
        ]

    def _split(
        self, versions_df: DataFrame, fragmented_buckets: list[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Split versions into those that need a shuffle and those that can be written directly.

        A row needs a shuffle if its id may be duplicated, or if its bucket spans so many tasks that
        writing it would produce many small files. All versions of an id go to the same output.
        """
        ids_df = versions_df.select("observation_id")
        duplicate_ids_df = (
            ids_df.groupBy("observation_id")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        is_fragmented = self._bucket.isin(fragmented_buckets).eqNullSafe(True)
        possible_duplicates_df, unique_df = split_by_keys(
            versions_df.filter(~is_fragmented),
            F.col("observation_id"),
            materialize(duplicate_ids_df, "ids"),
        )
        return (
            possible_duplicates_df.unionByName(versions_df.filter(is_fragmented)),
            unique_df,
        )


def _count_tasks_per_bucket(df: DataFrame) -> Counter[int]:
    """Count the tasks (Spark partitions) that hold rows of each non-empty bucket."""
    bucket_partitions_df = df.select("bucket", F.spark_partition_id()).distinct()
    return Counter(dict(bucket_partitions_df.groupBy("bucket").count().collect()))


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each id, preserving its earliest ``first_load``."""
    # Repartition by contiguous id range so that each task writes few files.
    id_range = F.expr(f"observation_id div {_IDS_PER_RANGE}")
    id_window = Window.partitionBy("stretch", "observation_id")
    ordered_window = id_window.orderBy(F.desc("last_updated"), "last_load")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "rank": F.row_number().over(ordered_window),
        "first_load": F.min("first_load").over(unbounded_window),
    }
    return (
        versions_df.withColumn("stretch", id_range)
        .repartition("stretch")
        .withColumns(window_columns)
        .filter(F.col("rank") == 1)
        .drop("stretch", "rank")
    )
