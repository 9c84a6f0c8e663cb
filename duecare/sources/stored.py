"""Mutable tables backed by immutable Parquet directories.

Every write publishes a new directory, so readers never see partial writes and no data is ever
deleted. Cleaning up superseded directories is left to the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.operators.relational import get_top_row_per_key, null_safe_anti_join
from duecare.sources import folders

_IMPORTED = "imported"


@dataclass(frozen=True)
class RunPartitionedLog:
    """An append-only table partitioned by month and run id.

    Imported rows are stored separately under ``month=imported``.
    """

    spark: SparkSession
    path: str
    schema: str

    def take_over(self, historical_df: DataFrame, key: str | None = None) -> None:
        """Import rows not already imported, matching on ``key`` if given or else on all columns."""
        import_dir = self._imported_folder()
        new_df = historical_df
        if import_ids := folders.list_partition_values(
            self.spark, import_dir, "run_id"
        ):
            existing_df = self.read_imported()
            new_df = (
                null_safe_anti_join(new_df, existing_df, [key])
                if key
                else new_df.exceptAll(existing_df)
            )
        folders.publish(
            new_df,
            f"{import_dir}/run_id=copy-{len(import_ids)}",
            unless_empty=bool(import_ids),
        )

    def append(self, df: DataFrame, day: date, run_id: str) -> None:
        """Append one run's rows. Idempotent: appending the same run again is a no-op."""
        folders.publish(df, self._run_folder(day, run_id))

    def has_run(self, day: date, run_id: str) -> bool:
        """Return whether a run's rows have been appended."""
        return folders.exists(self.spark, self._run_folder(day, run_id))

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read(self.path, "month", "run_id").drop("month", "run_id")

    def read_appended(self) -> DataFrame:
        """Read the rows appended by runs, excluding imported rows."""
        df = self._read(self.path, "month", "run_id")
        return df.filter(F.col("month") != _IMPORTED).drop("month", "run_id")

    def read_imported(self) -> DataFrame:
        """Read the imported rows."""
        return self._read(self._imported_folder(), "run_id").drop("run_id")

    def read_month(self, day: date) -> DataFrame:
        """Read the rows appended in one month without listing the other partitions."""
        return self._read(self._month_folder(day), "run_id").drop("run_id")

    def read_run(self, day: date, run_id: str) -> DataFrame:
        """Read the rows appended by one run."""
        return self._read(self._run_folder(day, run_id))

    def _read(self, path: str, *partition_columns: str) -> DataFrame:
        schema = ", ".join(
            [self.schema, *(f"{name} string" for name in partition_columns)]
        )
        return folders.read_or_empty(self.spark, path, schema)

    def _imported_folder(self) -> str:
        return f"{self.path}/month={_IMPORTED}"

    def _month_folder(self, day: date) -> str:
        return f"{self.path}/month={day.replace(day=1)}"

    def _run_folder(self, day: date, run_id: str) -> str:
        return f"{self._month_folder(day)}/run_id={run_id}"


@dataclass(frozen=True)
class BatchDirectory:
    """A directory in which each write creates a new ``batch=N`` subdirectory."""

    spark: SparkSession
    path: str

    def _numbers(self, prefix: str = "batch") -> list[int]:
        return sorted(
            map(int, folders.list_partition_values(self.spark, self.path, prefix))
        )

    def _folder(self, batch_id: int, prefix: str = "batch") -> str:
        return f"{self.path}/{prefix}={batch_id}"

    def next_batch(self) -> int:
        """Return the next batch id."""
        return max(self._numbers(), default=-1) + 1

    def next_folder(self) -> str:
        """Return the output path for the next batch."""
        return self._folder(self.next_batch())


@dataclass(frozen=True)
class SnapshotTable(BatchDirectory):
    """A table that each load replaces with a full snapshot."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the latest snapshot, then read it back and return it."""
        snapshot_path = self.next_folder()
        folders.publish(df, snapshot_path)
        return self.spark.read.schema(df.schema).parquet(snapshot_path)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.spark.read.parquet(self._folder(self.next_batch() - 1))


@dataclass(frozen=True)
class KeyedTable(BatchDirectory):
    """A merge-on-read table with one row per key. Write cost scales with the changed rows only."""

    keys: Sequence[str]
    schema: str
    compact_every: int = 100

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Rewriting a batch is a no-op."""
        folders.publish(changes_df, self._folder(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def next_batch(self) -> int:
        """Return the next batch id, even if batches were deleted after compaction."""
        return max(self._numbers() + self._numbers("compacted"), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        The base (the latest compaction, or else the first batch) holds most of the data. It is only
        anti-joined with the changed keys, and is not shuffled if they are few enough to broadcast.
        """
        batch_ids = self._numbers()
        compacted_ids = self._numbers("compacted")
        if not batch_ids and not compacted_ids:
            return folders.create_empty_df(self.spark, self.schema)
        base_id, prefix = (
            (compacted_ids[-1], "compacted")
            if compacted_ids
            else (batch_ids[0], "batch")
        )
        base_df = self.spark.read.schema(self.schema).parquet(
            self._folder(base_id, prefix)
        )
        change_paths = [
            self._folder(batch_id) for batch_id in batch_ids if batch_id > base_id
        ]
        if not change_paths:
            return base_df
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        changes_df = reader.option("basePath", self.path).parquet(*change_paths)
        unchanged_df = null_safe_anti_join(base_df, changes_df, self.keys)
        if len(change_paths) > 1:
            changes_df = get_top_row_per_key(changes_df, self.keys, F.desc("batch"))
        return unchanged_df.unionByName(changes_df.drop("batch"))

    def compact(self) -> None:
        """Compact all existing batches into one directory that becomes the base for later reads."""
        if next_batch_id := self.next_batch():
            folders.publish(self.read(), self._folder(next_batch_id - 1, "compacted"))


@dataclass(frozen=True)
class PartitionedTable(BatchDirectory):
    """A table partitioned by ``column`` whose partitions can be overwritten independently."""

    column: str
    schema: str

    def replace(self, df: DataFrame, partition_values: Iterable[object]) -> None:
        """Overwrite the given partitions with ``df``; any that receive no rows become empty.

        Each task writes one file per partition value it holds, so repartition by ``column`` first.
        """
        folders.publish(
            df,
            self.next_folder(),
            partition_by=[self.column],
            subfolders=[f"{self.column}={value}" for value in partition_values],
        )

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its latest directory."""
        return {
            value: f"{self._folder(batch_id)}/{self.column}={value}"
            for batch_id in self._numbers()
            for value in folders.list_partition_values(
                self.spark, self._folder(batch_id), self.column
            )
        }

    def read(self) -> DataFrame:
        """Read the latest version of every partition with a plain scan."""
        empty_df = folders.create_empty_df(self.spark, self.schema)
        partition_paths = self.partitions().values()
        if not partition_paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*empty_df.columns)
