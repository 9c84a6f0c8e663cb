"""Streaming sinks that write to a table and resume from a checkpoint after a restart."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duecare.session import set_if_unset
from duecare.sources import folders
from duecare.sources.stored import KeyedTable

_PARTITIONS = "spark.sql.shuffle.partitions"
# Late data must not be dropped, so state is never evicted and has to be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingSink(ABC):
    """Base class for sinks that keep their output table and checkpoint under one directory.

    ``state_partitions`` cannot change after the first start, and state is never evicted, so choose
    it for the eventual state size. It defaults to the session's number of shuffle partitions if
    set, or else the number of cores.
    """

    def __init__(
        self, stream_df: DataFrame, output_dir: str, state_partitions: int | None = None
    ) -> None:
        self.state_partitions = state_partitions
        self.spark = stream_df.sparkSession
        self.rows = stream_df
        self.table_path = f"{output_dir}/table"
        self.checkpoint_path = f"{output_dir}/checkpoint"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _apply_state_settings(self.spark, self.state_partitions):
            return (
                self._writer()
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint_path)
            )

    def catch_up(self) -> DataFrame:
        """Process all new input since the last checkpoint and return the output table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for this sink."""


class AppendSink(StreamingSink):
    """A sink for append-only streams that uses Spark's file sink for exactly-once writes."""

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return folders.read_or_empty(
            self.spark, self.table_path, self.rows.schema.toDDL()
        )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.table_path)


class UpsertSink(StreamingSink):
    """A sink for streaming aggregations. Each micro-batch upserts only the keys it updated."""

    def __init__(
        self,
        stream_df: DataFrame,
        output_dir: str,
        keys: Sequence[str],
        state_partitions: int | None = None,
        compact_every: int = 100,
    ) -> None:
        super().__init__(stream_df, output_dir, state_partitions)
        schema = stream_df.schema.toDDL()
        self.table = KeyedTable(
            self.spark, self.table_path, keys, schema, compact_every
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_batch():
            # Already written before a restart, but the batch must still run to commit its state.
            changes_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(changes_df, batch_id)


@contextmanager
def _apply_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state store settings so that a query can copy them at startup."""
    original_partitions = spark.conf.get(_PARTITIONS, None)
    applied_defaults = set_if_unset(spark, _STATE_DEFAULTS)
    spark.conf.set(
        _PARTITIONS,
        partitions or original_partitions or spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        for name in applied_defaults:
            spark.conf.unset(name)
        if original_partitions:
            spark.conf.set(_PARTITIONS, original_partitions)
        else:
            spark.conf.unset(_PARTITIONS)
