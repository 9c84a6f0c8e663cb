"""Assign consecutive row numbers without moving the data to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.sources.folders import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


class NumberedRows:
    """Rows numbered in their current order and materialized to keep the numbering stable.

    Rows are indexed within each partition. Only partition sizes are collected to compute offsets.
    """

    def __init__(self, df: DataFrame) -> None:
        local_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
        indexed = df.withColumns(
            {"_part": F.spark_partition_id(), "_place": local_index}
        )
        self._rows = materialize(indexed, "numbered")
        counts = dict(self._rows.groupBy("_part").count().collect())
        sizes = (
            counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)
        )
        self._offsets = list(accumulate(sizes, initial=0))

    def __len__(self) -> int:
        return self._offsets[-1]

    def between(self, start: int, stop: int, index_column: str) -> DataFrame:
        """Return rows in ``[start, stop)`` with their zero-based row number in ``index_column``."""
        first_partition = max(
            partition
            for partition, offset in enumerate(self._offsets[:-1])
            if offset <= start
        )
        offsets = [
            offset for offset in self._offsets[first_partition:-1] if offset <= stop
        ]
        offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")
        return (
            self._rows.filter(
                F.col("_part").between(
                    first_partition, first_partition + len(offsets) - 1
                )
            )
            .withColumn(
                index_column,
                F.get(offset, F.col("_part") - first_partition) + F.col("_place"),
            )
            .filter(F.col(index_column).between(start, stop - 1))
            .drop("_part", "_place")
        )
