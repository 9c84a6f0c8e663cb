"""Skew-resistant temporal joins that bucket hot keys by time and avoid pairwise matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecare.operators.relational import union_by_name


def with_latest_record(
    events: DataFrame, records: DataFrame, key: str, slice_seconds: int = 60
) -> DataFrame:
    """As-of join each event to the maximum ``record`` for its key at or before its timestamp.

    Both inputs must have ``key`` and the timestamp ``at``. Rows are bucketed into time slices and
    sorted only within each key and slice. The maximum from earlier slices is carried forward as
    one extra row, computed from a per-slice aggregate. Each event matches at most one record.
    """
    time_slice = F.floor(F.unix_seconds("at") / slice_seconds).alias("slice")
    event_rows = events.select(
        key, time_slice, "at", F.struct(*events.columns).alias("event")
    )
    record_rows = (
        records.filter(F.col(key).isNotNull())
        .groupBy(key, "at")
        .agg(F.max("record").alias("record"))
        .select(key, time_slice, "at", "record")
    )
    combined = union_by_name(event_rows, record_rows)

    slice_max = combined.groupBy(key, "slice").agg(F.max("record").alias("record"))
    carryover = slice_max.withColumn(
        "record", _max_preceding_record([key], F.col("slice"))
    )

    # The carryover row has a null timestamp and sorts first. On ties, records sort before events.
    latest = _max_preceding_record(
        [key, "slice"], F.col("at"), F.col("event").isNotNull()
    )
    return (
        union_by_name(combined, carryover.filter(F.col("record").isNotNull()))
        .withColumn("record", latest)
        .filter(F.col("event").isNotNull())
        .select("event.*", "record")
    )


def with_following_records(
    events: DataFrame, records: DataFrame, key: str, within_seconds: int
) -> DataFrame:
    """Add the count of ``records`` with the same key at or up to ``within_seconds`` after an event.

    Also add the earliest ``record``, taking the minimum on ties. Both inputs must have ``key`` and
    the timestamp ``at``, and events must be distinct. Time slices are as long as the range, so each
    range covers the end of one slice and the start of the next. Both parts are computed as running
    aggregates from the boundary between the slices.
    """
    slice_micros = within_seconds * 1_000_000 + 1
    epoch_micros = F.unix_micros("at")
    slice_offset = F.pmod(epoch_micros, F.lit(slice_micros))

    def explode_boundaries(boundary_offset: int, forward_distance: Column) -> Column:
        start = epoch_micros - slice_offset
        schema = "struct<border: long, ahead: boolean, reach: long>"
        backward = F.struct(
            start + slice_micros, F.lit(False), slice_micros - slice_offset
        ).cast(schema)
        forward = F.struct(start + boundary_offset, F.lit(True), forward_distance).cast(
            schema
        )
        return F.inline(F.array(backward, forward))

    event_rows = events.select(
        key,
        F.struct("*").alias("event"),
        explode_boundaries(slice_micros, slice_offset - 1),
    )
    record_rows = (
        records.filter(F.col(key).isNotNull())
        .groupBy(key, "at")
        .agg(F.count("*").alias("records"), F.min("record").alias("record"))
        .select(
            key,
            "records",
            F.struct("at", "record").alias("first"),
            explode_boundaries(0, slice_offset),
        )
    )
    running_window = Window.partitionBy(key, "border", "ahead").orderBy("reach")
    aggregates = {"records": F.sum("records"), "first": F.min("first")}
    return (
        union_by_name(event_rows, record_rows)
        .withColumns(
            {name: agg.over(running_window) for name, agg in aggregates.items()}
        )
        .filter(F.col("event").isNotNull())
        .groupBy("event")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .select("event.*", F.zeroifnull("records").alias("records"), "first.record")
    )


def _max_preceding_record(keys: list[str], *order_by: Column) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("record").over(window)
