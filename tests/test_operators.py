"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from duecare.operators.as_of import with_following_records, with_latest_record
from duecare.operators.components import connected_components
from duecare.operators.numbering import NumberedRows
from duecare.operators.relational import repeat_rows, split_by_keys
from tests.builders import utc
from tests.comparing import values


def test_repeat_rows_across_chunks(spark):
    df = spark.createDataFrame([(n, n) for n in range(8)], "n long, copies long")
    assert Counter(values(repeat_rows(df, "copies", chunk=3))) == {
        n: n for n in range(1, 8)
    }


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated = repeat_rows(
        spark.range(1).withColumn("copies", F.lit(1_000)), "copies", chunk=10
    )
    num_partitions = repeated.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == min(spark.sparkContext.defaultParallelism, 100)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    candidates, unmatched = split_by_keys(df, F.col("id"), spark.range(0, 100_000, 100))
    assert unmatched.filter("id % 100 = 0").isEmpty()
    assert 1_000 <= candidates.count() == 100_000 - unmatched.count() < 1_020


def test_rows_are_numbered_across_uneven_and_empty_partitions(spark):
    ids = [n for n in range(100) if n % 7 and not 20 <= n < 60]
    numbered = NumberedRows(spark.range(0, 100, 1, 10).filter(F.col("id").isin(ids)))
    assert len(numbered) == len(ids)
    for start, stop in [(0, len(ids)), (8, 17), (17, 18), (40, 90)]:
        expected = list(enumerate(ids))[start:stop]
        assert values(numbered.between(start, stop, "n"), "n", "id") == expected


@pytest.mark.parametrize("within_seconds", [0, 20])
def test_following_records_within_and_across_time_buckets(spark, within_seconds):
    rng, start = random.Random(6), utc("2024-01-01")

    def make_rows(count: int) -> list[tuple]:
        keys = rng.choices(["hot", "hot", "hot", "a", None], k=count)
        offsets = (timedelta(0, rng.randint(0, 200), rng.randint(0, 1)) for _ in keys)
        return [
            (key, start + offset, n)
            for n, (key, offset) in enumerate(zip(keys, offsets))
        ]

    events = make_rows(400)
    records = make_rows(150)
    expected = []
    for key, event_ts, event_id in events:
        end_ts = event_ts + timedelta(seconds=within_seconds)
        following = sorted(
            (t, n)
            for k, t, n in records
            if key and k == key and event_ts <= t <= end_ts
        )
        expected.append(
            (event_id, len(following), following[0][1] if following else None)
        )
    actual = with_following_records(
        spark.createDataFrame(events, "key string, at timestamp, event_id int"),
        spark.createDataFrame(records, "key string, at timestamp, record int"),
        "key",
        within_seconds,
    )
    assert values(actual, "event_id", "records", "record") == expected


def test_latest_record_within_and_across_time_buckets(spark):
    rng, start = random.Random(5), utc("2024-01-01")

    def make_rows(count: int) -> list[tuple]:
        keys = rng.choices(["hot", "hot", "hot", "a", "b", None], k=count)
        timestamps = (start + timedelta(seconds=rng.randint(0, 400)) for _ in keys)
        return list(zip(keys, timestamps, range(count)))

    events, records = make_rows(400), make_rows(60)
    actual = with_latest_record(
        spark.createDataFrame(events, "key string, at timestamp, event_id int"),
        spark.createDataFrame(records, "key string, at timestamp, record int"),
        "key",
        slice_seconds=20,
    )
    expected = [
        (
            event_id,
            max(
                (n for k, t, n in records if key and k == key and t <= event_ts),
                default=None,
            ),
        )
        for key, event_ts, event_id in events
    ]
    assert values(actual, "event_id", "record") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(600)]
    edges += [(f"spoke{n}", "the hub") for n in range(300)]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(170)]
    edges += [("loop", "loop"), *edges[:5]]

    clusters = {
        node: {node}
        for node in {"alone", *(endpoint for edge in edges for endpoint in edge)}
    }
    for src, dst in edges:
        merged = clusters[src] | clusters[dst]
        clusters.update(dict.fromkeys(merged, merged))

    actual = connected_components(
        spark.createDataFrame([(node,) for node in clusters], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert values(actual) == sorted(
        (node, min(members), len(members)) for node, members in clusters.items()
    )
