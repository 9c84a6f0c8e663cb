"""Tests for streaming queries with out-of-order batches and a restart between batches."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duecare.plans import streams, streams_sql
from duecare.plans.defaults import EXTRACT_RUN
from duecare.sources.stored import KeyedTable, PartitionedTable
from duecare.sources.tables import stream_table
from duecare.streaming import views
from duecare.streaming.feeds import UpsertSink
from tests import builders as b
from tests.awkward_tables import generate_edge_case_rows
from tests.comparing import assert_same_rows, run_sql, values

STREAMED_TABLES = {
    "stream_triggered_runs": ["run_triggers"],
    "stream_pregnancy_stage": ["observations"],
    "stream_exclusion_register": ["conditions"],
    "stream_daily_suppression": ["send_ledger"],
    "stream_gateway_daily_counts": ["gateway_log"],
    "stream_gateway_failure_windows": ["send_attempts"],
    "stream_reminder_visits": ["send_ledger", "observations"],
}


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        b.make_arrow_table(table, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def expected_rows(data_dir: Path | str, name: str):
    return run_sql(data_dir, getattr(streams_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    spark, tmp_path, name
):
    data_dir = tmp_path / "data"
    tables = generate_edge_case_rows(seed=2)
    num_batches = 2
    for table in tables.keys() - STREAMED_TABLES[name]:
        append_parquet_file(data_dir, table, tables[table])
    for batch_index in range(num_batches):
        for table in STREAMED_TABLES[name]:
            append_parquet_file(
                data_dir, table, tables[table][batch_index::num_batches]
            )
        result_df = getattr(streams, name)(
            spark, str(data_dir), out_dir=str(tmp_path / "out")
        )
        assert_same_rows(result_df, expected_rows(data_dir, name))


@pytest.mark.parametrize(
    ("name", "table_class", "write"),
    [
        ("stream_gateway_daily_counts", KeyedTable, "upsert"),
        ("stream_triggered_runs", PartitionedTable, "replace"),
    ],
)
def test_recovers_from_crash_between_write_and_checkpoint(
    spark, tmp_path, name, table_class, write
):
    data_dir, tables, (source,) = (
        tmp_path / "data",
        generate_edge_case_rows(seed=3),
        STREAMED_TABLES[name],
    )
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows[::2] if table == source else rows)
    plan = getattr(streams, name)
    out_dir = str(tmp_path / "out")
    original_write = getattr(table_class, write)

    def write_then_crash(*args) -> None:
        original_write(*args)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(table_class, write, write_then_crash)
        plan(spark, str(data_dir), out_dir=out_dir)

    append_parquet_file(data_dir, source, tables[source][1::2])
    assert_same_rows(
        plan(spark, str(data_dir), out_dir=out_dir), expected_rows(data_dir, name)
    )


def test_running_stream_permanently_excludes_post_term_patient(spark, tmp_path):
    data_dir = tmp_path / "data"
    append_parquet_file(data_dir, "observations", [])
    max_estimates = views.aggregate_highest_estimates(
        stream_table(spark, str(data_dir), "observations"), EXTRACT_RUN
    )
    sink = UpsertSink(
        max_estimates, str(tmp_path / "out"), ["identifier"], compact_every=2
    )
    query = sink.start(every="100 milliseconds")
    try:
        for weeks, expected in [
            (30, (30, 2)),
            (37, (37, 3)),
            (42, (42, -1)),
            (20, (42, -1)),
        ]:
            batch_df = b.table(
                spark, "observations", [b.observation(None, **b.age(weeks))]
            )
            batch_df.write.mode("append").parquet(
                str(data_dir / "observations.parquet")
            )
            query.processAllAvailable()
            assert values(sink.read(), "gestational_age", "trimester") == [expected]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_partition_count_is_configurable(spark, tmp_path):
    append_parquet_file(tmp_path / "data", "send_ledger", [b.ledger_row("M1")])
    original_conf = spark.conf.getAll
    streams.stream_daily_suppression(
        spark, str(tmp_path / "data"), str(tmp_path / "out"), 13
    )
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == 13
    assert spark.conf.getAll == original_conf


def test_pregnancy_stages_are_recomputed_for_each_run_date(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    append_parquet_file(data_dir, "observations", [b.observation(**b.age(27))])
    next_sunday = replace(EXTRACT_RUN, run_at=b.utc("2024-01-21 01:00"))
    for settings, expected in [(EXTRACT_RUN, (27, 1)), (next_sunday, (28, 2))]:
        stages = streams.stream_pregnancy_stage(spark, str(data_dir), settings, out_dir)
        assert values(stages, "gestational_age", "trimester") == [expected]
