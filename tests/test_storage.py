"""Tests for table storage and ingestion. All malformed inputs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from duecare.plans.cohort import cohort_backfill
from duecare.plans.ingest import ledger_ingest
from duecare.sources import exports, folders, gateway_log
from duecare.sources.current_observations import CurrentObservations
from duecare.sources.stored import KeyedTable, SnapshotTable
from duecare.sources.tables import read_table
from tests import builders as b
from tests.comparing import values
from tests.shuffles import capture_shuffle_stats


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "table" / "part=1")
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("x"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        folders.publish(failing_df.toDF("id"), path)
    assert not folders.exists(spark, path)

    folders.publish(spark.range(2), path)
    folders.publish(spark.range(5), path)
    assert values(spark.read.parquet(str(tmp_path / "table")), "id") == [0, 1]


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    first, second = (Path(folders.create_scratch_dir(spark, "test")) for _ in range(2))
    assert first != second and first.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_read_table_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
        session.conf.unset(key)
    original_conf = session.conf.getAll
    read_table(session, sample_dir, "observations").count()
    assert session.conf.getAll == original_conf


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "key string, n int")
    assert values(table.read()) == []
    batches = [
        [("a", 0), ("b", 0), (None, 0)],
        [("b", 1), ("c", 1)],
        [(None, 2), ("c", 2)],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
    expected = [(None, 2), ("a", 0), ("b", 1), ("c", 2)]
    assert values(table.read()) == expected

    table.compact()
    assert values(table.read()) == expected
    assert all("compacted=3" in file for file in table.read().inputFiles())
    table.upsert(spark.createDataFrame([("c", 4)], table.schema), table.next_batch())
    assert values(table.read()) == [*expected[:-1], ("c", 4)]


def test_merge_ignores_stale_versions(spark, tmp_path):
    def merge_versions(*versions: tuple) -> list[tuple]:
        rows = [
            b.observation(
                identifier, observation_id=obs_id, last_updated=b.utc(f"2024-01-0{day}")
            )
            for obs_id, day, identifier in versions
        ]
        table.merge(b.table(spark, "observations", rows))
        return values(table.read(), "observation_id", "identifier", "outcome")

    table = CurrentObservations(spark, str(tmp_path), buckets=8, ids_per_run=2)
    first_batch = [(1, 2, "a"), (1, 1, "older"), (2, 2, "b"), (3, 2, "c")]
    second_batch = [(2, 3, None), (3, 1, "stale"), (4, 3, "d"), (4, 3, "d")]
    merge_versions(*first_batch)
    expected = [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "c", "kept"),
        (4, "d", "inserted"),
    ]
    assert merge_versions(*second_batch) == expected
    assert sorted(path.name for path in tmp_path.glob("batch=1/b*")) == [
        "bucket=1",
        "bucket=2",
    ]
    unchanged = [(obs_id, identifier, "kept") for obs_id, identifier, _ in expected]
    assert merge_versions(*first_batch) == merge_versions(*second_batch) == unchanged


def test_merge_shuffles_full_rows_only_for_duplicate_ids(spark, tmp_path, monkeypatch):
    def make_row(obs_id: int, day: int) -> dict:
        updated_at = b.utc(f"2024-01-0{day}")
        return b.observation(
            f"day {day}", observation_id=obs_id, last_updated=updated_at
        )

    first_batch = [make_row(obs_id, 2) for obs_id in (*range(1_000), 5)]
    second_batch = [
        make_row(7, 3),
        make_row(8, 1),
        *(make_row(1_000 + n, 3) for n in range(200)),
    ]
    batch_dfs = [
        b.table(spark, "observations", rows) for rows in (first_batch, second_batch)
    ]
    original_conf = spark.conf.getAll
    shuffles = capture_shuffle_stats(monkeypatch, folders, "publish")
    table = CurrentObservations(spark, str(tmp_path), ids_per_run=400)
    for batch_df in batch_dfs:
        table.merge(batch_df)

    outcomes = Counter(values(table.read(), "outcome", "identifier"))
    assert outcomes == {
        ("kept", "day 2"): 999,
        ("updated", "day 3"): 1,
        ("inserted", "day 3"): 200,
    }
    assert (
        0
        < sum(row_count for columns, row_count in shuffles if "components" in columns)
        < 20
    )
    assert spark.conf.getAll == original_conf


def test_merge_avoids_small_files_for_unordered_input(spark, tmp_path):
    rows = [
        b.observation(observation_id=obs_id)
        for obs_id in (*range(600), 5, 1_000, 1_001)
    ]
    table = CurrentObservations(spark, str(tmp_path), ids_per_run=1_000)
    table.merge(b.table(spark, "observations", rows).repartition(140, "observation_id"))

    assert values(table.read(), "observation_id") == [*range(600), 1_000, 1_001]
    assert len(list(tmp_path.glob("batch=0/bucket=0/part-*"))) == 1


def test_merge_selects_buckets_with_single_source_scan(spark, tmp_path, monkeypatch):
    data_dir = b.write_tables(
        tmp_path / "data", observations=[b.observation(), b.observation()]
    )
    source_df = read_table(spark, data_dir, "observations")
    table = CurrentObservations(spark, str(tmp_path / "table"))
    table.merge(source_df)
    scanned_files = []
    original_collect = type(source_df).collect

    def collect_spy(df):
        scanned_files.append(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(type(source_df), "collect", collect_spy)
    table.merge(source_df)
    assert scanned_files == [source_df.inputFiles()]


@pytest.mark.parametrize(("open_cost", "files"), [("128m", 1), ("0", 4)])
def test_small_file_check_counts_target_scan_tasks(
    spark, tmp_path, monkeypatch, open_cost, files
):
    monkeypatch.setattr("duecare.sources.current_observations._TASKS_PER_BUCKET", 4)
    # openCostInBytes determines whether existing files are read by one task each or a single task.
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", open_cost)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    nulls = {
        col: F.lit(None).cast(dtype)
        for col, dtype in b.table(session, "observations").dtypes
    }
    table = CurrentObservations(session, str(tmp_path))
    for start in (0, 3):
        ids_df = session.range(start, start + 3, numPartitions=3)
        table.merge(ids_df.withColumns(nulls | {"observation_id": F.col("id")}))

    assert values(table.read(), "observation_id") == list(range(6))
    assert len(list(tmp_path.glob("batch=1/bucket=0/part-*"))) == files


def test_merge_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    def merge_versions(*versions: tuple) -> list[tuple]:
        rows = [
            b.observation(
                identifier, observation_id=obs_id, last_updated=day and b.utc(day)
            )
            for obs_id, day, identifier in versions
        ]
        table.merge(b.table(spark, "observations", rows * 2))
        return values(table.read(), "observation_id", "identifier", "outcome")

    table = CurrentObservations(spark, str(tmp_path))
    early = "2024-01-01"
    late = "2024-01-02"
    assert merge_versions() == []
    first_batch = [
        (None, early, "old"),
        (None, late, ""),
        (1, None, "undated"),
        (2, early, "dated"),
    ]
    assert merge_versions(*first_batch)[0] == (None, "", "inserted")
    expected = [(None, "", "kept"), (1, None, "updated"), (2, "dated", "kept")]
    assert merge_versions((1, early, None), (2, None, "undated")) == expected
    assert merge_versions() == [
        (obs_id, identifier, "kept") for obs_id, identifier, _ in expected
    ]


def test_backfill_rerun_overwrites_only_requested_dates(spark, tmp_path):
    def backfill(name: str, first_day: date, **extra_tables) -> list[tuple]:
        data_dir = b.write_tables(
            tmp_path / name, observations=patients, **extra_tables
        )
        df = cohort_backfill(
            spark, data_dir, first_day=first_day, out_dir=str(tmp_path / "out")
        )
        return values(df, "run_date", "identifier")

    yesterday = b.TODAY - timedelta(days=1)
    fields = {"last_updated": b.utc("2024-01-10")}
    patients = [
        b.observation("M1", **b.lmp("2023-10-23"), **fields),
        b.observation("M2", **fields),
    ]
    assert backfill("all", yesterday) == [(yesterday, "M1"), (b.TODAY, "M2")]
    assert backfill("handled", b.TODAY, send_ledger=[b.ledger_row("M2")]) == [
        (yesterday, "M1")
    ]
    assert backfill("again", b.TODAY) == [(yesterday, "M1"), (b.TODAY, "M2")]


def test_ledger_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        values(ledger_ingest(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second == values(SnapshotTable(spark, str(tmp_path)).read())


def test_loaded_and_quarantined_observations_reconcile_with_export(
    spark, awkward_dir, tmp_path
):
    observations = read_table(spark, awkward_dir, "observations")
    export_path = str(tmp_path / "export")
    table_path = str(tmp_path / "table")
    observations.withColumnsRenamed(exports.OBSERVATION_EXPORT_NAMES).write.parquet(
        export_path
    )
    loaded, quarantine = exports.load_observations(spark, export_path, table_path)

    row_counts = (
        Counter(values(df, *observations.columns)) for df in (loaded, quarantine)
    )
    assert sum(row_counts, Counter()) == Counter(values(observations))
    reasons = set(
        values(quarantine.select(F.col("last_visit_date").isNull(), "reason"))
    )
    assert reasons == {(True, "missing_visit_date"), (False, "unreadable_visit_date")}


def write_export(spark, path: Path, rows: list[dict]) -> str:
    export_df = b.table(spark, "observations", rows).coalesce(1)
    export_df.withColumnsRenamed(exports.OBSERVATION_EXPORT_NAMES).write.parquet(
        str(path)
    )
    return str(path)


def test_load_writes_month_partitions_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = [b.observation(last_visit_date=b.days_ago(days)) for days in (0, 400, 40, 0)]
    export_path = write_export(spark, tmp_path / "export", rows)
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        command = writer.format("parquet")._jwrite.saveCommand(
            spark._jvm.scala.Some(path)
        )
        skip_mode = (
            spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
        )
        query_execution = spark._jsparkSession.sessionState().executePlan(
            command, skip_mode
        )
        plans.append(query_execution.executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    original_conf = spark.conf.getAll
    exports.load_observations(spark, export_path, str(tmp_path / "table"))

    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("months", [0, 3, 100])
def test_load_preserves_malformed_rows_for_any_month_count(spark, tmp_path, months):
    valid_dates = [
        f"{2015 + month // 12}-{month % 12 + 1}-9" for month in range(months)
    ]
    # Interleave valid dates with synthetic missing and unparseable ones.
    raw_dates = [
        value for day in valid_dates for value in (day, None, "", "2023-02-30")
    ]
    edge_fields = {"components": [None, ""], "names": [], "telecoms": None}
    rows = [
        b.observation(None, last_visit_date=value, **edge_fields) for value in raw_dates
    ] * 2
    export_path = write_export(spark, tmp_path / "export", rows)
    loaded, quarantine = exports.load_observations(
        spark, export_path, str(tmp_path / "table")
    )

    source_df = b.table(spark, "observations", rows)
    row_counts = (
        Counter(values(df, *source_df.columns)) for df in (loaded, quarantine)
    )
    assert sum(row_counts, Counter()) == Counter(values(source_df))
    assert values(loaded, "last_visit_date") == sorted(valid_dates * 2)
    assert len(loaded.select("_metadata.file_path").distinct().collect()) == months


def test_incremental_load_appends_only_new_versions(spark, tmp_path):
    def load(name: str, *rows: dict) -> list[tuple]:
        export_df = b.table(spark, "observations", rows)
        export_df = export_df.withColumnsRenamed(exports.OBSERVATION_EXPORT_NAMES)
        export_df.write.parquet(f"{tmp_path}/{name}")
        result_dfs = exports.load_observations(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/table"
        )
        return [values(df, "identifier") for df in result_dfs]

    old = b.observation("old")
    bad = b.observation("bad", last_visit_date="?")
    new = b.observation("new")
    corrected = old | {"identifier": "corrected", "last_updated": b.utc("2024-01-16")}
    assert load("first", old, old, bad) == [["old", "old"], ["bad"]]
    expected = [["corrected", "new", "new", "old", "old"], ["bad"]]
    assert (
        load("whole", old, old, bad, new, new, corrected)
        == load("again", corrected)
        == expected
    )
    appended_df = spark.read.parquet(f"{tmp_path}/table/batch=1")
    assert values(appended_df, "identifier") == ["corrected", "new", "new"]


def test_load_conditions_flags_invalid_rows_and_fails_on_missing_column(
    spark, tmp_path
):
    cases = [
        (b.condition("M1"), None),
        (
            b.condition(
                None, codings=[None, '{"code":"86', '{"code":null}'], telecoms=[]
            ),
            "no_code",
        ),
        (b.condition("M1", codings=None), "no_code"),
        (b.condition(None, telecoms=None), "no_telecom"),
        (b.condition(None, codings=['{"code":1}']), "no_identifier"),
    ]
    export_df = b.table(
        spark, "conditions", [row for row, _ in cases]
    ).withColumnsRenamed(exports.CONDITION_EXPORT_NAMES)
    complete, partial, target = (
        str(tmp_path / name) for name in ("whole", "partial", "table")
    )
    export_df.write.parquet(complete)
    export_df.drop("Patient's Telecom").write.parquet(partial)

    loaded = exports.load_conditions(spark, complete, target)
    expected = [(row["condition_id"], problem) for row, problem in cases]
    assert values(loaded, "condition_id", "problem") == expected
    with pytest.raises(ValueError, match="Patient's Telecom"):
        exports.load_conditions(spark, partial, target)


def test_malformed_log_entries_do_not_affect_valid_entries(spark):
    bodies = [
        '{"data":[{"id":"twice","contact_extra":{"k":"first","n":1,"k":"last"}}]}',
        '{"data":[7,{"id":"nested","contact_extra":{"k":1,"a":{"b":1},"t":"[é]","k":2}}]}',
        '{"data":[{"id":"odd","message_template":"x","contact_extra":[]}]}',
        '{"data":[{"id":"cut off"}]',
        '{"data":[{"id":"bad literal","contact_extra":{"a":tru}}]}',
        '{"data":[{"id":"bad escape","contact_extra":{"a":"\\q"}}]}',
        "{'data':[{'id':'single quotes'}]}",
    ]
    entries = gateway_log.parse_log_entries(
        b.table(spark, "gateway_log", map(b.response, bodies))
    )
    exploded_df = entries.select(
        "broadcast_id", "position", F.explode_outer("contact_extra")
    )
    assert values(exploded_df) == [
        (None, 1, None, None),
        ("nested", 2, "a", None),
        ("nested", 2, "k", "2"),
        ("nested", 2, "t", "[é]"),
        ("odd", 1, None, None),
        ("twice", 1, "k", "last"),
        ("twice", 1, "n", "1"),
    ]


def test_responses_can_be_read_from_files(spark, tmp_path):
    bodies = {
        "a": '{\n  "data": [{"id": "b1"}, {"id": "b2"}]\n}\n',
        "b": "<html>",
        "c": "{}",
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)
    entries = gateway_log.parse_log_entries(
        gateway_log.read_response_files(spark, str(tmp_path))
    )
    assert values(entries, "position", "broadcast_id") == [(1, "b1"), (2, "b2")]
