"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import pytest

from duecare.cli import main
from duecare.sources.exports import CONDITION_EXPORT_NAMES, OBSERVATION_EXPORT_NAMES
from tests import builders as b
from tests.comparing import values


@pytest.fixture
def options(spark, tmp_path) -> list[str]:
    data_dir = b.write_tables(
        tmp_path / "data",
        observations=[b.observation("M1"), b.observation("M2", **b.lmp("2023-10-25"))],
        campaigns=[
            {"template_id": "tpl-anc", "channel_id": "chn"},
            {"template_id": "early", "channel_id": "chn", "lead_days": 2},
        ],
    )
    return ["--data", data_dir, "--run-at", "2024-01-15T06:30+07:00"]


def test_job_runs_in_test_mode_unless_sender_is_specified(options, tmp_path, capsys):
    remind_args = ["remind", *options, "--store", str(tmp_path / "store")]
    live_args = [*remind_args, "--live", "duecare.delivery.senders:rehearsal_sender"]
    throttled_args = [*live_args, "--requests-per-task", "1", "--concurrency", "2"]
    sheet_args = [
        "sheet",
        "--data",
        str(tmp_path / "data"),
        "--store",
        str(tmp_path / "store"),
    ]
    for args in (remind_args, throttled_args, live_args, sheet_args):
        main(args)
    assert capsys.readouterr().out.splitlines() == [
        "1 patients handled in test mode",
        "1 patients handled",
        "0 patients handled",
        "2 rows published",
    ]


def test_reports_and_streams_read_job_output(spark, options, tmp_path):
    options = [*options, "--store", str(tmp_path / "store")]
    main(["remind", *options, "--live", "duecare.delivery.senders:rehearsal_sender"])
    expected = {
        "due_cohort": ("identifier", []),
        "ledger_daily_trend": ("handled", [1]),
        "report_monthly_pivot": ("total", [1]),
        "delivery_outcomes": ("to_number", ["628001"]),
        "stream_daily_suppression": ("key_value", ["8001", "M1"]),
    }
    for name, (column, expected_values) in expected.items():
        main(["plan", name, *options, "--out", str(tmp_path / name)])
        assert (
            values(spark.read.parquet(str(tmp_path / name)), column) == expected_values
        )


def test_job_reads_loaded_exports(spark, options, tmp_path, capsys):
    patients = [
        *map(b.observation, ["M3", "M4", "M5"]),
        b.observation("M6", last_visit_date=""),
    ]
    exports = {
        "observations": (patients, OBSERVATION_EXPORT_NAMES),
        "conditions": ([b.condition("M5")], CONDITION_EXPORT_NAMES),
    }
    for table_name, (rows, column_mapping) in exports.items():
        export_path = str(tmp_path / f"{table_name}-export")
        b.table(spark, table_name, rows).withColumnsRenamed(
            column_mapping
        ).write.parquet(export_path)
        main(
            ["load", table_name, export_path, f"{tmp_path}/loaded/{table_name}.parquet"]
        )
    input_args = ["--data", f"{tmp_path}/loaded,{tmp_path}/data"]
    input_args += ["--conditions", f"{tmp_path}/loaded/conditions.parquet"]
    main(["remind", *options, *input_args, "--store", str(tmp_path / "store")])
    assert capsys.readouterr().out.splitlines() == [
        "3 rows loaded, 1 quarantined",
        "1 rows loaded, 0 marked",
        "2 patients handled in test mode",
    ]


@pytest.mark.parametrize(
    ("campaign", "due"),
    [
        (["--template", "early"], ["M2"]),
        (["--template", "early", "--lead-days", "1"], ["M1"]),
    ],
)
def test_plans_use_campaign_settings(spark, options, tmp_path, campaign, due):
    main(["plan", "due_cohort", *options, *campaign, "--out", str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "identifier") == due


def test_accepts_plan_specific_parameters(spark, options, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "plan",
            "reminder_calendar",
            *options,
            "--set",
            "horizon_days=1",
            "--out",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "identifier") == ["M1"]


def test_dry_run_does_not_modify_live_store(options, tmp_path):
    main(["plan", "reminder_run", *options, "--store", str(tmp_path / "store")])
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["reminder_run"]


def test_rejects_unknown_campaigns_and_parameters(options):
    with pytest.raises(SystemExit, match="it has ..min_misses"):
        main(["plan", "unreachable_patients", *options, "--set", "misses=1"])
    with pytest.raises(LookupError, match="no campaign"):
        main(["plan", "due_cohort", *options, "--template", "unknown"])


def test_lists_plans_with_descriptions(capsys):
    main(["plans"])
    assert "due_cohort: Today's cohort" in capsys.readouterr().out
