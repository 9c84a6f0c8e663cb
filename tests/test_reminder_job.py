"""Tests for the daily reminder job, using a fake gateway that records every request."""

from __future__ import annotations

import csv
import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from duecare.delivery.dispatch import AttemptLog, Pacing
from duecare.delivery.job import ReminderJob, RunStep
from duecare.delivery.outbox import build_outbox
from duecare.delivery.preview import export_preview
from duecare.delivery.senders import Request, rehearsal_sender
from duecare.operators.cohort import due_cohort, build_cohort_without_matches
from duecare.plans import delivery
from duecare.plans.defaults import EXTRACT_RUN, LIVE_EXTRACT_RUN
from duecare.sources.report import export_csv, export_sheet
from duecare.sources.tables import read_tables
from tests import builders as b
from tests.comparing import values

# Fake phone numbers whose last three digits set the response status; 999 raises ConnectionError.
TELECOMS = {
    "delivered": "1200",
    "undelivered": "2500",
    "first is enough": "3200;4500",
    "rescued": "5500;16200",
    "both fail": "7500;8500",
    "refused": "9422;10200",
    "broke off": "11999;12200",
    "unusable": "+6213200",
    None: "14200,15200",
}
DIALLED_NUMBERS = [1200, 2500, 3200, 5500, 16200, 7500, 8500, 9422, 11999, 12200, 14200]
EXPECTED_DIAL_COUNTS = Counter(f"62{number}" for number in DIALLED_NUMBERS)


class SimulatedCrash(Exception):
    """Raised to simulate the job process being killed."""


class FakeGateway:
    """Provides a sender that appends each dialled number to a file."""

    def __init__(self, log_dir: Path) -> None:
        self.file = log_dir / "dialled.txt"
        self.file.touch()

    @property
    def sender(self):
        path = str(self.file)

        def send(request):
            with open(path, "a") as file:
                file.write(json.loads(request.payload)["to_number"] + "\n")
            status = int(request.to_number[-3:])
            if status == 999:
                raise ConnectionError("made-up outage")
            return (
                (201, "ok")
                if status == 200
                else (400, json.dumps({"error": {"code": status}}))
            )

        return send

    def dialled(self) -> Counter:
        return Counter(self.file.read_text().split())


@pytest.fixture
def gateway(tmp_path) -> FakeGateway:
    return FakeGateway(tmp_path)


@pytest.fixture
def job(spark, tmp_path) -> ReminderJob:
    return ReminderJob(spark, str(tmp_path / "job"))


@pytest.fixture
def records(spark):
    rows = [
        b.observation(identifier, telecoms=b.phoned(telecom), names=b.named("O'Test"))
        for identifier, telecom in TELECOMS.items()
    ]
    return b.make_cohort_inputs(spark, rows)[:2]


def test_run_sends_with_fallback_and_records_once_per_day(job, records, gateway):
    result = job.run(*records, LIVE_EXTRACT_RUN, gateway.sender)

    assert result.handled == len(TELECOMS)
    assert values(job.ledger.read(), "identifier", "mobile_no", "status") == [
        (None, "14200 15200", "sent"),
        ("both fail", "7500 8500", "failed"),
        ("broke off", "11999 12200", "sent"),
        ("delivered", "1200", "sent"),
        ("first is enough", "3200 4500", "sent"),
        ("refused", "9422 10200", "failed"),
        ("rescued", "5500 16200", "sent"),
        ("undelivered", "2500", "failed"),
        ("unusable", "", "NA"),
    ]
    ledger_metadata = set(values(job.ledger.read(), "name", "template", "logged_at"))
    assert ledger_metadata == {("O'Test", "tpl-anc", datetime(2024, 1, 15, 8))}
    assert values(result.report_rows, "identifier", "mobile", "status_label") == [
        (None, "14200", "Success"),
        ("both fail", "8500", "Failed"),
        ("broke off", "12200", "Success"),
        ("delivered", "1200", "Success"),
        ("first is enough", "3200", "Success"),
        ("refused", "9422", "422"),
        ("rescued", "16200", "Success"),
        ("undelivered", "2500", "Failed"),
        ("unusable", "", "Not Executed"),
    ]

    assert job.run(*records, LIVE_EXTRACT_RUN, gateway.sender).handled == 0
    assert job.ledger.read().count() == job.report.read().count() == len(TELECOMS)
    assert gateway.dialled() == EXPECTED_DIAL_COUNTS


def test_run_counts_rows_without_rereading_report(spark, job, gateway, monkeypatch):
    duplicate = b.observation("M1", telecoms=b.phoned("1200"))
    null_row = b.observation(
        None, patient_id=None, names=b.named(None), telecoms=b.phoned(None)
    )
    empty_id_row = b.observation("", telecoms=b.phoned("2200"))
    records = b.make_cohort_inputs(
        spark, [duplicate, duplicate, null_row, empty_id_row]
    )[:2]

    monkeypatch.setattr(
        type(records[0]), "count", lambda _: pytest.fail("rows were read back")
    )
    run_settings = EXTRACT_RUN, LIVE_EXTRACT_RUN, LIVE_EXTRACT_RUN
    results = [job.run(*records, settings, gateway.sender) for settings in run_settings]

    assert [result.handled for result in results] == [3, 3, 0]
    reported_ids = [values(result.report_rows, "identifier") for result in results]
    assert reported_ids == [[None, "", "M1"], [None, "", "M1"], []]
    assert [run.has_started() for run in job.todays_runs(LIVE_EXTRACT_RUN)] == [
        True,
        False,
    ]


def test_run_resumes_without_duplicates_after_crash_at_each_step(job, records, gateway):
    for crash_step in list(RunStep)[:-1]:

        def interrupt(step: RunStep, crash_step: RunStep = crash_step) -> None:
            if step is crash_step:
                raise SimulatedCrash

        with pytest.raises(SimulatedCrash):
            job.run(*records, LIVE_EXTRACT_RUN, gateway.sender, interrupt)

    retry_settings = replace(
        LIVE_EXTRACT_RUN, run_at=LIVE_EXTRACT_RUN.run_at + timedelta(hours=2)
    )
    assert job.run(*records, retry_settings, gateway.sender).handled == len(TELECOMS)
    assert job.ledger.read().count() == job.report.read().count() == len(TELECOMS)
    assert gateway.dialled() == EXPECTED_DIAL_COUNTS


def test_unfinished_run_from_previous_day_is_logged_but_not_sent(
    job, records, gateway, caplog
):
    def interrupt(_step: RunStep) -> None:
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        job.run(*records, LIVE_EXTRACT_RUN, gateway.sender, interrupt)
    assert "unfinished" not in caplog.text

    tomorrow = replace(
        LIVE_EXTRACT_RUN, run_at=LIVE_EXTRACT_RUN.run_at + timedelta(days=1)
    )
    assert job.run(*records, tomorrow, gateway.sender).handled == 0
    assert "a run of 2024-01-15 is unfinished" in caplog.text and not gateway.dialled()


def test_later_runs_handle_new_patients_and_other_templates(spark, job, gateway):
    existing_row, new_row = (
        b.observation(name, telecoms=b.phoned(f"{name}200")) for name in "12"
    )
    job.run(
        *b.make_cohort_inputs(spark, [existing_row])[:2],
        LIVE_EXTRACT_RUN,
        gateway.sender,
    )

    records = b.make_cohort_inputs(spark, [existing_row, new_row])[:2]
    second_result = job.run(*records, LIVE_EXTRACT_RUN, gateway.sender)
    assert values(second_result.outcomes, "identifier") == ["2"]
    other_settings = replace(LIVE_EXTRACT_RUN, template_id="other/*{template}")
    assert job.run(*records, other_settings, gateway.sender).handled == 2
    assert gateway.dialled() == {"621200": 2, "622200": 2}


def make_initial_requests(spark, numbers: list[str]):
    rows = [
        (number, 1, number, json.dumps({"to_number": number})) for number in numbers
    ]
    schema = "message_key string, attempt int, to_number string, payload string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    ("pacing", "sends_per_task"),
    [(Pacing(concurrency=4), [5, 6, 6, 6]), (Pacing(5, 2), [1, 2, 5, 5, 5, 5])],
)
def test_sends_are_distributed_within_per_task_limit(
    spark, tmp_path, pacing, sends_per_task
):
    numbers = [f"62{n}200" for n in range(23)]
    log = AttemptLog(spark, str(tmp_path / "attempts"), pacing)
    log.send_first(make_initial_requests(spark, numbers), rehearsal_sender)
    rows_per_file = spark.read.parquet(log.path).groupBy("_metadata.file_name").count()
    assert values(rows_per_file, "count") == sends_per_task
    assert values(log.read(), "message_key") == sorted(numbers)


def test_responses_from_completed_tasks_persist_after_job_failure(
    spark, tmp_path, gateway
):
    numbers = [f"62{n}200" for n in range(24)]
    requests = make_initial_requests(spark, numbers)
    log = AttemptLog(
        spark, str(tmp_path / "attempts"), Pacing(1, concurrency=len(numbers))
    )
    # Fail the last task, which starts only after other tasks have completed.
    failing_key = numbers[-1]

    def failing_sender(request):
        return (
            ("not a status", "") if request.message_key == failing_key else (200, "ok")
        )

    with pytest.raises(Exception, match="not a status"):
        log.send_first(requests, failing_sender)
    stored_keys = set(values(log.read(), "message_key"))
    assert stored_keys and failing_key not in stored_keys

    log.send_first(requests, gateway.sender)
    assert not stored_keys & set(gateway.dialled())
    assert set(values(log.read(), "message_key")) == set(numbers)


@pytest.mark.parametrize(
    ("test_number", "expected"),
    [("800", ("5500", "200", "Success")), ("", ("16200", "500", "Failed"))],
)
def test_dry_run_only_writes_testing_report_rows(
    job, records, gateway, test_number, expected
):
    settings = replace(EXTRACT_RUN, test_number=test_number)
    first, second = (job.run(*records, settings, gateway.sender) for _ in range(2))

    actual = values(
        first.report_rows, "identifier", "mobile", "status", "status_label", "mode"
    )
    assert ("rescued", *expected, "Testing") in actual
    assert ("unusable", "", "Not Executed", "Not Executed", "Testing") in actual
    assert values(second.report_rows) == values(first.report_rows)
    assert job.report.read().count() == 2 * len(TELECOMS)
    assert job.ledger.read().isEmpty() and not gateway.dialled()


def test_each_run_reads_latest_shared_ledger(spark, tmp_path, gateway):
    patients = [b.observation(f"M{n}", telecoms=b.phoned(f"{n}200")) for n in (1, 2, 3)]
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "store")

    def run_job(observations: list[dict], *already_handled_ids: str) -> list[str]:
        ledger = map(b.ledger_row, already_handled_ids)
        b.write_tables(data_dir, observations=observations, send_ledger=ledger)
        result = delivery.reminder_run(
            spark, str(data_dir), sender=gateway.sender, out_dir=out_dir
        )
        return values(result, "identifier")

    b.write_tables(data_dir, observations=patients[:2])
    assert delivery.reminder_dry_run(spark, str(data_dir), out_dir=out_dir).count() == 2
    assert [path.name for path in Path(out_dir).iterdir()] == ["report_sheet.parquet"]
    assert run_job(patients[:2], "M1") == ["M2"]
    assert run_job(patients, "M1", "M3") == []
    assert gateway.dialled() == {"622200": 1}


def test_report_row_numbers_continue_from_shared_sheet(spark, tmp_path):
    rows = [
        b.observation(name, telecoms=b.phoned(str(name))) for name in ("b", None, "B")
    ]
    data_dir = b.write_tables(
        tmp_path / "data", observations=rows, report_sheet=[{"row_no": 7}]
    )
    for _ in range(2):
        delivery.reminder_dry_run(spark, data_dir, out_dir=str(tmp_path / "store"))
    (report,) = read_tables(spark, f"{tmp_path}/store,{data_dir}", "report_sheet")
    identifiers = [None, "B", "b", None, "B", "b", None]
    assert values(report, "row_no", "identifier") == list(
        enumerate(identifiers, start=7)
    )


def test_existing_store_imports_all_historical_rows(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "store")
    historical_row = b.ledger_row("old", at="2023-12-01")
    b.write_tables(
        data_dir, observations=[b.observation("M1")], report_sheet=[{"row_no": 5}]
    )
    delivery.reminder_run(spark, str(data_dir), out_dir=out_dir)
    for copies in (1, 2, 2):
        edited_rows = [{"row_no": 5, "identifier": f"edit {copies}"}]
        b.write_tables(
            data_dir, send_ledger=[historical_row] * copies, report_sheet=edited_rows
        )
        ledger = delivery.ledger_append(spark, str(data_dir), out_dir=out_dir)
        assert values(ledger, "identifier") == ["M1", *["old"] * copies]
        ReminderJob(spark, out_dir, str(data_dir)).take_over_report()
    sheet = delivery.report_sheet_export(spark, str(data_dir), out_dir=out_dir)
    assert values(sheet, "row_no", "identifier") == [(5, "edit 2"), (6, "M1")]
    assert values(ReminderJob(spark, out_dir).whole_report(), "row_no") == [5, 6]


def test_live_run_requires_sender(job, records):
    with pytest.raises(ValueError, match="sender"):
        job.run(*records, LIVE_EXTRACT_RUN)


def test_historical_rows_are_preserved(spark, tmp_path, awkward_dir):
    job = ReminderJob(spark, str(tmp_path), awkward_dir)
    ledger, sheet = read_tables(spark, awkward_dir, "send_ledger", "report_sheet")
    job.take_over_ledger()
    job.take_over_report()
    records = read_tables(spark, awkward_dir, "observations", "conditions")
    result = job.run_selection(
        lambda month_ledger: build_cohort_without_matches(
            *records, month_ledger, LIVE_EXTRACT_RUN
        ),
        LIVE_EXTRACT_RUN,
        rehearsal_sender,
    )
    job.take_over_ledger()
    job.take_over_report()

    assert (
        result.handled
        == build_cohort_without_matches(*records, ledger, LIVE_EXTRACT_RUN).count()
        > 0
    )
    for table, history in ((job.ledger, ledger), (job.report, sheet)):
        appended = Counter(values(table.read_appended()))
        assert appended.total() == result.handled
        assert Counter(values(table.read())) == Counter(values(history)) + appended


def test_message_keys_are_unique_per_row_template_and_day(spark, records):
    cohort = due_cohort(*records, b.table(spark, "send_ledger"), EXTRACT_RUN)
    tomorrow = replace(EXTRACT_RUN, run_at=EXTRACT_RUN.run_at + timedelta(days=1))
    runs = [
        EXTRACT_RUN,
        LIVE_EXTRACT_RUN,
        tomorrow,
        replace(EXTRACT_RUN, template_id="other"),
    ]
    keys = [
        values(build_outbox(cohort.union(cohort), run), "message_key") for run in runs
    ]
    assert keys[0] == keys[1]
    assert len({key for run_keys in keys for key in run_keys}) == 3 * len(TELECOMS)


def test_rehearsal_sender_accepts_numbers_of_any_length():
    statuses = [
        rehearsal_sender(Request("k", 1, "19" * 3000 + f"{n:02}", ""))[0]
        for n in range(19)
    ]
    assert [n for n in range(19) if statuses[n] == 500] == [0, 1, 3, 5, 11]
    assert Counter(statuses) == {200: 13, 500: 5, 422: 1} and statuses[12] == 422


def test_preview_is_written_as_unescaped_text(spark, tmp_path):
    row = b.observation(None, names=b.named("Zoé|\nTest"), district="", patient_id="p")
    cohort = due_cohort(*b.make_cohort_inputs(spark, [row]), EXTRACT_RUN)
    preview = export_preview(cohort, str(tmp_path / "preview"))

    expected = (
        "https://north.example.org/fhir|p|None|Zoé|\nTest|8001||NORTH_VALE"
        "|2023-10-24|12|1|2024-01-15|2024-01-16"
    )
    written = "".join(
        part.read_text("utf-8") for part in tmp_path.glob("preview/part-*")
    )
    assert (preview.rows, values(preview.lines), written) == (
        1,
        [expected],
        expected + "\n",
    )


def test_repeated_preview_exports_append_batches_by_run_date(spark, tmp_path):
    data_dir = b.write_tables(tmp_path / "data", observations=[b.observation()])
    tomorrow = replace(EXTRACT_RUN, run_at=EXTRACT_RUN.run_at + timedelta(days=1))
    for settings in (EXTRACT_RUN, EXTRACT_RUN, tomorrow):
        delivery.cohort_preview_export(spark, data_dir, settings, str(tmp_path / "out"))
    batch_counts = Counter(path.parent.name for path in tmp_path.glob("out/*/batch=*"))
    assert batch_counts == {"run_date=2024-01-15": 2, "run_date=2024-01-16": 1}


def test_sheet_export_is_sorted_across_files_and_preserves_cells(spark, tmp_path):
    cells = [
        "007",
        " a ",
        "a,b",
        '"',
        '""',
        'a\\"',
        "\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "é😀",
    ]
    cells += ["", None]
    rows = [
        {"row_no": -n, "name": cell, "mode": cell} for n, cell in enumerate(cells * 3)
    ]
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    export_sheet(b.table(spark, "report_sheet", rows[:1]), str(tmp_path))
    exported = export_sheet(
        b.table(no_aqe_session, "report_sheet", rows), str(tmp_path)
    )

    expected = sorted(
        (row["row_no"], row["name"] or "", row["mode"] or "") for row in rows
    )
    assert values(exported, "row_no", "name", "mode") == expected
    files = sorted(tmp_path.glob("batch=1/part-*"))
    readers = (csv.DictReader(file.open(newline="", encoding="utf8")) for file in files)
    csv_rows = [row for reader in readers for row in reader]
    assert len(files) > 1
    assert [
        (int(row["row_no"]), row["name"], row["mode"]) for row in csv_rows
    ] == expected


def test_report_exports_as_standard_csv(spark, tmp_path):
    cells = {"row_no": 1, "name": ' Ann "A", Test ', "status": "no answer\nwill retry"}
    export_csv(b.table(spark, "report_sheet", [cells]), str(tmp_path / "csv"))
    rows = [
        row
        for part in tmp_path.glob("csv/part-*")
        for row in csv.DictReader(part.open(newline=""))
    ]
    assert [(row["name"], row["status"]) for row in rows] == [
        (cells["name"], cells["status"])
    ]
