"""Test the prebuilt jobs on small synthetic inputs against hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from duecare.plans import cohort, ingest, messaging, records, streams
from tests import builders as b
from tests.comparing import values

STORED_AT = b.utc("2024-01-15 00:30")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on input tables and returns selected columns, sorted."""

    def run_plan(plan, columns: str = "", **tables: list[dict]) -> list:
        return values(plan(spark, b.write_tables(tmp_path, **tables)), *columns.split())

    return run_plan


def make_patient_observation(
    identifier: str | None, phone: str | None = None, **fields: object
) -> dict:
    return b.observation(
        identifier, telecoms=b.phoned(phone or f"of {identifier}"), **fields
    )


def entry(
    broadcast_no: int, send_at: str = "2024-01-15T06:30", template="tpl-anc", **extra
) -> dict:
    ids = {"id": f"b{broadcast_no}", "message_template": {"id": template}}
    return {**ids, "send_at": send_at, "contact_extra": extra}


def make_page_response(*entries: dict, http_status: int = 200) -> dict:
    return b.response(b.compact({"data": entries}), http_status)


def reply(
    key: str,
    attempt: int,
    status: int | None,
    replied_at="2024-01-14 23:30",
    to="628001",
) -> dict:
    row = {
        "message_key": key,
        "attempt": attempt,
        "to_number": to,
        "replied_at": b.utc(replied_at),
    }
    return row | {
        "http_status": status,
        "detail": b.compact({"error": {"code": status}}),
    }


def sheet(columns: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(columns.split(), row), row_no=n) for n, row in enumerate(rows, start=1)
    ]


def test_visit_maxima_are_computed_per_column(run):
    rows = [
        make_patient_observation("M1", **b.age(30)),
        make_patient_observation("M1", **b.age(42)),
        make_patient_observation("M1"),
    ]
    rows.append(make_patient_observation("M2", **b.age("unreadable")))
    columns = "identifier last_mens_date gestational_age trimester"
    actual = run(cohort.visit_estimate_maxima, columns, observations=rows)
    assert actual == [("M1", b.DUE_LMP, 42, 2), ("M2", "", None, -1)]


def test_lmp_dates_are_ranked_lexicographically(run):
    rows = [
        make_patient_observation(
            "M1", last_visit_date="2024-01-10", **b.lmp("2023-9-5")
        ),
        make_patient_observation(
            "M1", last_visit_date="2024-01-11", **b.lmp("2023-10-24")
        ),
        make_patient_observation("M1", last_visit_date="2024-01-12", **b.age(39)),
    ]
    actual = run(cohort.latest_lmp_per_patient, observations=rows)
    assert actual == [("M1", "2023-9-5", 19, 1, "p-M1", "2024-01-10")]


def test_funnel_counts_dropped_patients_at_each_step(run):
    rows = [
        make_patient_observation("visit too old", last_visit_date="2024-01-08"),
        make_patient_observation("inactive", active="false"),
        make_patient_observation("past term", **b.age(41)),
        make_patient_observation("not today", **b.lmp("2023-10-25")),
        make_patient_observation("excluded"),
        make_patient_observation(None),
        make_patient_observation(None),
    ]
    tables = {"observations": rows, "conditions": [b.condition("excluded")]}
    actual = run(cohort.cohort_funnel, "step patients dropped", **tables)
    assert actual == [(1, 6, 0), (2, 5, 1), (3, 4, 1), (4, 3, 1), (5, 2, 1), (6, 1, 1)]


def test_exclusion_audit_reports_each_match_type(run):
    rows = [make_patient_observation(f"M{n}", str(n)) for n in range(1, 6)]
    conditions = [
        b.condition("M1", "1"),
        b.condition("other", "2"),
        *[b.condition(None, "3")] * 2,
    ]
    ledger = [b.ledger_row("M4", status="failed"), b.ledger_row(None, "5")]
    ledger.append(b.ledger_row("M3", at="2024-01-14 23:59"))
    tables = {"observations": rows, "conditions": conditions, "send_ledger": ledger}
    assert run(cohort.exclusion_audit, **tables) == [
        ("M1", "1", 1, 0, 0, False, False, 0),
        ("M2", "2", 0, 1, 0, False, False, 0),
        ("M3", "3", 0, 0, 2, False, False, 2),
        ("M4", "4", 0, 0, 0, True, False, 0),
        ("M5", "5", 0, 0, 0, False, True, 0),
    ]


def test_reminder_calendar_switches_cadence_at_next_gestational_age_band(run):
    rows = [
        make_patient_observation("dated", **b.lmp("2023-05-23")),
        make_patient_observation("aged", **b.age(39)),
    ]
    actual = run(
        cohort.reminder_calendar,
        "due_rule send_date gestational_age",
        observations=rows,
    )
    assert actual == [
        ("cadence", date(2024, 1, 15), 34),
        ("cadence", date(2024, 1, 29), 36),
        ("cadence", date(2024, 2, 5), 37),
        ("weekday", date(2024, 1, 16), 39),
        ("weekday", date(2024, 1, 23), 40),
    ]


def test_caseload_groups_by_normalized_city(run):
    rows = [
        make_patient_observation("M1"),
        make_patient_observation("M2"),
        make_patient_observation("M3", city="north vale", **b.age(29)),
    ]
    rows.append(make_patient_observation("M4", **b.age(38)))
    actual = run(
        cohort.district_caseload, observations=rows, send_ledger=[b.ledger_row("M2")]
    )
    assert actual == [("North vale", "Hill", 4, 2, 1, 1, 3, 2, 20.5)]


def test_patient_is_overdue_one_day_after_visit_interval(run):
    days_since_visit = {
        "on time": 28,
        "overdue": 29,
        "excluded": 40,
        "weighed since": 40,
        None: 40,
    }
    rows = [
        make_patient_observation(identifier, last_visit_date=b.days_ago(days))
        for identifier, days in days_since_visit.items()
    ]
    rows.append(make_patient_observation("weighed since", **b.amount("X3000-0", 60)))
    tables = {"observations": rows, "conditions": [b.condition(None, "of excluded")]}
    assert run(cohort.overdue_patients, "identifier days_overdue", **tables) == [
        ("overdue", 1)
    ]


def test_fractional_age_is_rejected_only_in_components(run):
    fractional_age = b.component("11885-1", valueQuantity={"value": 12.5})
    local_lmp = b.component("8665-2", system="local", valueDateTime="soon")
    row = b.observation(
        last_visit_date="", components=[local_lmp, fractional_age], **b.age(12.5)
    )
    rows = [row, row, b.observation(last_visit_date=None, **b.lmp("2023-02-30"))]
    actual = run(
        ingest.observation_rejects, "problem position raw_value", observations=rows
    )
    assert actual == [
        ("age", 2, "12.5"),
        ("lmp", 0, "2023-02-30"),
        ("visit_date", 0, ""),
    ]


def test_code_profile_marks_other_code_systems_as_unused_for_dating(run):
    local_rows = [
        b.observation("M1", code_system="local", **b.age(weeks))
        for weeks in (8, 30.5, "x")
    ]
    rows = [*local_rows, local_rows[0], b.observation("M2")]
    columns = "code readings patients with_date with_amount min_amount max_amount used_for_dating"
    assert run(records.observation_code_profile, columns, observations=rows) == [
        ("11885-1", 3, 1, 0, 2, 8, 30.5, False),
        ("8665-2", 1, 1, 1, 0, None, None, True),
    ]


def test_dating_disagreement_requires_difference_over_two_weeks(run):
    ages = {"just within": 14, "just beyond": 14.5, "too low": 9}
    rows = [
        *map(b.observation, ages),
        *(b.observation(identifier, **b.age(ages[identifier])) for identifier in ages),
    ]
    actual = run(
        records.dating_disagreement,
        "patient_id lmp_weeks difference",
        observations=rows,
    )
    assert actual == [("p-just beyond", 12, 2.5), ("p-too low", 12, -3)]


def test_visit_gaps_ignore_duplicate_future_and_invalid_dates(run):
    visit_dates = [
        "2023-01-01",
        "2023-1-1",
        "2023-01-29",
        "2023-02-27",
        "2024-01-16",
        "never",
    ]
    rows = [
        *(b.observation("M1", last_visit_date=day) for day in visit_dates),
        b.observation("M2"),
    ]
    actual = run(
        records.visit_gaps, "visits longest_gap median_gap long_gaps", observations=rows
    )
    assert actual == [(1, None, None, 0), (3, 29, 28.5, 1)]


def test_contact_directory_lists_every_name_and_phone_combination(run):
    row = b.observation(names=b.named("A", "B"), telecoms=b.phoned(" 081|622 ", "+62"))
    columns = "name mobile mobile2 to_number mobile_no observation_count"
    assert run(records.contact_directory, columns, observations=[row, row]) == [
        (name, *numbers, 1)
        for name in "AB"
        for numbers in [("", "", None, ""), ("081", "622", "62081", "081 622")]
    ]


def test_phone_number_formats_normalize_to_one_subscriber(run):
    phones = {
        "M1": "0800123",
        "M2": "5;620800123",
        "": "0800123",
        None: "5",
        "M3": "0",
        "M4": "62",
    }
    rows = [
        make_patient_observation(identifier, phone)
        for identifier, phone in phones.items()
    ]
    assert run(records.shared_numbers, observations=rows) == [
        ("800123", 3, 2, "", STORED_AT)
    ]


def test_contact_quality_uses_latest_version_of_each_record(run):
    rows = [
        make_patient_observation("M1", "8001"),
        make_patient_observation("M1", "lost"),
        make_patient_observation("", "8002", names=[]),
    ]
    rows += [b.observation("M3", telecoms=None), make_patient_observation("M4", "1 2")]
    columns = "patients no_identifier no_name no_telecom usable unusable usable_rate"
    actual = run(records.source_contact_quality, columns, observations=rows)
    assert actual == [(4, 1, 1, 1, 2, 1, 0.5)]


def test_identifiers_collide_across_sources_ignoring_case_and_padding(run):
    rows = [
        b.observation("m1 ", patient_id="7"),
        b.observation("M1", patient_id="7", source=None),
    ]
    rows += [
        rows[0],
        *(
            b.observation("M2", patient_id=patient_id)
            for patient_id in ("8", "8", None)
        ),
    ]
    assert run(records.identifier_collisions, observations=rows) == [
        ("M1", 2, 1, 2, 2, STORED_AT)
    ]


def test_ledger_deduplication_treats_none_string_as_null(run):
    rows = [
        b.ledger_row(identifier, "1 2 3", patient_id=identifier)
        for identifier in ("None", None, "")
    ]
    actual = run(
        ingest.ledger_ingest, "identifier mobile mobile2 copies", send_ledger=rows
    )
    assert actual == [(None, "1", "2 3", 2), ("", "1", "2 3", 1)]


def test_report_helper_columns_are_derived_from_raw_cell_text(run):
    cells = [
        ("2024-13-45 x", "200", "-07"),
        ("2024-1-5", "200 ", "1.0"),
        (None, "500", ""),
    ]
    rows = sheet("reported_at status gestational_age", *cells)
    columns = "row_no report_date report_month status_label gestational_age"
    assert run(ingest.report_import, columns, report_sheet=rows) == [
        (1, "2024-13-45", "2024-13-01", "Success", -7),
        (2, "", "", "200 ", None),
        (3, "", "", "Failed", None),
    ]


def test_gateway_entries_are_filtered_by_date_without_timezone_conversion(run):
    entries = [
        entry(1, "2024-01-14T23:30:00Z", name="today in Jakarta only"),
        entry(2, "2024-01-15T23:30:00Z", name="A", count=1),
        entry(3, template="other", name="B"),
        entry(4),
    ]
    log = [make_page_response(*entries), make_page_response(*entries, http_status=503)]
    actual = run(
        ingest.gateway_day_parameters,
        "position param_name param_value",
        gateway_log=log,
    )
    assert actual == [(2, "count", "1"), (2, "name", "A"), (4, None, None)]


def test_control_totals_include_duplicates_and_blank_rows(run):
    assert run(
        messaging.run_totals,
        observations=[make_patient_observation("M1", "1")],
        conditions=[b.condition(None, "1")] * 2,
        gateway_log=[
            make_page_response(entry(1), entry(2, "2020-01-01")),
            make_page_response(entry(1)),
            b.response("<html>"),
        ],
        report_sheet=sheet("mode", *[(None,)] * 3, ("Testing",)),
    ) == [(2, 3, 4)]


def test_fallback_rates_are_grouped_by_local_date(run):
    statuses = {"a": [200], "b": [500, 200], "c": [500, 500], "d": [422, 200]}
    rows = [
        reply(key, n, code)
        for key in statuses
        for n, code in enumerate(statuses[key], 1)
    ]
    actual = run(messaging.fallback_effectiveness, send_attempts=rows)
    assert actual == [(b.TODAY, 4, 1, 2, 1, 2, 1, 0.5, 0.5)]


def test_reply_is_attributed_within_sixty_seconds_inclusive(run):
    replies = [reply("a", 1, 500), reply("a", 2, 200, "2024-01-14 23:31", "622")]
    replies += [reply("b", 1, 200, to="6203"), reply("c", 1, 200, to="624")]
    ledger = [
        *[b.ledger_row("at the limit", "8001 628001", "2024-01-15 06:31")] * 2,
        b.ledger_row("unnamed", "2 8001", "2024-01-15 06:31", patient_id=None),
        b.ledger_row("at once", "03", "2024-01-15 06:30", status="failed"),
        b.ledger_row("too early", "4", "2024-01-15 06:29:59.999999"),
        b.ledger_row("too late", "4", "2024-01-15 06:31:00.000001"),
    ]
    columns = "message_key candidates patient_id verdict"
    assert run(
        messaging.reply_attribution, columns, send_attempts=replies, send_ledger=ledger
    ) == [
        ("a", 2, "p-at the limit", "agrees"),
        ("b", 1, "p-at once", "differs"),
        ("c", 0, None, "unrecorded"),
    ]


def test_duplicate_sends_require_distinct_delivered_rows_on_same_day(run):
    rows = [b.ledger_row("M1", "1"), b.ledger_row("M2", "1", "2024-01-15 23:59")]
    rows += [*[b.ledger_row("M3", "3")] * 2, b.ledger_row("M3", "3", status="failed")]
    rows += [b.ledger_row("None", ""), b.ledger_row("None", "", "2024-01-15 07:00")]
    actual = run(
        messaging.duplicate_sends,
        "key_kind key_value messages patients",
        send_ledger=rows,
    )
    assert actual == [("mobile", "1", 2, 2)]


def test_undelivered_messages_are_counted_only_since_last_delivery(run):
    histories = {
        "M1": "failed sent NA failed failed",
        "M2": "failed failed failed sent NA",
    }
    rows = [
        b.ledger_row(identifier, str(day), f"2024-01-0{day}", status=status)
        for identifier, history in histories.items()
        for day, status in enumerate(history.split(), start=1)
    ]
    timestamps = (datetime(2024, 1, day) for day in (3, 5, 2))
    assert run(messaging.unreachable_patients, send_ledger=rows) == [
        ("p-M1", 3, 1, *timestamps, "5")
    ]


def test_rollup_subtotals_count_distinct_patients_and_differ_from_null_groups(run):
    cells = [("A", "p1", "200"), (None, "p1", "500"), (None, "", "200")]
    rows = sheet("city patient_id status mode", *cells, ("A", "p2", "200", "Testing"))
    columns = "depth city messages patients reached"
    assert run(messaging.report_area_rollup, columns, report_sheet=rows) == [
        (0, None, 3, 1, 1),
        *(
            (depth, *group)
            for depth in (1, 2, 3)
            for group in [(None, 2, 1, 0), ("A", 1, 1, 1)]
        ),
    ]


def test_missed_run_days_classifies_each_calendar_day(run):
    trigger_times = [
        (1, "2024-01-10 23:30"),
        (1, "2024-01-10 23:30"),
        (2, "2024-01-12 16:59"),
    ]
    triggers = [{"trigger_id": n, "published_at": b.utc(ts)} for n, ts in trigger_times]
    ledger = [b.ledger_row("M1", at=f"2024-01-{day}") for day in (11, 11, 14)]
    ledger.append(b.ledger_row("M1", at="2024-01-13", template="other"))
    assert run(
        messaging.missed_run_days, run_triggers=triggers, send_ledger=ledger
    ) == [
        (date(2024, 1, 11), 1, 2, 1, "ran"),
        (date(2024, 1, 12), 1, 1, 0, "no_output"),
        (date(2024, 1, 13), 0, 0, 0, "missed"),
        (date(2024, 1, 14), 0, 0, 1, "untriggered"),
    ]


def test_ledger_gateway_reconciliation_matches_on_name(run):
    ledger = [
        b.ledger_row(name, name=name)
        for name in ("same", "same", "twice", "own", "None")
    ]
    names = ("same", "twice", "twice", "OWN")
    log = [
        make_page_response(
            *(entry(n, customer_name=name) for n, name in enumerate(names))
        )
        for _ in range(2)
    ]
    tables = {"send_ledger": ledger, "gateway_log": log}
    assert run(
        messaging.ledger_gateway_reconciliation, "name gateway_sent verdict", **tables
    ) == [
        ("OWN", 1, "gateway_only"),
        ("own", 0, "ledger_only"),
        ("twice", 2, "count_differs"),
    ]


def test_ledger_report_reconciliation_compares_row_counts_and_outcomes(run):
    cells = [
        ("p-same", "200", None),
        ("p-edited", "500", None),
        ("p-lost", "200", "Testing"),
    ]
    rows = sheet(
        "reported_at patient_id status mode", *((str(b.TODAY), *row) for row in cells)
    )
    ledger = [b.ledger_row(identifier) for identifier in ("same", "edited", "lost")]
    assert run(
        messaging.ledger_report_reconciliation, send_ledger=ledger, report_sheet=rows
    ) == [
        ("2024-01-15", "p-edited", 1, 1, 1, 0),
        ("2024-01-15", "p-lost", 1, 0, 1, 0),
    ]


def test_exclusion_lasts_286_days_after_latest_condition(run):
    rows = [
        b.condition("M1", ""),
        b.condition(None, "", last_updated=b.utc("2024-01-02 23:59")),
    ]
    rows.append(b.condition("no telecom", telecoms=[]))
    actual = run(
        streams.stream_exclusion_register, "key_value excluded_through", conditions=rows
    )
    assert actual == [("", date(2024, 10, 14)), ("M1", date(2024, 10, 13))]


def test_broadcasts_are_deduplicated_across_overlapping_responses(run):
    log = [
        make_page_response(entry(1), entry(2)),
        make_page_response(entry(2), entry(3, template=None), entry(4, "15/1/24")),
    ]
    actual = run(streams.stream_gateway_daily_counts, gateway_log=log)
    assert actual == [("2024-01-15", None, 1), ("2024-01-15", "tpl-anc", 2)]


def test_outage_requires_five_replies_and_failure_rate_above_half(run):
    rows = [
        reply(str(code), 1, code, "2024-01-15 00:09") for code in (200, 399, 400, None)
    ]
    rows += [rows[0], reply("next window", 1, 500, "2024-01-15 00:10")]
    columns = "window_end replies failures outage"
    assert run(streams.stream_gateway_failure_windows, columns, send_attempts=rows) == [
        (b.utc("2024-01-15 00:10"), 4, 2, False),
        (b.utc("2024-01-15 00:20"), 5, 3, True),
        (b.utc("2024-01-15 00:30"), 5, 3, True),
        (b.utc("2024-01-15 00:40"), 1, 1, False),
    ]


def test_delivered_reminder_matches_visits_one_to_seven_days_later(run):
    ledger = [
        b.ledger_row("M1", at="2024-01-01"),
        b.ledger_row("M2", at="2024-01-01", status="NA"),
    ]
    visit_dates = ["2024-01-01", "2024-01-02", "2024-1-2", "2024-01-08", "2024-01-09"]
    rows = [
        b.observation(identifier, last_visit_date=day)
        for identifier in ("M1", "M2")
        for day in visit_dates
    ]
    tables = {"send_ledger": ledger, "observations": rows}
    actual = run(streams.stream_reminder_visits, "identifier days_after", **tables)
    assert actual == [("M1", 1), ("M1", 7)]
