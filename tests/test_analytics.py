"""Boundary tests for reports and audits, using synthetic inputs and hand-computed results."""

from __future__ import annotations

from datetime import date

from duecare.analytics import audits, contacts, deliveries, pregnancies, visits
from duecare.delivery.outcomes import resolve_message_outcomes
from duecare.plans.defaults import EXTRACT_RUN
from duecare.sources.gateway_log import parse_log_entries
from tests import builders as b
from tests.comparing import values


def test_new_pregnancy_episode_starts_after_gap_over_90_days(spark):
    lmp_dates = ["2023-01-01", "2023-04-01", "2023-04-01", "2023-07-01"]
    rows = [b.observation(**b.lmp(day)) for day in lmp_dates]
    end_condition = b.condition(
        "M1", telecoms=None, last_updated=b.utc("2023-07-01 23:00")
    )
    result_df = pregnancies.build_pregnancy_episodes(
        *b.make_cohort_inputs(spark, [*rows, rows[0], rows[0]], [end_condition])[:2]
    )
    assert values(result_df, "episode", "lmp", "readings", "ended_on") == [
        (1, date(2023, 4, 1), 3, date(2023, 7, 1)),
        (2, date(2023, 7, 1), 1, None),
    ]


def test_coverage_counts_distinct_visits_of_completed_pregnancies(spark):
    visit_dates = [
        "2023-03-26",
        "2023-05-01",
        "2023-5-1",
        "2023-06-01",
        "2023-07-01",
        "2023-12-01",
    ]
    rows = [
        b.observation(identifier, last_visit_date=day, **b.lmp("2023-01-01"))
        for identifier in ("M1", "0000000000")
        for day in visit_dates
    ]
    observations, conditions, _ = b.make_cohort_inputs(
        spark, [*rows, b.observation("still pregnant")]
    )
    episodes = pregnancies.build_pregnancy_episodes(observations, conditions)
    coverage = pregnancies.compute_care_coverage(episodes, observations, b.TODAY)
    assert values(coverage) == [("HILL", 1, 0, 0, 1, 1, 1, 0, 4.0)]


def test_coverage_includes_pregnancies_without_visits_or_predating_records(spark):
    rows = [
        b.observation(
            "seen only afterwards", last_visit_date="2023-12-01", **b.lmp("2023-01-01")
        ),
        b.observation(
            "began too early", last_visit_date="2023-01-05", **b.lmp("2022-08-01")
        ),
    ]
    observations, conditions, _ = b.make_cohort_inputs(spark, rows)
    episodes = pregnancies.build_pregnancy_episodes(observations, conditions)
    coverage = pregnancies.compute_care_coverage(episodes, observations, b.TODAY)
    count_columns = (
        "pregnancies",
        "without_visit",
        "early_unobservable",
        "early_observable",
    )
    assert values(coverage, "district", *count_columns, "mean_visits") == [
        ("HILL", 2, 1, 1, 1, 0.5)
    ]


def test_attendance_is_pending_until_seven_day_window_closes(spark):
    reminded_days_ago = {
        "came": 20,
        "too late": 20,
        "same day": 20,
        "just over": 8,
        "still open": 7,
    }
    visited_days_ago = {"came": 13, "too late": 12, "same day": 20}
    ledger = [
        b.ledger_row(identifier, at=b.days_ago(days))
        for identifier, days in reminded_days_ago.items()
    ]
    observations = [
        b.observation(identifier, last_visit_date=b.days_ago(days))
        for identifier, days in visited_days_ago.items()
    ]
    result_df = visits.compute_reminder_attendance(
        b.table(spark, "send_ledger", ledger),
        b.table(spark, "observations", observations),
        EXTRACT_RUN,
    )
    assert dict(values(result_df, "patient_id", "attended")) == {
        "p-came": True,
        "p-too late": False,
        "p-same day": False,
        "p-just over": False,
        "p-still open": None,
    }


def test_condition_blocks_sends_for_287_days_from_its_timestamp(spark):
    send_times = [
        "2023-03-01 06:59:59",
        "2023-03-01 07:00",
        "2023-12-12 23:59",
        "2023-12-13 00:00",
    ]
    conditions = [
        b.condition("M1", condition_id=n, last_updated=b.utc("2023-03-01"))
        for n in (9, 4)
    ]
    _, conditions, ledger = b.make_cohort_inputs(
        spark, [], conditions, [b.ledger_row("M1", at=time) for time in send_times]
    )
    result_df = audits.find_sends_to_excluded_patients(ledger, conditions, EXTRACT_RUN)
    assert values(result_df, "condition_id", "days_since") == [(4, 0), (4, 286)]


def test_null_name_matches_only_explicit_null_parameter(spark):
    def get_logged_flags(contact_extra: object) -> list[tuple]:
        body = b.compact({"data": [{"contact_extra": contact_extra}]})
        entries = parse_log_entries(b.table(spark, "gateway_log", [b.response(body)]))
        return values(audits.with_logged_flag(patients, entries))

    patients = spark.createDataFrame([(None,), ("",)], "name string")
    assert get_logged_flags({"customer_name": None}) == [(None, True), ("", False)]
    assert get_logged_flags({"full_name": None}) == [(None, False), ("", False)]


def test_fallback_sets_outcome_only_if_first_attempt_is_undelivered_or_missing(spark):
    responses = [
        ("lost", 2, 200, 1),
        ("refused", 1, 422, 1),
        ("refused", 2, 200, 2),
        ("resent", 1, 500, 1),
        ("resent", 2, 500, 2),
        ("resent", 1, 200, 3),
    ]
    rows = [
        {
            "message_key": key,
            "attempt": attempt,
            "to_number": "628001",
            "http_status": status,
            "detail": b.compact({"error": {"code": status}}),
            "replied_at": b.utc(f"2024-01-15 00:0{minute}"),
        }
        for key, attempt, status, minute in responses
    ]
    outcomes = resolve_message_outcomes(b.table(spark, "send_attempts", rows))
    assert values(
        outcomes, "message_key", "first_status", "final_attempt", "status_label"
    ) == [
        ("lost", None, 2, "Success"),
        ("refused", 422, 1, "422"),
        ("resent", 200, 1, "Success"),
    ]


def test_daily_trend_fills_date_gaps_and_uses_seven_day_rolling_window(spark):
    rows = [b.ledger_row("M1", at="2024-01-01")] * 2
    rows.append(b.ledger_row("M1", at="2024-01-09", status="failed"))
    trend = deliveries.compute_daily_trend(b.table(spark, "send_ledger", rows))
    daily_metrics = [
        row[1:] for row in values(trend, "local_date", "handled", "sent_rate_7d")
    ]
    assert daily_metrics == [(1, 1.0), *[(0, 1.0)] * 6, (0, None), (1, 0.0)]


def test_suggests_corrections_only_for_fully_recoverable_phone_numbers(spark):
    raw_numbers = [
        "+62-800-111-222",
        "0800 333 444",
        "0800 444555",
        "８００５５５６６６",
    ]
    raw_numbers += ["0800777888", "62800000111;620800888999", "0811111222-0822333444"]
    raw_numbers += ["800123456", "62800123456", "0800000000000", "none", "12345"]
    rows = [
        b.observation(number, telecoms=b.phoned(number, number))
        for number in raw_numbers
    ]
    result_df = contacts.find_recoverable_numbers(b.table(spark, "observations", rows))
    assert values(result_df, "suggested_number", "problem") == [
        ("62800111222", "rejected"),
        ("62800333444", "rejected"),
        ("62800444555", "fragment_dialled"),
        ("62800555666", "rejected"),
        ("62800777888", "leading_zero"),
        ("62800888999", "leading_zero"),
        ("62811111222", "rejected"),
        ("62822333444", "rejected"),
    ]
