"""Test cohort selection rules on hand-computed cases. The default run date is Monday 2024-01-15."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import combinations_with_replacement, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duecare.analytics import blind_spots
from duecare.operators import cohort, estimates, replay, staging
from duecare.plans.cohort import due_cohort, sent_identifiers_today
from duecare.plans.defaults import EXTRACT_RUN
from duecare.sources.campaigns import get_campaign_settings
from duecare.sources.tables import read_cohort_inputs, read_table
from tests import builders as b
from tests.comparing import values

STRICT_RUN = replace(EXTRACT_RUN, strict=True)


def on_day(run_date: date):
    return replace(EXTRACT_RUN, run_at=b.utc(f"{run_date} 01:00"))


def make_age_component(weeks) -> dict:
    return b.components(b.component("11888-5", valueQuantity={"value": weeks}))


def test_derives_schedule_from_lmp_date(spark):
    expected = {
        "2023-10-24": (12, 1, 84, "cadence"),
        "2023-10-17": (13, 1, 91, None),
        "2023-07-11": (27, 1, 189, None),
        "2023-07-04": (28, 2, 196, "cadence"),
        "2023-06-27": (29, 2, 203, None),
        "2023-06-20": (30, 2, 210, "cadence"),
        "2023-05-09": (36, 3, 252, "cadence"),
        "2023-05-02": (37, 3, 259, "cadence"),
        "2023-04-11": (40, 3, 280, "cadence"),
        "2024-01-30": (-2, 1, -14, None),
    }
    excluded_dates = ["2024-01-16", "2023-04-04", "2023-04-03"]
    rows = [b.observation(day, **b.lmp(day)) for day in [*expected, *excluded_dates]]
    stages = staging.get_pregnancy_stages(
        b.table(spark, "observations", rows), EXTRACT_RUN
    )
    schedule = staging.with_schedule(stages, F.lit(b.TODAY), F.lit(1))
    actual = values(
        schedule, "identifier", "gestational_age", "trimester", "day_diff", "due_rule"
    )
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize(
    ("day", "lead_days", "due"),
    [
        (14, 1, ["first", "future"]),
        (15, 1, ["second"]),
        (16, 1, ["third"]),
        (14, 7, []),
    ],
)
def test_falls_back_to_trimester_weekday_without_past_lmp_date(
    spark, day, lead_days, due
):
    ages = {"first": 10, "second": 30, "third": 37}
    rows = [b.observation(name, **b.age(weeks)) for name, weeks in ages.items()]
    rows.append(b.observation("future", **b.lmp("2024-01-30")))
    settings = replace(on_day(date(2024, 1, day)), lead_days=lead_days)
    result_df = staging.get_due_patients(b.table(spark, "observations", rows), settings)
    assert values(result_df, "identifier") == due


def test_estimates_gestational_age_only_from_eligible_observations(spark):
    codings = [{"system": "x", "code": "x"}, {"system": b.LOINC, "code": "8665-2"}]
    second_coding = b.compact({"code": {"coding": codings}, "valueDateTime": b.DUE_LMP})
    lmp_component = b.component("8665-2", valueDateTime=b.DUE_LMP)
    cases = {
        "over the weekend": ({**b.age(27), "last_visit_date": "2024-01-13"}, [28]),
        "top-level fraction": (b.age(27.5), [28]),
        "component fraction": (make_age_component(27.5), [None]),
        "quoted whole number": (make_age_component("30.0"), [30]),
        "both layouts": ({"components": [lmp_component]}, [12, 12]),
        "period date with a time": (b.lmp("2023-10-24T08:00:00+07:00"), []),
        "period as an object": (b.lmp({"start": b.DUE_LMP}), []),
        "visit just too old": ({"last_visit_date": "2024-01-08"}, []),
        "visit just in time": ({"last_visit_date": "2024-1-9"}, [12]),
        "unknown flag, top level": ({"active": None}, []),
        "unknown flag, component": (
            {**b.components(lmp_component), "active": None},
            [12],
        ),
        "flag in other case": ({"active": "True"}, []),
        "no names": ({"names": []}, []),
        "no telecoms": ({"telecoms": None}, []),
        "every contact": (
            {"names": b.named("A", None), "telecoms": b.phoned(1, 2, 2)},
            [12] * 6,
        ),
        "second coding": (b.components(second_coding), []),
    }
    rows = [b.observation(name, **fields) for name, (fields, _) in cases.items()]
    result_df = estimates.get_gestational_estimates(
        b.table(spark, "observations", rows), EXTRACT_RUN
    )
    expected = [(name, weeks) for name, (_, ages) in cases.items() for weeks in ages]
    assert Counter(values(result_df, "identifier", "gestational_age")) == Counter(
        expected
    )


def test_staging_deduplicates_before_filtering(spark):
    rows = [
        b.observation("delivered", **b.age(30)),
        b.observation("delivered", **b.age(42)),
        b.observation(None, **b.age(20), telecoms=b.phoned("1")),
        b.observation(None, **b.age(21), telecoms=b.phoned("2")),
        b.observation("tied", **b.age(12), telecoms=b.phoned("1")),
        b.observation("tied", telecoms=b.phoned(None, "4", "3")),
    ]
    stages = staging.get_pregnancy_stages(
        b.table(spark, "observations", rows), EXTRACT_RUN
    )
    actual = values(
        stages, "identifier", "gestational_age", "last_mens_date", "telecom"
    )
    assert actual == [(None, 21, "", "2"), ("tied", 12, b.DUE_LMP, "3")]


def test_staging_from_first_contact_matches_ranking_all_contacts(spark, awkward_dir):
    observations = read_table(spark, awkward_dir, "observations")
    all_estimates = estimates.get_gestational_estimates(observations, EXTRACT_RUN)
    expected_df = staging.staged(staging.select_highest_estimates(all_estimates))
    stages = staging.get_pregnancy_stages(observations, EXTRACT_RUN)
    assert values(stages) == values(expected_df, *stages.columns)

    reranked_df = staging.select_latest_period_dates(
        staging.aggregate_visit_maxima(expected_df)
    )
    assert values(reranked_df) == values(stages, *reranked_df.columns)


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"last_visit_date": "15/01/2024"}, "unreadable visit date '15/01/2024'"),
        (b.lmp("2023-10-24T08:00"), "unreadable period date"),
        (b.age("9 wk"), "unreadable age '9 wk'"),
        (make_age_component(27.5), "unreadable age '27.5'"),
    ],
)
def test_strict_mode_raises_on_malformed_values_skipped_by_default(
    spark, fields, message
):
    inputs = b.make_cohort_inputs(
        spark, [b.observation("M1"), b.observation("M2", **fields)]
    )
    assert values(cohort.due_cohort(*inputs, EXTRACT_RUN), "identifier") == ["M1"]
    with pytest.raises(PySparkException, match=message):
        cohort.due_cohort(*inputs, STRICT_RUN).count()


def test_strict_mode_accepts_missing_values_and_other_codes(spark):
    accepted_cases = [
        {"last_visit_date": None},
        b.lmp(None),
        b.lmp({}),
        b.age(None),
        b.amount("x", "?"),
    ]
    rows = [
        b.observation("M1"),
        *(b.observation("M2", **fields) for fields in accepted_cases),
    ]
    assert values(
        cohort.due_cohort(*b.make_cohort_inputs(spark, rows), STRICT_RUN), "identifier"
    ) == ["M1"]


def test_applies_condition_and_ledger_exclusions(spark):
    next_day_locally = b.utc("2023-04-03 23:00")
    cases = {
        "own condition": (lambda key: [b.condition(key)], 0),
        "condition on the phone": (lambda key: [b.condition("other", key)], 0),
        "condition without telecoms": (lambda key: [b.condition(key, telecoms=[])], 1),
        "two unlinked conditions": (lambda key: [b.condition(None, key)] * 2, 2),
        "own and unlinked": (lambda key: [b.condition(key), b.condition(None, key)], 1),
        "too old in UTC": (
            lambda key: [b.condition(key, last_updated=next_day_locally)],
            1,
        ),
        "just in force": (
            lambda key: [b.condition(key, last_updated=b.utc("2023-04-04"))],
            0,
        ),
        "failed today": (lambda key: [b.ledger_row(key, status="failed")], 0),
        "phone handled today": (lambda key: [b.ledger_row(None, key, status="NA")], 0),
        "late this evening": (
            lambda key: [b.ledger_row(key, at="2024-01-15 23:30")],
            0,
        ),
        "yesterday": (lambda key: [b.ledger_row(key, at="2024-01-14 23:59")], 1),
        "other template": (lambda key: [b.ledger_row(key, template="other")], 1),
        "one of two numbers": (lambda key: [b.ledger_row("other", f"{key} 2")], 1),
    }
    records = [row for key, (make_rows, _) in cases.items() for row in make_rows(key)]
    inputs = b.make_cohort_inputs(
        spark,
        [b.observation(key, telecoms=b.phoned(key)) for key in cases],
        [row for row in records if "condition_id" in row],
        [row for row in records if "logged_at" in row],
    )
    expected = Counter({key: row_count for key, (_, row_count) in cases.items()})
    assert (
        Counter(values(cohort.due_cohort(*inputs, EXTRACT_RUN), "identifier"))
        == expected
    )
    unmatched_ids = values(
        cohort.build_cohort_without_matches(*inputs, EXTRACT_RUN), "identifier"
    )
    assert unmatched_ids == sorted(key for key in +expected if "unlinked" not in key)


def test_two_lookups_match_join_on_either_key(spark):
    """Cover all combinations of up to three conditions with matching, non-matching or null keys."""
    key_pairs = list(product(["own", "other", None], repeat=2))
    tables = [
        rows
        for size in range(4)
        for rows in combinations_with_replacement(key_pairs, size)
    ]
    patients, conditions, expected = [], [], Counter()
    for case_id, rows in enumerate(tables):
        patient_key = f"own{case_id}"
        patients.append(b.observation(patient_key, telecoms=b.phoned(patient_key)))
        condition_keys = [
            [prefix and f"{prefix}{case_id}" for prefix in row] for row in rows
        ]
        conditions += [b.condition(*row) for row in condition_keys]
        joined_rows = [row for row in condition_keys if patient_key in row] or [
            [None, None]
        ]
        expected[patient_key] = sum(identifier is None for identifier, _ in joined_rows)
    result_df = cohort.due_cohort(
        *b.make_cohort_inputs(spark, patients, conditions), EXTRACT_RUN
    )
    assert Counter(values(result_df, "identifier")) == expected


def test_missing_ledger_is_treated_as_empty(spark, tmp_path: Path):
    for name, rows in {"observations": [b.observation("M1")], "conditions": []}.items():
        pq.write_table(b.make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    assert values(due_cohort(spark, str(tmp_path)), "identifier") == ["M1"]
    assert values(sent_identifiers_today(spark, str(tmp_path))) == []


def test_batched_campaigns_match_individual_runs(spark, awkward_dir):
    inputs = read_cohort_inputs(spark, awkward_dir)
    campaigns = read_table(spark, awkward_dir, "campaigns")
    batched_rows = values(
        cohort.build_campaign_cohorts(*inputs, campaigns, EXTRACT_RUN)
    )
    for template in values(campaigns, "template_id"):
        expected_df = cohort.due_cohort(
            *inputs, get_campaign_settings(campaigns, template, EXTRACT_RUN.run_at)
        )
        assert [row[2:] for row in batched_rows if row[0] == template] == values(
            expected_df
        )


def test_replayed_days_match_individual_runs(spark, awkward_dir):
    observations, conditions, ledger = read_cohort_inputs(spark, awkward_dir)
    evening_run = replace(
        EXTRACT_RUN, run_at=b.utc("2024-01-14 23:30"), lookback_weeks=3
    )
    runs = [
        replace(evening_run, run_at=evening_run.run_at - timedelta(n))
        for n in (0, 1, 14)
    ]
    run_dates = [run.today for run in runs]
    replayed_rows = values(
        replay.replay_cohorts(observations, conditions, ledger, run_dates, evening_run)
    )
    assert {row[0] for row in replayed_rows} == set(run_dates)
    for run in runs:
        as_of_filter = F.col("last_updated") <= F.lit(run.run_at)
        expected_df = cohort.due_cohort(
            observations.filter(as_of_filter),
            conditions.filter(as_of_filter),
            ledger,
            run,
        )
        assert [row[1:] for row in replayed_rows if row[0] == run.today] == values(
            expected_df
        )


def test_finds_patients_dropped_by_dedup_on_placeholder_identifier(spark):
    rows = [
        b.observation("0000000000", patient_id="winner", **b.age(39)),
        b.observation("0000000000", patient_id="hidden"),
        b.observation("0000000000", patient_id="not due", **b.lmp("2023-10-25")),
        b.observation("0000000000", patient_id="excluded", telecoms=b.phoned("7")),
        b.observation("M1", patient_id="alone"),
    ]
    inputs = b.make_cohort_inputs(spark, rows, [b.condition("0000000000", "7")])
    dropped_df = blind_spots.find_records_dropped_by_dedup(*inputs, EXTRACT_RUN)
    assert values(dropped_df, "patient_id", "cause") == [("hidden", "no_identifier")]


def test_only_late_arriving_visits_count_as_missed(spark):
    yesterday = b.days_ago(1)
    after_run = b.utc("2024-01-15 02:00")
    rows = [
        b.observation("late", last_visit_date=yesterday, last_updated=after_run),
        b.observation("in time", last_visit_date=yesterday),
        b.observation("seen after the run", last_updated=after_run),
    ]
    inputs = b.make_cohort_inputs(spark, rows)
    missed_df = blind_spots.find_patients_missed_by_late_records(
        *inputs, [b.TODAY], EXTRACT_RUN
    )
    assert values(missed_df, "run_date", "identifier") == [(b.TODAY, "late")]


def test_record_reminded_under_another_identifier_is_not_reported_as_dropped(spark):
    rows = [
        b.observation("0000000000", patient_id="winner", **b.age(39)),
        b.observation("0000000000", patient_id="passed over"),
        b.observation("0000000000", patient_id="has both"),
        b.observation("M1", patient_id="has both"),
    ]
    inputs = b.make_cohort_inputs(spark, rows)
    assert values(cohort.due_cohort(*inputs, EXTRACT_RUN), "patient_id") == ["has both"]
    dropped_df = blind_spots.find_records_dropped_by_dedup(*inputs, EXTRACT_RUN)
    assert values(dropped_df, "patient_id") == ["passed over"]


def test_correction_after_run_is_not_counted_as_late_arrival(spark):
    on_time_fields = {
        "last_visit_date": "2024-01-12",
        "last_updated": b.utc("2024-01-12 05:00"),
    }
    original_row = b.observation("corrected", **b.lmp("2023-10-20"), **on_time_fields)
    late_fields = {"last_updated": b.utc("2024-01-15 03:00")}
    late_row = b.observation("slow", **on_time_fields) | late_fields
    inputs = b.make_cohort_inputs(
        spark, [original_row, original_row | b.lmp(b.DUE_LMP) | late_fields, late_row]
    )
    missed_df = blind_spots.find_patients_missed_by_late_records(
        *inputs, [b.TODAY], EXTRACT_RUN
    )
    assert values(missed_df, "identifier") == ["slow"]
