"""Test the models for holdout accuracy, data leakage and recovery of synthetic ground truth."""

from __future__ import annotations

import random
from bisect import bisect
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duecare.models import (
    attendance,
    delivery_failure,
    gestational_age,
    record_matching,
)
from duecare.operators.readings import visit_date
from duecare.plans import learning
from duecare.plans.defaults import EXTRACT_RUN, PREDICT_FROM
from duecare.plans.learning_sql import MEASURED_VISITS_SQL, SENDS_SQL
from duecare.plans.messaging_sql import REMINDER_ATTENDANCE_SQL
from duecare.sources.ledger import logged_on
from duecare.sources.tables import read_table, read_tables
from tests import builders as b
from tests.comparing import assert_same_rows, run_sql, values
from tests.shuffles import collect_shuffle_stats, capture_shuffle_stats

CUTOFF_DATE = date(2023, 12, 18)


@pytest.fixture
def largest_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def held_out(data_dir: str, query: str, date_col: str, columns: str = "*"):
    return run_sql(
        data_dir,
        f"SELECT {columns} FROM ({query}) WHERE {date_col} >= '{PREDICT_FROM}'",
    )


def assert_same_scores(left_df, right_df, score_col: str) -> None:
    """Assert that scores up to and including the cutoff date match, comparing in key order."""
    keys = [
        name
        for name in left_df.columns
        if name not in (score_col, "failed", "attended")
    ]
    left, right = (
        values(df.where(F.col("send_date") <= CUTOFF_DATE), *keys, score_col)
        for df in (left_df, right_df)
    )
    assert left and [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], abs=1e-6
    )


@pytest.mark.parametrize(
    ("plan", "examples", "day", "bounds"),
    [
        (learning.delivery_failure_model, SENDS_SQL, "send_date", (0, 1)),
        (learning.attendance_model, REMINDER_ATTENDANCE_SQL, "send_date", (0, 1)),
        (
            learning.gestational_age_imputation,
            MEASURED_VISITS_SQL,
            "visit_date",
            (1, 42),
        ),
    ],
    ids=["failure", "attendance", "age"],
)
def test_every_edge_case_example_gets_a_prediction(
    spark, awkward_dir, plan, examples, day, bounds
):
    scored = plan(spark, awkward_dir)
    *columns, score_col = scored.columns
    assert_same_rows(
        scored.drop(score_col), held_out(awkward_dir, examples, day, ", ".join(columns))
    )
    assert all(bounds[0] <= value <= bounds[1] for value in values(scored, score_col))


def test_delivery_failure_model_auc_and_calibration(spark, largest_dir):
    scored = learning.delivery_failure_model(spark, largest_dir)
    assert_same_rows(
        scored.drop("failure_probability"),
        held_out(largest_dir, SENDS_SQL, "send_date"),
    )
    pdf = scored.toArrow().to_pandas()
    assert pdf.failure_probability.between(0, 1).all()
    assert area_under_curve(pdf.failed, pdf.failure_probability) >= 0.75
    assert pdf.failure_probability.mean() == pytest.approx(pdf.failed.mean(), abs=0.04)


def test_failure_scores_ignore_same_day_and_future_statuses(spark, sample_dir):
    ledger = read_table(spark, sample_dir, "send_ledger")
    flipped_status = F.when(
        (logged_on() >= CUTOFF_DATE) & (F.col("status") == "sent"), "failed"
    )
    altered_ledger = ledger.withColumn("status", F.coalesce(flipped_status, "status"))
    scored = (
        delivery_failure.predict_delivery_failure(df, PREDICT_FROM)
        for df in (ledger, altered_ledger)
    )
    assert_same_scores(*scored, "failure_probability")


def test_attendance_model_auc_and_calibration(spark, largest_dir):
    scored = learning.attendance_model(spark, largest_dir)
    examples = held_out(
        largest_dir,
        REMINDER_ATTENDANCE_SQL,
        "send_date",
        "patient_id, send_date, attended",
    )
    assert_same_rows(scored.drop("attend_probability"), examples)
    pdf = scored.toArrow().to_pandas()
    assert pdf.attend_probability.between(0, 1).all()
    labeled = pdf[pdf.send_date <= date(2024, 1, 7)]
    assert area_under_curve(labeled.attended, labeled.attend_probability) >= 0.68
    assert labeled.attend_probability.mean() == pytest.approx(
        labeled.attended.mean(), abs=0.06
    )


def test_attendance_scores_ignore_future_visits_and_reminders(spark, sample_dir):
    ledger, observations = read_tables(spark, sample_dir, "send_ledger", "observations")
    tables_at_cutoff = ledger.where(logged_on() <= CUTOFF_DATE), observations.where(
        visit_date() <= CUTOFF_DATE
    )
    histories = (
        attendance.build_reminder_histories(*tables, EXTRACT_RUN)
        for tables in ((ledger, observations), tables_at_cutoff)
    )
    scored = (attendance.predict_attendance(df, PREDICT_FROM) for df in histories)
    assert_same_scores(*scored, "attend_probability")


def test_age_imputation_outperforms_mean_baseline(spark, largest_dir):
    imputed = learning.gestational_age_imputation(spark, largest_dir)
    expected = held_out(largest_dir, MEASURED_VISITS_SQL, "visit_date")
    assert_same_rows(imputed.drop("predicted_weeks"), expected)
    pdf = imputed.toArrow().to_pandas()
    measured = run_sql(largest_dir, MEASURED_VISITS_SQL).to_pandas()
    assert pdf.predicted_weeks.between(1, 42).all()
    training_mean = measured.recorded_weeks[measured.visit_date < PREDICT_FROM].mean()
    mae = (pdf.recorded_weeks - pdf.predicted_weeks).abs().mean()
    assert mae <= 0.25 * (pdf.recorded_weeks - training_mean).abs().mean()


def test_imputation_ignores_recorded_age(spark):
    def make_visit(patient: str, day: str, height: int, *readings: dict) -> list[dict]:
        all_readings = (b.amount("X4000-0", height), *readings)
        return [
            b.observation(patient, last_visit_date=day, **reading)
            for reading in all_readings
        ]

    rows = [
        row
        for cm in range(12, 40)
        for row in make_visit(f"M{cm}", "2023-06-01", cm, b.age(cm + 1))
    ]
    rows += make_visit("bare", "2024-01-02", 25)
    rows += make_visit("misleading", "2024-01-02", 25, b.age(9), b.lmp(b.DUE_LMP))
    imputed = gestational_age.impute_gestational_ages(
        b.table(spark, "observations", rows), PREDICT_FROM
    )
    without_age, with_wrong_age = values(imputed, "predicted_weeks")
    assert without_age == with_wrong_age == pytest.approx(26, abs=0.1)


def test_effect_estimate_adjusts_for_district_confounding(spark):
    """Town has higher delivery and attendance rates; the true effect is 10 percentage points."""
    rng = random.Random(11)
    reminder_date = date(2023, 11, 1)
    ledger, observations = [], []
    for i in range(12_000):
        district, delivery_rate, base_rate = [("Town", 0.85, 0.6), ("Hill", 0.3, 0.2)][
            i % 2
        ]
        delivered = rng.random() < delivery_rate
        status = "sent" if delivered else "failed"
        ledger.append(b.ledger_row(str(i), at=f"{reminder_date} 07:00", status=status))
        for offset in (
            (-10, 3) if rng.random() < base_rate + 0.1 * delivered else (-10,)
        ):
            day = str(reminder_date + timedelta(offset))
            observations.append(
                b.observation(
                    str(i), district=district, last_visit_date=day, **b.age(30)
                )
            )
    histories = attendance.build_reminder_histories(
        b.table(spark, "send_ledger", ledger),
        b.table(spark, "observations", observations),
        EXTRACT_RUN,
    )
    overall, by_stage = (
        attendance.estimate_delivery_effect(histories, b.TODAY)
        .orderBy("scope")
        .collect()
    )

    assert (overall.scope, by_stage.scope, overall.compared) == (
        "all",
        "trimester_2",
        12_000,
    )
    assert overall.unadjusted_effect > 0.28
    assert overall.effect_low < 0.1 < overall.effect_high
    assert overall.standard_error == pytest.approx(0.0105, abs=0.002)


def test_effect_estimate_equals_weighted_mean_over_strata(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "send_ledger", "observations")
    histories = attendance.build_reminder_histories(*tables, EXTRACT_RUN)
    strata = defaultdict(lambda: ([], []))
    for row in histories.where(F.col("send_date") <= date(2024, 1, 7)).collect():
        stratum = (
            (row.district or "").strip().upper(),
            bisect((28, 36), row.age) if row.age and row.age < 41 else None,
            bisect((2, 3, 5), row.visits),
            None if row.days_away is None else bisect((28, 56), row.days_away),
        )
        strata[stratum][row.delivered].append(row.attended)
    comparable_strata = [arms for arms in strata.values() if all(arms)]
    differences = [
        fmean(treated) - fmean(control) for control, treated in comparable_strata
    ]
    weights = [
        1 / (1 / len(control) + 1 / len(treated))
        for control, treated in comparable_strata
    ]

    overall = (
        attendance.estimate_delivery_effect(histories, b.TODAY)
        .where("scope = 'all'")
        .first()
    )
    assert overall.compared == sum(
        len(arm) for arms in comparable_strata for arm in arms
    )
    assert overall.adjusted_effect == pytest.approx(fmean(differences, weights))


def test_matching_links_misspelt_records_but_not_household_members(spark):
    # Synthetic records: patient ID, name, identifier, raw phone, LMP date, expected person ID.
    records = [
        ("typo-1", "Maria Testova", "A1", "0800111222", None, "typo-1"),
        ("typo-2", "Maira Testova", "B1", "+62-800111222", None, "typo-1"),
        ("order-1", "Zoé Sample", "A2", "800222333", None, "order-1"),
        ("order-2", " SAMPLE  zoe", "a2 ", "800999888", None, "order-1"),
        ("named", "Lena Fictive", "A4", "800444555", None, "named"),
        ("nameless", None, "A4", "62800444555", None, "named"),
        ("mother", "Rita Invented", "A5", "800555666", None, "mother"),
        ("daughter", "Dewi Invented", "A6", "800555666", None, "daughter"),
        ("namesake", "Maria Testova", "A7", "800777888", None, "namesake"),
        ("moved-1", "Nina Example", "0000000000", "-", "2022-03-01", "moved-1"),
        ("moved-2", "Nina Exmple", None, "", "2022-03-01", "moved-1"),
    ]
    rng = random.Random(3)
    for n in range(400):
        name = " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in "12")
        records.append(
            (f"o{n}", name, "0000000000", "0800000000000", b.days_ago(n // 2), f"o{n}")
        )
    rows = [
        b.observation(
            identifier,
            patient_id=patient_id,
            names=b.named(name),
            telecoms=b.phoned(phone),
            **b.lmp(lmp_date),
        )
        for patient_id, name, identifier, phone, lmp_date, _ in records
    ]
    observations = b.table(
        spark, "observations", [*rows, *rows[:3], b.observation(patient_id=None)]
    )
    pairs = record_matching.score_candidate_pairs(observations)

    persons = values(
        record_matching.resolve_persons(observations, pairs), "patient_id", "person_id"
    )
    assert persons == sorted((record[0], record[-1]) for record in records)

    # The weakest match relies only on a similar name and an LMP date unique to the pair.
    other_count = len(records) - 1
    odds = 0.1 / len(records) * (0.28 * other_count / 0.5) * (0.6 * other_count)
    moved_scores = values(pairs.where("patient_id LIKE 'moved%'"), "match_probability")
    assert moved_scores == [pytest.approx(odds / (1 + odds))]


def make_patient_record(
    patient_id: str,
    name: str | None,
    identifier: str,
    phone: str = "",
    lmp_date=None,
    **fields,
) -> dict:
    """Build a synthetic patient record with at most one value per matching attribute."""
    contact = {"names": b.named(name), "telecoms": b.phoned(phone)}
    return b.observation(
        identifier, patient_id=patient_id, **contact, **b.lmp(lmp_date), **fields
    )


def strangers(count: int) -> list[dict]:
    rng = random.Random(4)
    names = ("".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(count))
    return [make_patient_record(f"s{n}", name, f"S{n}") for n, name in enumerate(names)]


def test_blocking_finds_pairs_despite_more_complete_non_match_or_two_typos(spark):
    rows = [
        make_patient_record("A", "Lena Fictive", "X1"),
        make_patient_record("B", None, "X1", "800111222"),
        make_patient_record("C", "Rita Invented", "X1", "800333444", "2023-05-05"),
        make_patient_record(
            "typos-1", "Maria Testova", "Y1", "800555666", "2023-06-06"
        ),
        make_patient_record(
            "typos-2", "Mariq Testowa", "Y2", "800555666", "2023-06-06"
        ),
    ]
    pairs = record_matching.score_candidate_pairs(
        b.table(spark, "observations", rows + strangers(200))
    )
    scored = {
        frozenset(pair) for pair in values(pairs, "patient_id", "other_patient_id")
    }
    assert {frozenset("AB"), frozenset({"typos-1", "typos-2"})} <= scored


def test_large_block_is_connected_by_linear_number_of_pairs(spark):
    attributes = "Nina Example", "Z1", "800777888", "2023-07-07"
    rows = [
        make_patient_record(f"copy{n:03}", *attributes) for n in range(60)
    ] + strangers(3_000)
    observations = b.table(spark, "observations", rows)
    pairs = record_matching.score_candidate_pairs(observations)
    assert pairs.count() == 59
    persons = record_matching.resolve_persons(observations, pairs).where("records > 1")
    assert values(persons, "person_id") == ["copy000"] * 60


def test_unique_attributes_are_shuffled_only_as_hashes(spark, monkeypatch):
    duplicates = [
        make_patient_record(patient_id, "Nina Example", "Z1", "800777888")
        for patient_id in "AB"
    ]
    observations = b.table(spark, "observations", duplicates + strangers(1_000))
    shuffles = capture_shuffle_stats(monkeypatch, record_matching, "materialize")
    persons = record_matching.resolve_persons(
        observations, record_matching.score_candidate_pairs(observations)
    )

    assert values(persons.where("records > 1"), "person_id") == ["A", "A"]
    assert (
        max(count for columns, count in shuffles if {"fact", "record"} <= columns) < 100
    )
    assert [columns for columns, count in shuffles if count > 2_500] == [
        {"fact", "count"}
    ]


def test_scoring_shuffles_only_candidate_attributes(spark):
    # An attribute value shared by all these records must not generate candidate pairs.
    unrelated = [{**row, **b.lmp("2023-07-07")} for row in strangers(1_000)]
    duplicates = [
        make_patient_record("A", "Nina Example", "Z1", "800777888"),
        make_patient_record("B", "Nina Example", "Z1"),
    ]
    pairs = record_matching.score_candidate_pairs(
        b.table(spark, "observations", duplicates + unrelated)
    )

    assert (
        max(
            count
            for columns, count in collect_shuffle_stats(pairs)
            if "fact" in columns
        )
        < 100
    )
    assert values(pairs, "patient_id", "other_patient_id") == [("B", "A")]


def test_same_name_records_are_shuffled_per_name_not_per_variant(spark, monkeypatch):
    without_identifier = [{**row, "identifier": None} for row in strangers(300)]
    rows = [
        {**row, "source": server}
        for row in without_identifier
        for server in ("north", "south")
    ]
    shuffles = capture_shuffle_stats(monkeypatch, record_matching, "materialize")
    pairs = record_matching.score_candidate_pairs(b.table(spark, "observations", rows))
    shuffles += collect_shuffle_stats(pairs)

    # Expect one row per record, plus a few variants that collide with a name in the bitmap.
    max_shuffle_rows = max(
        count for columns, count in shuffles if columns & {"record", "block"}
    )
    assert max_shuffle_rows < len(rows) + 10
    odds = 0.1 / len(rows) * (0.7 * (len(rows) - 1) / 0.5)
    expected = [(True, True, None, pytest.approx(odds / (1 + odds)))] * 300
    match_cols = "similar_name", "same_name", "same_identifier", "match_probability"
    assert values(pairs, *match_cols) == expected


def test_variant_shared_by_two_names_counts_each_record_once(spark):
    rows = [
        make_patient_record(patient_id, "Nina Example", patient_id)
        for patient_id in "ABC"
    ]
    rows += [
        make_patient_record(patient_id, "Nina Exmple", patient_id)
        for patient_id in "CD"
    ]
    pairs = record_matching.score_candidate_pairs(
        b.table(spark, "observations", rows + strangers(96))
    )
    assert values(pairs, "patient_id", "other_patient_id") == [
        (patient_id, "C") for patient_id in "ABD"
    ]

    rows.append(make_patient_record("E", "Nina Exomple", "A"))
    pairs = record_matching.score_candidate_pairs(
        b.table(spark, "observations", rows + strangers(95))
    )
    # Three records besides A and E have the variant "exmple"; C has it via both names but counts once.
    odds = 0.1 / 100 * (0.28 * 99 / 3.5) * (0.6 * 99 / 0.01)
    fuzzy_matches = values(
        pairs.where("NOT same_name"), "similar_name", "match_probability"
    )
    assert fuzzy_matches == [(True, pytest.approx(odds / (1 + odds)))]


def test_same_patient_id_in_different_sources_resolves_to_distinct_persons(spark):
    rows = [
        make_patient_record("7", "Lena Fictive", "A1", source="north"),
        make_patient_record("7", "Rita Invented", "B1", source="south"),
        make_patient_record("7", "Dewi Sample", "C1", source=None),
    ]
    observations = b.table(spark, "observations", rows)
    persons = record_matching.resolve_persons(
        observations, record_matching.score_candidate_pairs(observations)
    )
    assert values(persons) == [
        (source, "7", source, "7", 1) for source in (None, "north", "south")
    ]


def test_matching_recall_and_precision_with_masked_identifiers(spark, largest_dir):
    """Use shared real identifiers as ground truth, and mask them in the matcher's input."""
    observations = read_table(spark, largest_dir, "observations")
    by_identifier = observations.where("identifier ILIKE 'M%'").groupBy(
        F.upper(F.trim("identifier"))
    )
    groups = values(by_identifier.agg(F.collect_set("patient_id").alias("ids")), "ids")
    true_pairs = {tuple(sorted(ids)) for ids in groups if len(ids) == 2}

    pairs = record_matching.score_candidate_pairs(
        observations.withColumn("identifier", F.lit(""))
    )
    likely_matches = values(
        pairs.where("match_probability >= 0.5"), "patient_id", "other_patient_id"
    )
    predicted_pairs = {tuple(sorted(pair)) for pair in likely_matches}
    assert len(true_pairs) > 100 and len(true_pairs & predicted_pairs) >= 0.7 * len(
        true_pairs
    )
    # Some duplicates were assigned a new identifier, so not every predicted pair can be confirmed.
    assert len(true_pairs & predicted_pairs) >= 0.35 * len(predicted_pairs)
