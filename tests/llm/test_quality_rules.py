"""Test the quality rules and robust covariance estimates, using synthetic texts and points."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from duecare.llm import robust_covariance
from duecare.llm.corpus import read_corpus_table
from duecare.llm.quality_rules import BASE_COUNTS_SQL, evaluate_quality
from duecare.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, values
from tests.llm import texts as t


def assert_counts_match_sql(quality_df, docs) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        assert_same_rows(
            quality_df.drop("kept", "distance"),
            pa.table(connection.sql(BASE_COUNTS_SQL)),
        )


def test_counts_match_sql_for_edge_case_repetitive_and_long_texts(spark):
    rng, fragments = random.Random(1), [
        *"ab A#|é😀\n\n\t\x0b\xa0\x1c",
        "a b ",
        "a b c\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [
        *t.EDGE_CASE_TEXTS,
        "a a a a",
        "x y",
        "z x y",
        "z",
        t.generate_sentence("long", 200_000),
    ]
    texts += [t.generate_sentence(n, n) for n in (49, 50)] + [
        "a " * 30 + t.generate_sentence(n, n) for n in (29, 30)
    ]
    docs = t.documents(spark, enumerate(texts))
    quality_df = evaluate_quality(t.with_colliding_columns(docs))
    assert_counts_match_sql(quality_df, docs)
    outcomes = set(values(quality_df, "base_failed", "kept", "distance"))
    assert outcomes == {(True, False, None), (False, True, None)}


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    labels = read_corpus_table(spark, sample_dir, "labels")
    quality_df = quality_verdicts(spark, sample_dir)
    assert_counts_match_sql(quality_df, docs)
    outcomes = values(
        quality_df.filter("NOT base_failed").join(labels, "doc_id"), "quality", "kept"
    )
    assert (
        np.mean([kept for is_high_quality, kept in outcomes if is_high_quality]) > 0.98
    )
    assert (
        np.mean([kept for is_high_quality, kept in outcomes if not is_high_quality])
        < 0.1
    )


def test_quality_is_evaluated_per_language_and_source(spark):
    groups = [
        ("en", "blog", str.lower, 40, True),
        ("en", "blog", str.upper, 15, False),
        ("en", "telegrams", str.upper, 25, True),
        ("en", "telegrams", str.lower, 5, False),
        (None, None, str.upper, 25, True),
        ("en", "too small to judge by", str.upper, 3, False),
        ("en", "also small", str.lower, 19, True),
    ]
    rows, expected = [], []
    for lang, source, convert_case, count, kept in groups:
        for n in range(len(rows), len(rows) + count):
            rows.append((n, convert_case(t.generate_sentence(n, 100)), lang, source))
            expected.append((n, kept))
    quality_df = evaluate_quality(
        t.documents(spark, [*rows, rows[0], (None, *rows[0][1:])]), min_group=20
    )
    assert values(quality_df, "doc_id", "kept") == [(None, True), (0, True), *expected]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_estimates_are_robust_to_correlation_outliers(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(robust_covariance, "_MAX_BROADCAST_GROUPS", broadcast_limit)
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 8_000)
    outliers = rng.normal([6, -6], 0.1, (2_000, 2))
    groups = {"clean": inliers, "spoilt": np.vstack([inliers, outliers])}
    table = pa.Table.from_pylist(
        [{"group": name, "x": x} for name in groups for x in groups[name]]
    )
    points = spark.createDataFrame(table)

    estimates = robust_covariance.fit_estimates(points, floors=[0.01, 0.01])
    for row in estimates.collect():
        whitening = np.reshape(row.whitening, (2, 2))
        assert (row.n, row.centre) == (
            len(groups[row.group]),
            pytest.approx([5, -5], abs=0.05),
        )
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, abs=0.12
        )
    flagged_df = robust_covariance.with_distances(points, estimates, 2).filter(
        "distance > 22"
    )
    assert 1_995 <= flagged_df.count() <= 2_005


def test_chi_squared_quantiles_match_reference_values():
    cases = {(0.5, 1): 0.455, (0.975, 2): 7.378, (0.999, 7): 24.322}
    for (probability, dof), expected in cases.items():
        assert (
            round(robust_covariance.chi_squared_quantile(probability, dof), 3)
            == expected
        )
