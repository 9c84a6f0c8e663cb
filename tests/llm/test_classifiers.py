"""Tests for the toxicity and quality models on held-out rows. The small corpora are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duecare.llm import queries
from duecare.llm.corpus import is_held_out, read_corpus_table
from duecare.llm.factorization_machine import FactorizationMachine, SparseRows
from duecare.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    with_statistics,
)
from duecare.llm.toxicity import fit_toxicity_model
from tests.comparing import values
from tests.llm import texts as t

SCORERS = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}


def toxicity_of(docs, labels):
    return fit_toxicity_model(docs, labels).with_scores(docs)


def quality_of(docs, labels):
    docs_with_stats = with_statistics(docs)
    score = fit_quality_model(docs_with_stats, labels).score(F.col("statistics"))
    return docs_with_stats.withColumn("score", score)


@pytest.mark.parametrize(("label", "threshold"), [("toxic", 0.5), ("quality", 0.3)])
def test_accuracy_on_held_out_documents(spark, data_root, label, threshold):
    data_dir = str(data_root / "sf0.1")
    rows = SCORERS[label](spark, data_dir).collect()
    true_labels = dict(
        values(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", label)
    )
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    results = [
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    for class_id in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_id
                    for actual, predicted in results
                    if actual == class_id
                ]
            )
            > 0.88
        )


@pytest.mark.parametrize("label", SCORERS)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, data_root, tmp_path, label
):
    data_dir = str(data_root / "sf0.001")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = (SCORERS[label](spark, path) for path in (data_dir, str(tmp_path)))
    before, after = (dict(values(scored, "doc_id", "score")) for scored in results)
    assert after == pytest.approx(before, abs=1e-6)


def test_factorization_machine_learns_interactions_that_linear_model_cannot(spark):
    # Each word is equally common in toxic and non-toxic texts; only the interaction is predictive.
    pairs = {"useless martians": 1, "useless printers": 0}
    pairs |= {"welcome martians": 0, "welcome printers": 1}
    rng = random.Random(8)
    fillers = t.generate_words("filler", 30)
    rows = []
    for n, pair in enumerate([*pairs] * 250):
        rows.append((n, " ".join([*rng.sample(fillers, 3), pair]), pairs[pair]))
    docs = t.documents(spark, [row[:2] for row in rows])
    labels = t.labels(spark, [(n, label) for n, _, label in rows[:800]])

    def compute_accuracy(rank: int) -> float:
        scored = fit_toxicity_model(docs, labels, rank=rank).with_scores(docs)
        scores = dict(values(scored, "doc_id", "score"))
        return np.mean([(scores[n] >= 0.5) == label for n, _, label in rows[800:]])

    assert compute_accuracy(rank=8) > 0.97 and compute_accuracy(rank=0) < 0.7


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=4), rng.normal(size=(2, 4)))
    x, vectors = rng.uniform(size=4), model.factors.T
    row = SparseRows(np.zeros(4, int), np.arange(4), x, 1)
    interactions = sum(
        x[i] * x[j] * vectors[i] @ vectors[j] for i, j in combinations(range(4), 2)
    )
    (baseline,) = model.predict(row)
    assert baseline == pytest.approx(
        1 / (1 + np.exp(-0.3 - model.weights @ x - interactions))
    )

    _, entry_gradients = model.gradients(row, np.ones(1))
    model.factors[1, 2] += 1e-6
    numerical_gradient = np.log(baseline / model.predict(row)[0]) / 1e-6
    assert numerical_gradient == pytest.approx(entry_gradients[2, 2], rel=1e-3)


def test_detects_toxicity_at_end_of_long_text_and_limits_training_sample(spark):
    rng = random.Random(9)
    vocabulary = t.generate_words("common", 300)

    def make_text(n_words: int, toxic: bool) -> str:
        return (
            " ".join(rng.choices(vocabulary, k=n_words)) + toxic * " NITWIT,blockhead!"
        )

    rows = [(n, make_text(80, n % 5 == 0)) for n in range(600)]
    docs = t.documents(
        spark, [*rows, (-1, make_text(300_000, True)), (-2, make_text(300_000, False))]
    )
    labels = t.labels(spark, [(n, int(n % 5 == 0)) for n in range(600)])
    clean_docs = fit_toxicity_model(docs, labels, max_rows=200).clean_documents(docs)
    assert values(clean_docs, "doc_id") == [-2, *(n for n in range(600) if n % 5)]
    for single_doc_limit in ({"max_rows": 1}, {"max_terms": 200}):
        assert (
            len(fit_toxicity_model(docs, labels, **single_doc_limit).space.terms) == 0
        )


@pytest.mark.parametrize("scored", [toxicity_of, quality_of])
@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1)], [(0, 0), (0, 1), (3, 0), (None, 1), (4, None), (5, 7)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, scored, labels):
    rows = [
        *enumerate(t.EDGE_CASE_TEXTS),
        (3, "one"),
        (None, t.generate_sentence("long", 200_000)),
    ]
    docs = t.with_colliding_columns(
        t.documents(spark, rows).union(t.make_invalid_utf8_df(spark))
    )
    actual = scored(docs.withColumn("score", F.lit("stale")), t.labels(spark, labels))
    scores = values(actual, "doc_id", "score")
    assert len(scores) == len(rows) + 1 and all(0 <= score <= 1 for _, score in scores)
    t.assert_colliding_columns_preserved(actual)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(2).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(scales, 20_000, 1.5, seed=0)(
        pa.array(points.tolist())
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / (1.5 * scales)) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    rows = [(n, t.generate_sentence(n, 20 + n) + " |" * (n % 7)) for n in range(90)]
    docs_with_stats = with_statistics(t.documents(spark, rows, partitions=5))
    targets = [int(n % 7 < 3) for n in range(90)]
    model = fit_quality_model(
        docs_with_stats, t.labels(spark, enumerate(targets)), n_features=32
    )
    design = model.features(
        docs_with_stats.orderBy("doc_id").toArrow()["statistics"].combine_chunks()
    )
    expected = np.linalg.solve(design.T @ design + 0.1 * np.eye(33), design.T @ targets)
    assert model.weights == pytest.approx(expected)
    assert (np.diff(model.knots) > 0).all() and (np.diff(model.probabilities) > 0).all()


def test_isotonic_regression_pools_by_weight():
    knots, rates = fit_isotonic_regression(
        [0, 1, 2, 3], positives=[0, 3, 0, 2], counts=[2, 3, 1, 2]
    )
    assert (knots.tolist(), rates.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])
