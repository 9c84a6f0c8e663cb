"""Quality scoring with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs
only the normal equations, which are accumulated per partition. Isotonic regression on leave-one-out
scores then calibrates the scores into probabilities. Training uses every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.batches import map_slices
from duecare.llm.corpus import resolve_binary_labels
from duecare.llm.text_statistics import log_ratio, share, compute_text_counts
from duecare.operators.relational import lookup
from duecare.sources.folders import materialize

_SCORE_BINS_PER_UNIT = 200


@dataclass(frozen=True)
class FourierFeatures:
    """The feature map ``cos(x @ frequencies + phases)``, scaled to unit norm, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, count: int, bandwidth: float, seed: int
    ) -> FourierFeatures:
        """Sample features for a Gaussian kernel with length scales of ``bandwidth * stddevs``."""
        rng = np.random.default_rng(seed)
        length_scales = bandwidth * np.where(stddevs > 1e-9, stddevs, 1.0)
        frequencies = (
            rng.standard_normal((len(stddevs), count)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __len__(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and a calibration curve from ``knots`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1, given the column added by :func:`with_statistics`."""
        return map_slices(statistics, self._score_slices, "double")

    def _score_slices(self, slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for statistics in slices:
            scores = self.features(statistics) @ self.weights
            yield pa.array(np.interp(scores, self.knots, self.probabilities))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` vector computed from the text alone. Null text is treated as empty."""
    with_counts = docs.withColumn("statistics", compute_text_counts())
    return with_counts.withColumn(
        "statistics", F.array(*_build_statistics(F.col("statistics")))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on the rows from :func:`with_statistics` whose ``doc_id`` has a ``label`` of 0 or 1.

    Rows with a null id or label are ignored, duplicate documents count once per occurrence, and
    conflicting labels for an id resolve to 1. With no labelled rows, every score is 0.5.
    """
    train_df = lookup(
        doc_stats.drop("label"), resolve_binary_labels(labels), "doc_id", "inner"
    )
    train_df = materialize(train_df.select("statistics", "label"), "quality-training")
    indices = range(len(_build_statistics(F.col("statistics"))))
    stddevs = train_df.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in indices)
    ).first()
    features = FourierFeatures.draw(
        np.array(stddevs, float), n_features, bandwidth, seed
    )

    gram, moments = _compute_normal_equations(train_df, features)
    # Invert by eigendecomposition, since OpenBLAS's threaded LU can deadlock after a fork.
    inverse = np.linalg.pinv(gram + penalty * np.eye(len(features)), hermitian=True)
    weights = inverse @ moments
    loo_scores = train_df.mapInArrow(
        partial(
            _score_leave_one_out, features=features, weights=weights, inverse=inverse
        ),
        "score double, label int",
    )
    return QualityModel(features, weights, *_fit_calibration(loo_scores))


def fit_isotonic_regression(
    scores: Iterable[float], positives: Iterable[float], counts: Iterable[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ascending ``scores`` by pooling adjacent violators (PAVA).

    Return the mean score and positive rate of each pool.
    """
    pools: list[np.ndarray] = []
    for score, n_positive, count in zip(scores, positives, counts):
        pool = np.array([score * count, n_positive, count], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, pooled_positives, pooled_counts = np.array(pools).T
    return score_sums / pooled_counts, pooled_positives / pooled_counts


def _build_statistics(counts: Column) -> list[Column]:
    char_count_fields = ("n_symbols", "n_capitals", "n_digits", "n_marks")
    return [
        F.log1p(counts["n_words"]),
        log_ratio(counts, "word_chars", "n_words"),
        log_ratio(counts, "n_words", "n_lines"),
        share(counts, "n_distinct_words", "n_words"),
        share(counts, "n_repeat_words", "n_words"),
        share(counts, "n_dup_lines", "n_lines"),
        *(share(counts, name, "word_chars") for name in char_count_fields),
    ]


def _compute_normal_equations(
    df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y. Partition sums are aggregated by cell, so no task receives them all."""
    size = len(features) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            design = np.column_stack([features(batch["statistics"]), batch["label"]])
            products += design.T @ design
        cells = np.flatnonzero(np.triu(products))
        yield pa.record_batch({"cell": cells, "total": products.ravel()[cells]})

    sums = df.mapInArrow(sum_partition, "cell bigint, total double")
    sums = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    products = upper + np.triu(upper, 1).T
    return products[:-1, :-1], products[:-1, -1]


def _score_leave_one_out(
    batches: Iterable[pa.RecordBatch],
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute each row's leave-one-out score from its leverage, without refitting."""
    for batch in batches:
        design = features(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = ((design @ inverse) * design).sum(axis=1)
        scores = (design @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"score": scores, "label": labels})


def _fit_calibration(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve on at most 601 score bins."""
    clipped = F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0))
    bins = scored.groupBy(
        F.round(clipped * _SCORE_BINS_PER_UNIT) / _SCORE_BINS_PER_UNIT
    )
    rows = sorted(bins.agg(F.sum("label"), F.count("*")).collect())
    return (
        fit_isotonic_regression(*zip(*rows)) if rows else (np.zeros(1), np.full(1, 0.5))
    )
