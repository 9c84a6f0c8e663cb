"""Toxicity scoring with a factorization machine over the hashed terms of a whole document.

A linear model can't capture that an insult is toxic alongside the name of a group but harmless
alongside the name of a printer. The factorization machine's pairwise interactions can.

A document's terms are its words, lowercased and stripped of punctuation, plus their five-letter
stems, which generalize to inflections missing from the training data. Each term counts once,
weighted by its *salience*, and the document vector is L2-normalized. Without salience weighting, a
few insults would be diluted in a long document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm import batches
from duecare.llm.corpus import resolve_binary_labels, sanitize_text
from duecare.llm.factorization_machine import (
    AdagradTrainer,
    FactorizationMachine,
    SparseRows,
)
from duecare.sources.folders import materialize

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_HASH_BITS = 22
_STEM_LENGTH = 5
_MIN_SALIENCE = 0.02
_BATCH_ROWS = 32
_MAX_EPOCHS = 50


@dataclass(frozen=True)
class TermSpace:
    """The hashed ``terms`` used as features, and their ``salience`` weights."""

    terms: np.ndarray
    salience: np.ndarray

    @classmethod
    def learn(cls, term_lists: pa.ListArray, labels: np.ndarray) -> TermSpace:
        """Select terms that occur in at least two documents. Salience is a log odds ratio, shrunk
        unless its likelihood-ratio statistic exceeds a multiple-comparisons threshold.
        """
        doc_counts, toxic_counts = np.zeros((2, 2**_HASH_BITS), np.int32)
        for doc_terms, label in zip(term_lists, labels):
            doc_terms = doc_terms.values.to_numpy()
            doc_counts[doc_terms] += 1
            toxic_counts[doc_terms] += label
        terms = np.flatnonzero(doc_counts > 1)
        priors = np.array(
            [[_smoothed_toxic_rate(labels)], [1 - _smoothed_toxic_rate(labels)]]
        )
        observed = np.array(
            [toxic_counts[terms], doc_counts[terms] - toxic_counts[terms]]
        )
        g_statistic = 2 * (
            observed * np.log(np.maximum(observed, 1) / (priors * doc_counts[terms]))
        ).sum(axis=0)
        log_odds_ratio = np.abs(np.diff(np.log(observed / priors + 2), axis=0)[0])
        confidence = np.minimum(g_statistic / (2 * math.log(len(terms) + 2)), 1) ** 2
        return cls(
            terms, _MIN_SALIENCE + confidence * np.minimum(log_odds_ratio / 4, 1)
        )

    def rows(self, term_lists: pa.ListArray) -> SparseRows:
        """Convert term lists to L2-normalized sparse feature vectors."""
        features = self._feature_of_term[term_lists.flatten().to_numpy()]
        row_indices = pc.list_parent_indices(term_lists).to_numpy()[features >= 0]
        features = features[features >= 0]
        values = self.salience[features]
        norms = np.sqrt(np.bincount(row_indices, values**2))
        return SparseRows(
            row_indices, features, values / norms[row_indices], len(term_lists)
        )

    @cached_property
    def _feature_of_term(self) -> np.ndarray:
        features = np.full(2**_HASH_BITS, -1, np.int32)
        features[self.terms] = np.arange(len(self.terms))
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Its size is bounded by the 2^22 hash buckets, regardless of corpus size."""

    space: TermSpace
    machine: FactorizationMachine

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1. Null and empty texts score as having no terms."""
        return docs.withColumn("score", self._score())

    def clean_documents(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``."""
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        return batches.map_slices(sanitize_text(), self._score_slices, "double")

    def _score_slices(self, slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for term_lists in _hash_terms(slices):
            yield pa.array(self.machine.predict(self.space.rows(term_lists)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_terms: int = 16_000_000,
    rank: int = 8,
    steps: int = 1_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the documents that have a ``label`` of 0 or 1.

    The sample takes the ids with the lowest hashes, up to ``max_rows`` whole documents and
    ``max_terms`` terms in total. Term hashes are collected to the driver, never the text. Null ids
    and labels are skipped, ids are deduplicated, and conflicting labels resolve to 1. Without
    labelled rows, no document is classified as toxic. ``rank`` is the number of latent factors per
    term; 0 gives a linear model.
    """
    term_lists, targets = _sample_training_data(docs, labels, max_rows, max_terms, seed)
    space = TermSpace.learn(term_lists, targets)
    rng = np.random.default_rng(seed)
    bias = math.log(_smoothed_toxic_rate(targets) / (1 - _smoothed_toxic_rate(targets)))
    machine = FactorizationMachine.untrained(len(space.terms), rank, bias, rng)
    trainer = AdagradTrainer(machine, weight_rate=2.0, factor_rate=0.1, decay=0.001)
    for _ in range(min(steps, _MAX_EPOCHS * len(targets) // _BATCH_ROWS)):
        batch_indices = rng.choice(len(targets), _BATCH_ROWS)
        trainer.step(space.rows(term_lists.take(batch_indices)), targets[batch_indices])
    return ToxicityModel(TermSpace(space.terms, space.salience), machine)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_terms: int, seed: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return sampled term lists and labels, in an order that doesn't depend on partitioning."""
    matched_labels = resolve_binary_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hash_ordered = matched_labels.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    ).orderBy("draw")
    sampled_labels = materialize(hash_ordered.limit(max_rows), "toxicity-sample")
    terms = batches.map_slices(sanitize_text(), _hash_terms, "array<int>").alias(
        "terms"
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = texts.select("draw", "label", terms).groupBy("draw", "label")
    examples = materialize(
        examples.agg(F.max("terms").alias("terms")), "toxicity-terms"
    )

    sizes = sorted(examples.select("draw", F.size("terms")).collect())
    cutoff = np.searchsorted(np.cumsum([size for _, size in sizes]), max_terms, "right")
    if cutoff < len(sizes):
        examples = examples.filter(F.col("draw") < sizes[cutoff].draw)
    sample = examples.toArrow().sort_by("draw")
    return sample["terms"].combine_chunks(), sample["label"].to_numpy()


def _smoothed_toxic_rate(labels: np.ndarray) -> float:
    """Return the rate of label 1, smoothed with pseudocounts of one toxic and two clean texts."""
    return (labels.sum() + 1) / (len(labels) + 3)


def _hash_terms(slices: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
    """Yield the distinct term hashes of each text, in ascending order."""
    for texts in slices:
        # Split on punctuation once per distinct whitespace-delimited token, not per occurrence.
        doc_indices, codes, tokens = batches.split_words(texts)
        words = batches.flatten_word_lists(
            pc.split_pattern_regex(pc.utf8_lower(tokens), _WORD_SEPARATOR_PATTERN)
        )
        stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH)
        hashes = batches.hash_strings(words.distinct), batches.hash_strings(
            stems, seed=1
        )
        word_terms = (np.column_stack(hashes) % 2**_HASH_BITS).astype(np.int32)[
            words.codes
        ]
        terms_per_token = len(hashes) * np.bincount(words.owners, minlength=len(tokens))
        token_terms = batches.to_list_array(word_terms.ravel(), terms_per_token).take(
            codes
        )
        packed_keys = (
            doc_indices[pc.list_parent_indices(token_terms)] << _HASH_BITS
            | token_terms.flatten().to_numpy()
        )
        doc_indices, terms = np.divmod(
            batches.sorted_distinct(packed_keys), 2**_HASH_BITS
        )
        yield batches.to_list_array(
            terms.astype(np.int32), np.bincount(doc_indices, minlength=len(texts))
        )
