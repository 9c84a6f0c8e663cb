"""Flag texts that are too short, too repetitive, or outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.llm.robust_covariance import (
    chi_squared_quantile,
    fit_estimates,
    with_distances,
)
from duecare.llm.text_statistics import log_ratio, share, compute_text_counts
from duecare.operators.relational import lookup
from duecare.sources.folders import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each entry is (transform, numerator, denominator, minimum scale). Prose often has no symbols,
# digits or repeats at all, so the floor keeps a single address or refrain from causing rejection.
_STATISTICS = (
    (log_ratio, "word_chars", "n_words", 0.05),
    (share, "n_symbols", "word_chars", 0.03),
    (share, "n_capitals", "word_chars", 0.04),
    (share, "n_digits", "word_chars", 0.10),
    (share, "n_marks", "word_chars", 0.03),
    (share, "n_repeat_words", "n_words", 0.15),
    (share, "n_dup_lines", "n_lines", 0.20),
)

BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word, lead(word, 1) OVER w AS second, lead(word, 2) OVER w AS third
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    min_group: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts) or over ``max_repeat_percent`` of its words are in repeated n-grams. Any other text is
    kept if the squared Mahalanobis ``distance`` of its statistics is within the chi-squared
    quantile at ``confidence``, using a robust estimate fitted on all eligible texts with the same
    ``lang`` and ``source``.

    Null is treated as a regular language or source, and duplicate rows are each counted. Groups
    with fewer than ``min_group`` eligible texts fall back to the whole language, then to the whole
    corpus. If that is also too small, the distance is null and the text is kept.
    """
    counts = F.col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    doc_stats = docs.select(
        "doc_id", "lang", "source", compute_text_counts().alias("counts")
    ).select(
        "doc_id",
        *(counts[name].alias(name) for name in BASE_COUNTS),
        ((counts["n_words"] < min_words) | too_repetitive).alias("base_failed"),
        F.struct("lang", "source")
        .cast("struct<lang: string, source: string>")
        .alias("origin"),
        F.array(*(transform(counts, a, b) for transform, a, b, _ in _STATISTICS)).alias(
            "x"
        ),
    )
    doc_stats = materialize(doc_stats, "statistics")
    eligible = doc_stats.filter(~F.col("base_failed"))
    peer_groups = materialize(_assign_peer_groups(eligible, min_group), "peer-groups")

    points = lookup(eligible, peer_groups, "origin", "inner")
    points = materialize(
        points.select(F.explode("feeds").alias("group"), "x"), "points"
    )
    floors = [floor for *_, floor in _STATISTICS]
    estimates = fit_estimates(points, floors)

    scored = with_distances(
        lookup(doc_stats, peer_groups, "origin"), estimates, len(floors)
    )
    is_outlier = F.coalesce("distance", F.lit(0.0)) > chi_squared_quantile(
        confidence, len(floors)
    )
    is_valid = ~F.col("base_failed") & ~is_outlier
    return scored.select(
        "doc_id", *BASE_COUNTS, "base_failed", is_valid.alias("kept"), "distance"
    )


def _assign_peer_groups(eligible: DataFrame, min_group: int) -> DataFrame:
    """Assign each ``origin`` the most specific ``group`` with at least ``min_group`` rows.

    ``feeds`` lists every assigned group whose estimate uses the origin's rows.
    """
    groups = F.posexplode(_ancestor_groups(F.col("origin"))).alias("width", "group")
    ancestors = materialize(
        eligible.groupBy("origin").count().select("*", groups), "origins"
    )
    large = (
        ancestors.groupBy("group")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_group)
    )
    most_specific = F.min_by("group", "width").alias("group")
    assigned = (
        lookup(ancestors, large, "group", "inner").groupBy("origin").agg(most_specific)
    )
    members = lookup(ancestors, assigned.select("group").distinct(), "group", "inner")
    return assigned.join(
        members.groupBy("origin").agg(F.collect_list("group").alias("feeds")), "origin"
    )


def _ancestor_groups(origin: Column) -> Column:
    paths = [origin["lang"], origin["source"]], [origin["lang"]], []
    return F.array(*(F.to_json(F.array(*path).cast("array<string>")) for path in paths))
