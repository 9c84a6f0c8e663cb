"""Detect credentials in text using known patterns and randomness tests. Runs entirely in the JVM.

Three regexes match known secret formats. In addition, every long sequence of key characters is a
candidate for the tests in :mod:`duecare.llm.randomness`. Words, paths and identifiers are rejected
as non-random, and the remaining candidates are reported as ``random``.

A fixed significance level means little across billions of candidates. The threshold is therefore
set by the Benjamini-Hochberg procedure over the whole corpus, so that at most
``false_discovery_rate`` of the rejected candidates are expected to be truly random. Test power
grows with length, so the procedure is stratified by encoding and length bucket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecare.llm.arrays import let, prefix_sums
from duecare.llm.corpus import sanitize_text
from duecare.llm.randomness import run_randomness_tests

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Known formats: an assignment to a credential-like name, a cloud access key, a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

_KEY_LIKE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_LENGTH_CLASSES_PER_DOUBLING = 2
_LEVELS_PER_DECADE = 20
_DECADES = 20


def with_secrets(docs_df: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each span in ``text``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then in
    ``KINDS`` order; spans of different kinds may overlap. An assignment's span includes its name.
    Null or empty text has no spans. All rows, including duplicates, contribute to the thresholds.
    """
    return docs_df.withColumn(
        "secrets",
        find_secrets(
            sanitize_text(), compute_fdr_thresholds(docs_df, false_discovery_rate)
        ),
    )


def compute_fdr_thresholds(
    docs_df: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Return the largest p-value classified as non-random for each encoding and length bucket.

    P-values are rounded up to a grid, which preserves the FDR guarantee. The procedure then only
    needs counts for at most 401 levels per stratum, instead of sorting all candidates.
    """
    candidates_df = docs_df.select(
        F.explode(F.regexp_extract_all(sanitize_text(), F.lit(_KEY_LIKE_PATTERN), 0))
    )
    scored_df = candidates_df.select(
        F.inline(F.array(_score_candidate(candidates_df[0])))
    )
    window = Window.partitionBy("stratum")
    cumulative_share = F.sum("count").over(window.orderBy("level")) / F.sum(
        "count"
    ).over(window)
    levels_df = (
        scored_df.groupBy("stratum", "level")
        .count()
        .withColumn("share_up_to", cumulative_share)
    )
    significant_df = levels_df.filter(
        F.col("level") <= false_discovery_rate * F.col("share_up_to")
    )
    return dict(significant_df.groupBy("stratum").agg(F.max("level")).collect())


def find_secrets(text: Column, thresholds: Mapping[str, float]) -> Column:
    """Return a text's secret spans, omitting ``random`` spans that exactly match a known format."""

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    def is_significant(score: Column) -> Column:
        threshold_map = F.create_map(
            *(F.lit(part) for entry in thresholds.items() for part in entry)
        )
        threshold = F.try_element_at(
            threshold_map.cast("map<string, double>"), score["stratum"]
        )
        return score["level"] <= F.coalesce(threshold, F.lit(0.0))

    def is_random(match: Column) -> Column:
        is_known_format = match["text"].rlike(
            f"^(?:{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN})$"
        )
        return ~is_known_format & ~let(_score_candidate(match["text"]), is_significant)

    def find_spans(bound_text: Column) -> Column:
        matches_by_kind = (
            F.filter(_matches(bound_text, _ASSIGNMENT_PATTERN), has_min_value_length),
            _matches(bound_text, _ACCESS_KEY_PATTERN),
            _matches(bound_text, _HEX_PATTERN),
            F.filter(_matches(bound_text, _KEY_LIKE_PATTERN), is_random),
        )
        return F.concat(
            *(
                _to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            )
        )

    return F.transform(
        F.sort_array(let(text, find_spans)),
        lambda span: F.struct(
            F.get(F.lit(list(KINDS)), span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _score_candidate(candidate: Column) -> Column:
    """Return a candidate's ``stratum`` and its p-value rounded up to a grid ``level``."""

    def build_score(results: Column) -> Column:
        length_bucket = F.floor(
            F.log2(F.length(candidate)) * _LENGTH_CLASSES_PER_DOUBLING
        )
        neg_log_p = -F.log10(F.greatest(results["p_value"], F.lit(10.0**-_DECADES)))
        return F.struct(
            F.concat_ws("/", results["encoding"], length_bucket).alias("stratum"),
            F.pow(
                10.0, -F.floor(neg_log_p * _LEVELS_PER_DECADE) / _LEVELS_PER_DECADE
            ).alias("level"),
        )

    return let(run_randomness_tests(candidate), build_score)


def _matches(text: Column, pattern: str) -> Column:
    """Return the ``text`` and ``end`` offset of each regex match.

    Spark doesn't expose match offsets, so they are computed from cumulative lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        with_offsets = F.arrays_zip(matches, prefix_sums(lengths))
        with_offsets = with_offsets.cast("array<struct<text: string, end: int>>")
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match["end"] - F.length(match["text"])).alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
        ),
    )
