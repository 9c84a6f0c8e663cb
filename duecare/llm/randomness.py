"""Statistical tests for whether a string is uniformly random in its encoding.

The encoding is inferred as the smallest known alphabet that could have produced the string. Three
tests each return a p-value under the null hypothesis that the symbols are independent and uniform,
using exact moments for the string's length. The p-values are combined with Fisher's method.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecare.llm.arrays import let


class Encoding(NamedTuple):
    """An encoding, defined by a regex ``pattern`` and the character ``classes`` of its alphabet."""

    name: str
    pattern: str
    classes: tuple[str, ...]


# Ordered by alphabet size. Base32 and base36 require a digit so single-case words don't match.
ENCODINGS = (
    Encoding("hex", "^[0-9a-f]++$", (digits, "abcdef")),
    Encoding("upper_hex", "^[0-9A-F]++$", (digits, "ABCDEF")),
    Encoding("base32", "^[A-Z]*+[2-7][A-Z2-7]*+$", (ascii_uppercase, "234567")),
    Encoding("base36", "^[a-z]*+[0-9][0-9a-z]*+$", (digits, ascii_lowercase)),
    Encoding("upper_base36", "^[A-Z]*+[0-9][0-9A-Z]*+$", (digits, ascii_uppercase)),
    Encoding("base62", "^[0-9A-Za-z]++$", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding(
        "base64", "^[0-9A-Za-z+/]++$", (ascii_uppercase, ascii_lowercase, digits, "+/")
    ),
    Encoding(
        "base64url",
        "^[0-9A-Za-z_-]++$",
        (ascii_uppercase, ascii_lowercase, digits, "-_"),
    ),
    Encoding(
        "mixed",
        "^[0-9A-Za-z+/_-]++$",
        (ascii_uppercase, ascii_lowercase, digits, "+/-_"),
    ),
)
_MIN_P_VALUE = 1e-100


def run_randomness_tests(string: Column) -> Column:
    """Return ``encoding``, ``p_uniform``, ``p_runs``, ``p_serial`` and the combined ``p_value``.

    The struct is null if the string is null, shorter than eight characters or matches no encoding.
    """

    def run_tests(encoding: Column) -> Column:
        p_values = F.struct(
            encoding["name"].alias("encoding"),
            _uniformity_test(string, encoding["alphabet"]).alias("p_uniform"),
            _runs_test(string, encoding).alias("p_runs"),
            _serial_correlation_test(string, encoding["alphabet"]).alias("p_serial"),
        )
        return F.when(
            encoding.isNotNull() & (F.length(string) >= 8),
            let(p_values, _combine_p_values),
        )

    return let(_infer_encoding(string), run_tests)


def _infer_encoding(string: Column) -> Column:
    def to_struct(encoding: Encoding) -> Column:
        alphabet = "".join(encoding.classes)
        class_probs = [len(chars) / len(alphabet) for chars in encoding.classes]
        class_ids = "".join(
            str(i) * len(chars) for i, chars in enumerate(encoding.classes)
        )
        return F.struct(
            F.lit(encoding.name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(class_ids).alias("classes"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )

    return F.coalesce(
        *(F.when(string.rlike(enc.pattern), to_struct(enc)) for enc in ENCODINGS)
    )


def _uniformity_test(string: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on the symbol counts.

    Keys are shorter than their alphabet, so the usual degrees of freedom reject too often. The
    degrees of freedom are instead chosen to match the statistic's exact variance and skewness.
    """
    n = F.length(string).cast("double")
    k = F.length(alphabet).cast("double")
    sum_squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc + (n - F.length(F.replace(string, symbol))) ** 2,
    )
    z = (sum_squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    def compute_p_value(dof: Column) -> Column:
        # Wilson-Hilferty approximation: the cube root of a chi-squared variable is nearly normal.
        variance = 2 / (9 * dof)
        return _normal_tail(
            (F.cbrt(1 + z * F.sqrt(2 / dof)) - 1 + variance) / F.sqrt(variance)
        )

    return let(4 * (k - 1) * (n - 1) * n / (k + 2 * n - 6) ** 2, compute_p_value)


def _runs_test(string: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the number of runs of the same character class."""
    class_ids = F.transform(
        _to_symbol_indices(string, encoding["alphabet"]),
        lambda index: F.substring(encoding["classes"], index + 1, 1),
    )
    transitions = _sum_adjacent_pairs(class_ids, lambda a, b: (a != b).cast("double"))
    n = F.length(string)
    p_same = encoding["two_alike"]
    variance = (n - 1) * p_same * (1 - p_same) + 2.0 * (n - 2) * (
        encoding["three_alike"] - p_same**2
    )
    return 2 * _normal_tail(
        F.abs(transitions - (n - 1) * (1 - p_same)) / F.sqrt(variance)
    )


def _serial_correlation_test(string: Column, alphabet: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation of the symbols' alphabet indices."""
    k = F.length(alphabet)
    centred = F.transform(
        _to_symbol_indices(string, alphabet), lambda index: index - (k - 1) / 2
    )
    product_sum = _sum_adjacent_pairs(centred, lambda a, b: a * b)
    return 2 * _normal_tail(
        F.abs(product_sum) / ((k * k - 1) / 12 * F.sqrt(F.length(string) - 1))
    )


def _combine_p_values(tests: Column) -> Column:
    p_values = tests["p_uniform"], tests["p_runs"], tests["p_serial"]
    log_p_values = (F.log(F.greatest(p, F.lit(_MIN_P_VALUE))) for p in p_values)
    p_value = let(-sum(log_p_values), lambda x: F.exp(-x) * (1 + x + x * x / 2))
    return tests.withField("p_value", p_value)


def _to_symbol_indices(string: Column, alphabet: Column) -> Column:
    return F.transform(
        F.split(string, ""), lambda character: F.instr(alphabet, character) - 1
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    def sum_pairs(array: Column) -> Column:
        n_pairs = F.size(array) - 1
        terms = F.zip_with(
            F.slice(array, 1, n_pairs), F.slice(array, 2, n_pairs), pair_fn
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    return let(values, sum_pairs)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% for any z (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = F.least(
            density / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51)), F.lit(0.5)
        )
        return F.abs((x < 0).cast("double") - tail_prob)

    return let(z, approximate_tail)
