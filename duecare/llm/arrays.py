"""Array expressions that scale near-linearly with input length, even for very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_sliding_windows(
    values: Column, width: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``width`` elements, in order.

    Returns an empty array if there are fewer than ``width`` elements.
    """

    def map_windows(arr: Column) -> Column:
        n_windows = F.greatest(F.size(arr) - width + 1, F.lit(0))
        return F.transform(
            F.array_repeat(F.lit(0), n_windows),
            lambda _, i: func(F.slice(arr, i + 1, width)),
        )

    return let(values, map_windows)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(arr: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int"))
        return F.aggregate(steps, arr, scan_step)

    return let(values.cast("array<int>"), scan)
