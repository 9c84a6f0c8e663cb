"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the most tightly clustered half of a group (Rousseeuw
and Van Driessen, 1999). Each *concentration step* (C-step) refits on the half nearest to the
current estimate, which lowers the determinant. Initialization is deterministic: it uses medians
and quartiles along the principal axes of a rough first estimate (Hubert et al., 2012).

A C-step does not sort the rows. It sums their moments per narrow distance bin (a *ring*), with
map-side partial aggregation, then accumulates a group's few hundred rings in order of distance. A
group of any size therefore takes one pass and is never collected into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecare.operators.relational import lookup
from duecare.sources.folders import materialize

_ESTIMATE = """group string, n bigint, centre array<double>, whitening array<double>,
    log_determinant double, gain double"""
_RINGS_PER_LOG = 50
_OUTERMOST_RING = 500
_NORMAL_QUARTILE_RANGE = 1.349
_REWEIGHTING_LEVEL = 0.975
_MAX_BROADCAST_GROUPS = 100_000


def fit_estimates(
    points: DataFrame,
    floors: Sequence[float],
    max_steps: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit ``n``, ``centre``, ``whitening`` and ``log_determinant`` per ``group`` of vectors ``x``.

    ``whitening`` is a row-major matrix of the principal axes, each divided by its standard
    deviation. The squared ``floors`` are added to the variances, so distances stay finite when a
    coordinate is constant across half a group. A group has converged once a step lowers its log
    determinant by less than ``tolerance``. A final reweighting step refits each group on all its
    rows within the 97.5% ellipsoid.
    """
    estimates = points.select("group").distinct()
    estimates = estimates.withColumns(
        {
            "centre": F.lit([0.0] * len(floors)),
            "whitening": F.lit(np.diag(np.reciprocal(floors)).ravel().tolist()),
            "log_determinant": F.lit(math.inf),
        }
    )
    for init_step in (
        _estimate_from_quartiles,
        _update_estimates,
        _estimate_from_quartiles,
    ):
        estimates = materialize(init_step(points, estimates, floors), "estimates")
    for _ in range(max_steps):
        is_improving = F.col("gain") > tolerance
        if estimates.where(is_improving).isEmpty():
            break
        updated_df = _update_estimates(points, estimates.where(is_improving), floors)
        estimates = materialize(
            updated_df.union(estimates.where(~is_improving)), "estimates"
        )
    return materialize(
        _update_estimates(points, estimates, floors, reweight=True).drop("gain"),
        "estimates",
    )


def with_distances(
    points: DataFrame, estimates: DataFrame, size: int, how: str = "left"
) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``x`` from its group's centre."""
    distance = sum(F.pow(coordinate, 2) for coordinate in _project_onto_axes(size))
    distances_df = _with_ellipsoids(points, estimates, how).withColumn(
        "distance", distance
    )
    return distances_df.drop("centre", "whitening")


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    if value <= 0:
        return 0.0
    powers = dof / 2 + np.arange(int(value) + 50)
    log_terms = (
        powers * math.log(value / 2)
        - value / 2
        - [math.lgamma(power + 1) for power in powers]
    )
    return float(np.exp(log_terms).sum())


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _with_ellipsoids(points: DataFrame, estimates: DataFrame, how: str) -> DataFrame:
    ellipsoids_df = estimates.select("group", "centre", "whitening")
    if ellipsoids_df.count() <= _MAX_BROADCAST_GROUPS:
        ellipsoids_df = F.broadcast(ellipsoids_df)
    return lookup(points, ellipsoids_df, "group", how)


def _project_onto_axes(size: int) -> list[Column]:
    """Project ``x`` onto its group's principal axes, in standard deviations from the centre."""
    offsets = [f"(x[{i}] - centre[{i}])" for i in range(size)]
    return [
        F.expr(
            " + ".join(
                f"whitening[{axis * size + i}] * {offsets[i]}" for i in range(size)
            )
        )
        for axis in range(size)
    ]


def _estimate_from_quartiles(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float]
) -> DataFrame:
    """Refit centre and scale on the current axes, from exact quartiles of values rounded to 0.1."""
    rounded_coords = (
        F.rint(coordinate * 10) / 10 for coordinate in _project_onto_axes(len(floors))
    )
    quartiles = F.array(
        *(F.percentile(values, [0.25, 0.5, 0.75]) for values in rounded_coords)
    )
    grouped = _with_ellipsoids(points, estimates, "inner").groupBy("group")

    def estimate_group(summary: pa.Table, previous: dict) -> dict:
        q1, median, q3 = np.transpose(summary["quartiles"][0].as_py())
        axes = np.linalg.inv(np.reshape(previous["whitening"], (len(floors), -1)))
        covariance = axes * ((q3 - q1) / _NORMAL_QUARTILE_RANGE) ** 2 @ axes.T
        ellipsoid = _build_ellipsoid(
            previous["centre"] + axes @ median, covariance, floors
        )
        return ellipsoid | {"log_determinant": math.inf, "gain": math.inf}

    return _estimate_per_group(
        grouped.agg(quartiles.alias("quartiles")), estimates, estimate_group
    )


def _update_estimates(
    points: DataFrame,
    estimates: DataFrame,
    floors: Sequence[float],
    reweight: bool = False,
) -> DataFrame:
    size = len(floors)
    coverage = _REWEIGHTING_LEVEL if reweight else 0.5
    cutoff = chi_squared_quantile(coverage, size)
    # Consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
    widening = coverage / chi_squared_cdf(cutoff, size + 2)

    terms = ["1d", *(f"x[{i}]" for i in range(size))]
    moments = F.expr(
        f"array({', '.join(f'sum({a} * {b})' for a in terms for b in terms)})"
    )
    distance_bin = F.least(
        F.floor(F.log1p("distance") * _RINGS_PER_LOG), F.lit(_OUTERMOST_RING)
    )
    if reweight:
        distance_bin = (F.col("distance") > cutoff).cast("int")
    grouped = with_distances(points, estimates, size, "inner").groupBy(
        "group", distance_bin.alias("ring")
    )
    estimate_group = partial(
        _estimate_from_rings, floors=floors, widening=widening, reweight=reweight
    )
    return _estimate_per_group(
        grouped.agg(moments.alias("moments")), estimates, estimate_group
    )


def _estimate_from_rings(
    rings: pa.Table,
    previous: dict,
    floors: Sequence[float],
    widening: float,
    reweight: bool,
) -> dict:
    """Fit one group from its nearest distance bins, giving the last a fractional weight."""
    size = len(floors) + 1
    moments = np.reshape(
        pc.list_flatten(rings.sort_by("ring")["moments"]), (-1, size, size)
    )
    counts = moments[:, 0, 0]
    support_size = max((counts.sum() + size) // 2, counts[0] if reweight else 0)
    weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
    means = np.tensordot(weights, moments, 1) / (weights @ counts)
    centre = means[0, 1:]
    ellipsoid = _build_ellipsoid(
        centre, widening * (means[1:, 1:] - np.outer(centre, centre)), floors
    )
    gain = previous["log_determinant"] - ellipsoid["log_determinant"]
    return ellipsoid | {"n": int(counts.sum()), "gain": gain}


def _build_ellipsoid(
    centre: np.ndarray, covariance: np.ndarray, floors: Sequence[float]
) -> dict:
    variances, axes = np.linalg.eigh(covariance + np.diag(np.square(floors)))
    whitening = (axes / np.sqrt(variances)).T.ravel()
    return {
        "centre": centre,
        "whitening": whitening,
        "log_determinant": np.log(variances).sum(),
    }


def _estimate_per_group(
    summaries_df: DataFrame,
    estimates: DataFrame,
    estimate_group: Callable[[pa.Table, dict], dict],
) -> DataFrame:
    """Compute each group's new estimate from its few summary rows and its previous estimate."""
    schema = to_arrow_schema(StructType.fromDDL(_ESTIMATE))

    def update_group(summary: pa.Table, previous_estimate: pa.Table) -> pa.Table:
        (row,) = previous_estimate.to_pylist()
        return pa.Table.from_pylist([row | estimate_group(summary, row)], schema)

    # The summaries derive from the estimates, so re-alias the columns to avoid an ambiguous self-join.
    previous_df = estimates.toDF(*estimates.columns)
    cogrouped = summaries_df.groupBy("group").cogroup(previous_df.groupBy("group"))
    return cogrouped.applyInArrow(update_group, _ESTIMATE)
